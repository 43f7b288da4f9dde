"""Parse readings from the logged station feed and weather service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dockpulse.functions.variant import as_number, as_whole_number
from dockpulse.operators.rows import filter_not_null
from dockpulse.operators.strict_json import with_nested_json
from dockpulse.schemas import STRING, VARIANT, make_struct

READING_FIELDS = ("uid", "name", "bikes", "bike_racks", "free_racks")
WEATHER_RESPONSE_SCHEMA = make_struct(
    main=make_struct(temp=VARIANT), rain=make_struct(**{"1h": VARIANT})
)


def build_place_schema(*fields: str) -> StructType:
    """Build a place schema with only the given fields, so the parser skips all others.

    Feeds encode numbers inconsistently, so numeric fields are parsed as VARIANT and cast later.
    """
    return make_struct(
        **{field: STRING if field == "name" else VARIANT for field in fields}
    )


def parse_station_polls(polls: DataFrame, place: DataType | None = None) -> DataFrame:
    """Add the first city's ``places`` to each poll, or a skip ``reason`` if there are none.

    Array elements that are not JSON objects become null, preserving the other elements' indexes.

    Args:
        place: The schema of each place. Defaults to the station reading fields.
    """
    city_schema = make_struct(
        places=ArrayType(place or build_place_schema(*READING_FIELDS))
    )
    response_schema = make_struct(
        countries=ArrayType(make_struct(cities=ArrayType(city_schema)))
    )
    places = get(get("response.countries", 0)["cities"], 0)["places"]
    columns = {"places": places, "reason": _skip_reason(places, "no_places")}
    return _parse_response(polls, response_schema).withColumns(columns).drop("response")


def explode_places(parsed_polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per non-null ``place``, with its ``place_index``."""
    places = posexplode_outer("places").alias("place_index", "place")
    return filter_not_null(
        parsed_polls.select("poll_id", "feed_id", "fetched_at", places), "place"
    )


def parse_place_id() -> Column:
    """Parse the station id of a ``place``, returning null if it is missing or invalid."""
    return as_whole_number(col("place.uid"), "bigint")


def parse_place_count(field: str) -> Column:
    """Parse a count field of a ``place``, defaulting to 0 if it is missing or invalid."""
    return coalesce(as_whole_number(col("place")[field], "int"), lit(0))


def parse_place_state() -> dict[str, Column]:
    """Map the name and three counts of a ``place`` to station reading columns."""
    return {
        "name": col("place.name"),
        "bikes_available": parse_place_count("bikes"),
        "bike_racks": parse_place_count("bike_racks"),
        "free_racks": parse_place_count("free_racks"),
    }


def extract_station_readings(parsed_polls: DataFrame) -> DataFrame:
    """Return one station reading per place, timestamped with the poll time in epoch seconds."""
    return explode_places(parsed_polls).withColumns(
        {
            "station_id": parse_place_id(),
            **parse_place_state(),
            "timestamp": unix_seconds("fetched_at"),
        }
    )


def extract_places_with_id(polls: DataFrame, *fields: str) -> DataFrame:
    """Return each ``place`` with a valid ``station_id``, leaving the given extra fields uncast."""
    places = explode_places(
        parse_station_polls(polls, build_place_schema("uid", *fields))
    )
    return filter_not_null(
        places.withColumn("station_id", parse_place_id()), "station_id"
    )


def parse_weather_polls(polls: DataFrame) -> DataFrame:
    """Add the weather reading to each poll, or a skip ``reason`` if there is none."""
    temp = as_number(col("response.main.temp"))
    columns = {
        "temp": temp,
        "rain": coalesce(as_number(col("response.rain.1h")), lit(0.0)),
        "timestamp": unix_seconds("fetched_at"),
        "reason": _skip_reason(temp, "no_temperature"),
    }
    return (
        _parse_response(polls, WEATHER_RESPONSE_SCHEMA)
        .withColumns(columns)
        .drop("response")
    )


def request_failed() -> Column:
    """Return whether a poll received no response or an HTTP error status."""
    return col("http_status").isNull() | (col("http_status") >= 400)


def _parse_response(polls: DataFrame, schema: StructType) -> DataFrame:
    return with_nested_json(
        polls, "response", when(~request_failed(), col("body")), schema
    )


def _skip_reason(required_value: Column, missing_reason: str) -> Column:
    return (
        when(col("http_status").isNull(), "no_response")
        .when(request_failed(), "error_status")
        .when(col("response").isNull(), "not_an_object")
        .when(required_value.isNull(), missing_reason)
    )
