"""Monitor station feeds for poll failures, schema drift and station changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    map_entries,
    map_keys,
    max_by,
    reverse,
    size,
    struct,
    when,
)
from pyspark.sql.types import MapType

from dockpulse.catalog import query
from dockpulse.functions.variant import json_type
from dockpulse.operators.timeline import with_lag_lead
from dockpulse.plans.polls import (
    explode_places,
    extract_places_with_id,
    parse_station_polls,
    parse_place_count,
    build_place_schema,
    request_failed,
)
from dockpulse.schemas import STRING, VARIANT
from dockpulse.sources import tables
from dockpulse.sources.scratch import materialize

# A feed can have any number of concurrent pollers, so its polls are sorted in short time slices.
_POLL_SLICE_SECONDS = 30


def poll_health(polls: DataFrame) -> DataFrame:
    """Count failed, unreadable and usable polls per feed, with min and max places per usable poll."""
    is_usable = col("places").isNotNull()
    parsed_polls = parse_station_polls(polls, build_place_schema("name"))
    polls_with_size = parsed_polls.withColumn(
        "size", array_size(array_compact("places"))
    )
    return polls_with_size.groupBy("feed_id").agg(
        count("*").alias("polls"),
        count_if(request_failed()).alias("failed"),
        count_if(~request_failed() & ~is_usable).alias("unreadable"),
        count_if(is_usable).alias("usable"),
        F.min("size").alias("min_places"),
        F.max("size").alias("max_places"),
        F.max(when(is_usable, col("fetched_at"))).alias("last_usable_at"),
    )


def field_profile(polls: DataFrame) -> DataFrame:
    """Profile place fields by name and JSON type: occurrences, feed count, first and last seen."""
    places = explode_places(parse_station_polls(polls, place=MapType(STRING, VARIANT)))
    fields = places.select(
        "feed_id", "fetched_at", inline(_deduplicate_entries(col("place")))
    )
    typed_fields = fields.withColumns(
        {"field": col("key"), "json_type": json_type(col("value"))}
    )
    return typed_fields.groupBy("field", "json_type").agg(
        count("*").alias("places"),
        count_distinct("feed_id").alias("feeds"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def change_log(polls: DataFrame) -> DataFrame:
    """Return stations that appeared, disappeared or changed bike count since a feed's previous poll.

    Only the poll metadata is sorted. Each snapshot row is then emitted as the "after" side of its
    own poll and the "before" side of the next, and the two sides are compared by aggregation.
    """
    poll_columns = ["feed_id", "poll_id", "fetched_at"]
    readings = extract_places_with_id(polls, "bikes").withColumn(
        "bikes_available", parse_place_count("bikes")
    )
    snapshots = materialize(
        readings.select(*poll_columns, "station_id", "place_index", "bikes_available"),
        "listings",
    )
    poll_sequence = with_lag_lead(
        snapshots.select(*poll_columns).distinct(),
        keys=["feed_id"],
        order=["fetched_at", "poll_id"],
        previous=["poll_id"],
        following=["poll_id", "fetched_at"],
        slice_seconds=_POLL_SLICE_SECONDS,
    )

    def build_comparison(side: str, poll_id: Column, time_column: str) -> Column:
        return struct(
            lit(side).alias("side"),
            poll_id.alias("poll_id"),
            col(time_column).alias("fetched_at"),
        )

    def get_bike_count(side: str) -> Column:
        return max_by("bikes_available", when(col("side") == side, col("place_index")))

    non_first_poll_id = when(col("previous_poll_id").isNotNull(), col("poll_id"))
    comparisons = array(
        build_comparison("after", non_first_poll_id, "fetched_at"),
        build_comparison("before", col("next_poll_id"), "next_fetched_at"),
    )
    keys = ["poll_id", "station_id", "feed_id", "fetched_at"]
    before = col("bikes_before")
    after = col("bikes_after")
    change_type = (
        when(before.isNull(), "appeared")
        .when(after.isNull(), "disappeared")
        .otherwise("bikes_changed")
    )
    return (
        snapshots.join(poll_sequence, poll_columns)
        .select(
            "feed_id",
            "station_id",
            "place_index",
            "bikes_available",
            inline(comparisons),
        )
        .filter(col("poll_id").isNotNull())
        .groupBy(*keys)
        .agg(
            get_bike_count("before").alias("bikes_before"),
            get_bike_count("after").alias("bikes_after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(*keys, change_type.alias("change"), before, after)
    )


def _deduplicate_entries(place: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = map_keys(place)
    entries = map_entries(place)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


@query
def poll_health_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station feed fails or is unreadable, and how many places it returns."""
    return poll_health(tables.station_polls(spark, data_dir))


@query
def place_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile feed fields and JSON types to detect drift that ingestion would coerce to zeros."""
    return field_profile(tables.station_polls(spark, data_dir))


@query
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive feed snapshots to find added or removed stations and bike count changes."""
    return change_log(tables.station_polls(spark, data_dir))
