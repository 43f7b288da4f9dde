"""Decode station and weather messages into typed readings, in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from dockpulse import schemas
from dockpulse.catalog import query
from dockpulse.functions import stock
from dockpulse.functions.clock import bucket, from_epoch, seconds_between
from dockpulse.functions.variant import finite_or_null
from dockpulse.operators.rows import filter_not_null
from dockpulse.operators.strict_json import with_json_body
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.sources import tables

STATION_FIELDS = ("station_id", "name", *stock.COUNT_COLUMNS)


def decode_stations(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the decoded fields, ``event_time``, ``bucket`` and occupancy to each station message."""
    fields = {name: col("body")[name] for name in STATION_FIELDS}
    return (
        with_json_body(messages, schemas.STATION_MESSAGE_SCHEMA)
        .withColumns({**fields, "event_time": from_epoch(col("body.timestamp"))})
        .withColumns(
            {
                "bucket": bucket("event_time", rules.bucket_seconds),
                **stock.occupancy_columns(rules),
            }
        )
    )


def decode_weather(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``temp``, ``rain``, ``weather_time`` and ``bucket`` to each weather message."""
    fields = {name: finite_or_null(col("body")[name]) for name in ("temp", "rain")}
    return (
        with_json_body(messages, schemas.WEATHER_MESSAGE_SCHEMA)
        .withColumns({**fields, "weather_time": from_epoch(col("body.timestamp"))})
        .withColumn("bucket", bucket("weather_time", rules.bucket_seconds))
    )


def station_readings(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return decoded station messages with a valid timestamp, including late arrivals."""
    return filter_not_null(decode_stations(messages, rules), "event_time")


def weather_readings(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return decoded weather messages with a valid timestamp, including late arrivals."""
    return filter_not_null(decode_weather(messages, rules), "weather_time")


def filter_on_time_stations(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return decoded station messages within the streaming jobs' allowed lateness."""
    return _filter_on_time(decode_stations(messages, rules), "event_time", rules)


def filter_on_time_weather(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return decoded weather messages within the streaming jobs' allowed lateness."""
    return _filter_on_time(decode_weather(messages, rules), "weather_time", rules)


def read_topic_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the station and weather readings from the topics in ``data_dir``."""
    return (
        station_readings(tables.station_topic(data_dir).read(spark)),
        weather_readings(tables.weather_topic(data_dir).read(spark)),
    )


def _filter_on_time(decoded: DataFrame, time_column: str, rules: Rules) -> DataFrame:
    """Drop late messages based on their own arrival time, independent of batch boundaries.

    Future timestamps are also dropped, so one skewed clock cannot advance the watermark. Streaming
    queries report the dropped count as the ``refused`` metric in each micro-batch's progress.
    """
    is_on_time = seconds_between(time_column, "received_at").between(
        0, rules.lateness_seconds
    )
    if decoded.isStreaming:
        decoded = decoded.observe(time_column, count_if(~is_on_time).alias("refused"))
    return decoded.filter(is_on_time)


@query
def parse_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every station message into a typed reading, with nulls for undecodable values."""
    readings = decode_stations(tables.station_topic(data_dir).read(spark))
    return readings.select("message_id", *STATION_FIELDS, "event_time", "bucket")


@query
def parse_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every weather message into a typed reading, with nulls for undecodable values."""
    readings = decode_weather(tables.weather_topic(data_dir).read(spark))
    return readings.select("message_id", "temp", "rain", "weather_time", "bucket")


@query
def station_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity, occupancy and low-stock flag of every station reading."""
    return station_readings(tables.station_topic(data_dir).read(spark)).select(
        "message_id",
        "station_id",
        "event_time",
        stock.capacity_source().alias("capacity_source"),
        "capacity",
        "occupancy_rate",
        stock.low_flag().alias("low_stock"),
    )
