"""Encode, publish and decode low-stock alert messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
)

from dockpulse import schemas
from dockpulse.catalog import query
from dockpulse.functions.clock import from_iso
from dockpulse.functions.stock import is_low
from dockpulse.functions.variant import finite_or_null
from dockpulse.operators.rows import filter_not_null
from dockpulse.operators.strict_json import with_json_body
from dockpulse.plans import messages
from dockpulse.plans.enrichment import PAIR_COLUMNS, pair_with_weather
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.sources import tables
from dockpulse.sources.scratch import new_scratch_path
from dockpulse.sources.topics import FolderTopic, Topic

# Default values shown in notifications when an alert field is missing.
FIELD_DEFAULTS = {
    "name": "Nieznana",
    "bikes_available": 0,
    "capacity": 10,
    "occupancy_rate": 0.0,
    "temp": 20.0,
    "rain": 0.0,
}

# Extra columns a folder topic stores with each message, so consumers can filter without decoding.
EXTRA_FIELD_TYPES = {"event_time": schemas.TIMESTAMP, "occupancy_rate": schemas.DOUBLE}

_UTC_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def encode_alerts(pairs: DataFrame) -> DataFrame:
    """Encode reading-weather pairs: station id as ``key``, non-null columns as JSON ``value``."""
    return pairs.select(
        col("station_id").cast("string").alias("key"),
        to_json(struct(*PAIR_COLUMNS), _UTC_JSON_OPTIONS).alias("value"),
        *EXTRA_FIELD_TYPES,
    )


def publish_alerts(
    readings: DataFrame,
    weather: DataFrame,
    topic: Topic,
    load_name: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Publish one alert per pair of a low-stock reading and a matching weather reading, if any."""
    topic.create(readings.sparkSession)
    pairs = pair_with_weather(readings.filter(is_low(rules)), weather, rules)
    topic.publish(encode_alerts(pairs), load_name)


def decode_alerts(alert_messages: DataFrame) -> DataFrame:
    """Add the decoded alert fields, filling in defaults; ``body`` is null for invalid messages."""
    fields = {}
    for field in schemas.ALERT_MESSAGE_SCHEMA:
        value = col("body")[field.name]
        value = finite_or_null(value) if field.dataType == schemas.DOUBLE else value
        fields[field.name] = coalesce(value, lit(FIELD_DEFAULTS.get(field.name)))
    fields["event_time"] = from_iso(col("body.event_time"))
    return with_json_body(alert_messages, schemas.ALERT_MESSAGE_SCHEMA).withColumns(
        fields
    )


def decode_valid_alerts(alert_messages: DataFrame) -> DataFrame:
    """Decode alerts, dropping messages whose payload is not a JSON object."""
    return filter_not_null(decode_alerts(alert_messages), "body")


@query
def publish_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts from the retained topic data and return the keyed JSON messages."""
    topic = FolderTopic(new_scratch_path(spark, "alert-topic"))
    publish_alerts(*messages.read_topic_readings(spark, data_dir), topic, "retained")
    value = col("value").cast("string")
    return topic.scan(spark, **EXTRA_FIELD_TYPES).select(
        col("key").cast("string"),
        value.alias("value"),
        size(json_object_keys(value)).alias("field_count"),
        *EXTRA_FIELD_TYPES,
    )


@query
def decode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alert topic as typed rows, using defaults for missing fields."""
    alerts = decode_valid_alerts(tables.alert_topic(data_dir).read(spark))
    return alerts.select("message_id", *schemas.ALERT_MESSAGE_SCHEMA.names)
