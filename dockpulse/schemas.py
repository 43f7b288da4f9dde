"""Explicit schemas for the tables and JSON messages. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


STATION_POLLS_SCHEMA = make_struct(
    poll_id=LONG, feed_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
WEATHER_POLLS_SCHEMA = make_struct(
    poll_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
TOPIC_SCHEMA = make_struct(
    message_id=LONG, received_at=TIMESTAMP, key=BINARY, value=BINARY
)

HISTORY_SCHEMA = make_struct(
    id=LONG,
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    bike_racks=INT,
    free_racks=INT,
    occupancy_rate=DOUBLE,
    temp=DOUBLE,
    rain=DOUBLE,
    event_time=TIMESTAMP,
    processed_at=TIMESTAMP,
)
ALERT_LOG_SCHEMA = make_struct(
    id=LONG,
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    bike_racks=INT,
    occupancy_rate=DOUBLE,
    temp=DOUBLE,
    rain=DOUBLE,
    event_time=TIMESTAMP,
    sent_at=TIMESTAMP,
)
CHAT_RESPONSES_SCHEMA = make_struct(
    response_id=LONG,
    message_id=LONG,
    channel=STRING,
    responded_at=TIMESTAMP,
    http_status=INT,
    retry_after=INT,
)

STATION_MESSAGE_SCHEMA = make_struct(
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    bike_racks=INT,
    free_racks=INT,
    timestamp=LONG,
)
WEATHER_MESSAGE_SCHEMA = make_struct(temp=DOUBLE, rain=DOUBLE, timestamp=LONG)
ALERT_MESSAGE_SCHEMA = make_struct(
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    capacity=LONG,
    occupancy_rate=DOUBLE,
    temp=DOUBLE,
    rain=DOUBLE,
    event_time=STRING,
)


def require_schema(actual: StructType, expected: StructType, label: str) -> None:
    """Raise ``ValueError`` unless both schemas have the same columns and types, in any order."""
    found, required = (
        sorted(f.simpleString() for f in schema) for schema in (actual, expected)
    )
    if found != required:
        missing = [field for field in required if field not in found]
        unexpected = [field for field in found if field not in required]
        raise ValueError(
            f"{label} has the wrong schema: lacks {missing}, has {unexpected}"
        )
