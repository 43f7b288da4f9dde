"""UTC date and time helpers that use epoch arithmetic to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The last second of 2099. Larger values indicate a faulty clock or a timestamp in milliseconds.
LAST_EPOCH_SECOND = 4_102_444_799

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def bucket(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the index of the timestamp's epoch-aligned bucket of width ``seconds``."""
    return floor(unix_seconds(timestamp) / seconds)


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the timestamp's epoch-aligned bucket of width ``seconds``."""
    return timestamp_seconds(bucket(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(bucket(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday). The Unix epoch was a Thursday."""
    return (pmod(bucket(timestamp, SECONDS_PER_DAY) + 3, lit(7)) + 1).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return utc_weekday(timestamp) >= 6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def from_epoch(seconds: Column) -> Column:
    """Convert a poller's epoch seconds to a timestamp, or null if outside 1970 to 2099."""
    return timestamp_seconds(when(seconds.between(0, LAST_EPOCH_SECOND), seconds))


def from_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset; return null for other input."""
    normalized = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
