"""Stream-stream join of station readings and weather readings on their time bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, window

from dockpulse.operators.joins import explode_salts, salt
from dockpulse.rules import Rules
from dockpulse.session import get_task_count
from dockpulse.streaming.runtime import StreamJob

SALTS_PER_TASK = 4


def join_weather(
    job: StreamJob,
    readings: DataFrame,
    weather: DataFrame,
    rules: Rules,
    how: str = "inner",
) -> DataFrame:
    """Join readings to weather where ``event_time`` and ``weather_time`` share a time bucket.

    All live readings fall in the same bucket, so joining on it alone would skew all the work to one
    task. Readings are salted by message ID, regardless of station, and the few weather rows are
    replicated for every salt. Because the join key is a time window, both sides are evicted from
    state as soon as the watermark passes their bucket.

    Args:
        how: ``inner``, or ``left`` to emit unmatched readings once their bucket closes.

    Returns:
        One row per match, with the reading's columns and all weather columns but ``weather_time``.
    """
    num_salts = job.fixed("salts", SALTS_PER_TASK * get_task_count(job.spark))
    if job.fixed("bucket_seconds", rules.bucket_seconds) != rules.bucket_seconds:
        raise ValueError(
            "the bucket width cannot change once a job has state; use a new folder"
        )

    def with_time_window(df: DataFrame, prefix: str) -> DataFrame:
        time_col = f"{prefix}_time"
        return df.select(
            *[column for column in df.columns if column != time_col],
            window(time_col, f"{rules.bucket_seconds} seconds").alias(
                f"{prefix}_window"
            ),
            unix_seconds(time_col).alias(f"{prefix}_second"),
        )

    left = with_time_window(readings, "event").withColumn(
        "event_salt", salt("message_id", num_salts)
    )
    right = with_time_window(weather, "weather").withColumn(
        "weather_salt", explode_salts(num_salts)
    )
    join_conditions = [
        col("event_window") == col("weather_window"),
        col("event_salt") == col("weather_salt"),
    ]
    if not rules.reach_covers_bucket:
        gap_seconds = F.abs(col("event_second") - col("weather_second"))
        join_conditions.append(gap_seconds <= rules.reach_seconds)
    weather_cols = [column for column in weather.columns if column != "weather_time"]
    return (
        left.join(right, join_conditions, how)
        .withColumn("event_time", timestamp_seconds("event_second"))
        .select(*readings.columns, *weather_cols)
    )
