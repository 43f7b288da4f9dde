"""Hourly station aggregates and lag features for the next-hour models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    exp,
    lag,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from dockpulse.functions import clock
from dockpulse.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from dockpulse.functions.stock import is_low
from dockpulse.functions.weather import is_wet
from dockpulse.operators.rows import filter_not_null
from dockpulse.sources.scratch import materialize

HELD_OUT_DAYS = 2

# Time constant of the exponentially weighted mean that gives each hour's closing occupancy.
_RECENCY_SECONDS = 120.0


def station_hours(history: DataFrame) -> DataFrame:
    """Aggregate to one row per station and hour, keeping hours whose previous hour has data.

    Returns:
        ``hour_start`` and its calendar features; the targets ``mean``, ``lowest`` and ``low``; the
        lag features ``previous_*`` and ``earlier_mean``; and the holdout flag ``held_out``, true
        from midnight two days before the last date in the history.
    """
    rate = col("occupancy_rate")
    weight = exp(
        pmod(unix_seconds("event_time"), lit(SECONDS_PER_HOUR)) / _RECENCY_SECONDS
    )
    hourly_df = (
        filter_not_null(history, "station_id", "occupancy_rate")
        .groupBy(
            "station_id", clock.bucket("event_time", SECONDS_PER_HOUR).alias("hour")
        )
        .agg(
            avg(rate).alias("mean"),
            F.min(rate).alias("lowest"),
            bool_or(is_low()).alias("low"),
            (F.sum(rate * weight) / F.sum(weight)).alias("closing"),
            avg("temp").alias("temp"),
            avg(is_wet().cast("double")).alias("wet"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    lag_columns = ("hour", "mean", "lowest", "low", "closing", "temp", "wet")
    hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
    last_day = history.select(
        clock.bucket(F.max("event_time"), SECONDS_PER_DAY)
    ).scalar()
    features_df = hourly_df.select(
        "station_id",
        "hour",
        hour_start.alias("hour_start"),
        clock.utc_hour(hour_start).alias("hour_of_day"),
        clock.is_weekend(hour_start).alias("weekend"),
        (clock.bucket(hour_start, SECONDS_PER_DAY) >= last_day - HELD_OUT_DAYS).alias(
            "held_out"
        ),
        "mean",
        "lowest",
        "low",
        *[
            lag(name).over(station_window).alias(f"previous_{name}")
            for name in lag_columns
        ],
        lag("mean", 2).over(station_window).alias("earlier_mean"),
    )
    consecutive_df = features_df.filter(col("previous_hour") == col("hour") - 1)
    return materialize(consecutive_df.drop("hour", "previous_hour"), "station-hours")
