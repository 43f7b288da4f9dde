"""Detect station faults in the history: reporting gaps, frozen counters and inconsistent counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
)

from dockpulse.catalog import query
from dockpulse.functions import stock
from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket, seconds_between
from dockpulse.operators.joins import join_lookup
from dockpulse.operators.rows import filter_not_null
from dockpulse.operators.timeline import find_consecutive_runs, with_lag_lead
from dockpulse.plans.readings import STALE_SECONDS, deduplicate_readings
from dockpulse.sources import tables
from dockpulse.sources.scratch import materialize_with_metric

OUTAGE_MARGIN_SECONDS = 300
FROZEN_READINGS = 10
FROZEN_SECONDS = 12 * SECONDS_PER_HOUR


def find_reporting_gaps(history: DataFrame) -> DataFrame:
    """Find station reporting gaps of over an hour and flag those matching a system-wide outage.

    Such a gap cannot fit within one hourly bucket, so readings are pre-aggregated to one row per
    station and hour, which bounds the window size for high-volume stations.
    """
    time_bounds = [
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    ]
    hourly_bounds = (
        filter_not_null(history, "station_id")
        .groupBy("station_id", bucket("event_time", STALE_SECONDS).alias("hour"))
        .agg(*time_bounds)
    )
    next_reading_at = lead("first").over(
        Window.partitionBy("station_id").orderBy("hour")
    )
    gaps = (
        hourly_bounds.withColumns(
            {"gap_start": col("last"), "gap_end": next_reading_at}
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > STALE_SECONDS)
    )

    min_outage_seconds = STALE_SECONDS - 2 * OUTAGE_MARGIN_SECONDS
    time_buckets = history.groupBy(
        bucket("event_time", min_outage_seconds).alias("cell")
    ).agg(*time_bounds)
    outage_start_hour = bucket("last", STALE_SECONDS)
    outages = (
        with_lag_lead(time_buckets, [], ["first"], following=["first"])
        .filter(seconds_between("last", "next_first") > min_outage_seconds)
        .select(
            col("last").alias("quiet_from"),
            col("next_first").alias("quiet_until"),
            explode(array(outage_start_hour - 1, outage_start_hour)).alias("hour"),
        )
    )
    outages, row_count = materialize_with_metric(outages, "outages", count("*"))
    margins = seconds_between("gap_start", "quiet_from"), seconds_between(
        "quiet_until", "gap_end"
    )
    outage_covers_gap = greatest(*margins) <= OUTAGE_MARGIN_SECONDS
    is_system_wide = col("quiet_from").isNotNull().alias("system_wide")
    return join_lookup(
        gaps,
        outages,
        ["hour"],
        row_count,
        outage_covers_gap,
        "left",
        identity="station_id",
    ).select("station_id", "gap_start", "gap_end", "gap_seconds", is_system_wide)


def find_frozen_periods(history: DataFrame) -> DataFrame:
    """Find long runs of readings in which a station's bike and free rack counts never changed."""
    count_cols = ["bikes_available", "free_racks"]
    readings = deduplicate_readings(history, count_cols)
    meets_min_duration = seconds_between("first_at", "last_at") >= FROZEN_SECONDS
    is_frozen = meets_min_duration & (col("length") >= FROZEN_READINGS)
    return find_consecutive_runs(
        readings, ["station_id"], "event_time", same=count_cols, keep=is_frozen
    ).select(
        "station_id",
        col("first_at").alias("frozen_from"),
        col("last_at").alias("frozen_until"),
        *count_cols,
        col("length").alias("readings"),
    )


def summarize_count_inconsistencies(history: DataFrame) -> DataFrame:
    """Count each station's rows by capacity source and by type of count inconsistency."""
    racks = col("bike_racks")
    docks = stock.total_docks()
    return history.groupBy("station_id").agg(
        count("*").alias("row_count"),
        *[
            count_if(stock.capacity_source() == source).alias(f"from_{source}")
            for source in ("sum", "racks", "default")
        ],
        count_if((racks > 0) & (docks < racks)).alias("docks_missing"),
        count_if((racks > 0) & (docks > racks)).alias("overfull"),
        count_if(least(*stock.COUNT_COLUMNS) < 0).alias("negative_counts"),
        count_if(col("occupancy_rate") > 100).alias("rate_over_100"),
    )


@query
def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's history and distinguish them from system-wide outages."""
    return find_reporting_gaps(tables.history(spark, data_dir))


@query
def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with counts unchanged for at least 12 hours, a sign of a stuck terminal."""
    return find_frozen_periods(tables.history(spark, data_dir))


@query
def rack_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station uses a fallback capacity or has inconsistent counts."""
    return summarize_count_inconsistencies(tables.history(spark, data_dir))
