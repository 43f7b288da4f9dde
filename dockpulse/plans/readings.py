"""Deduplicate and compact the history table to one row per station and event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_HOUR, utc_date
from dockpulse.functions.stock import COUNT_COLUMNS
from dockpulse.operators.rows import filter_not_null, latest
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import new_scratch_path

# Readings older than this no longer represent the station's current state.
STALE_SECONDS = SECONDS_PER_HOUR


def deduplicate_readings(
    history: DataFrame, required_cols: Sequence[str], optional_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing required values, then keep the latest per station and ``event_time``."""
    valid_readings = filter_not_null(
        history, "station_id", "event_time", *required_cols
    )
    return latest(
        valid_readings,
        ["station_id", "event_time"],
        ["id"],
        [*required_cols, *optional_cols],
    )


def compact(history: DataFrame, output: str) -> DataFrame:
    """Write one row per reading to ``readings``, overwriting only the affected date partitions."""
    latest_values = [
        max_by(name, "id").alias(name)
        for name in ("name", *COUNT_COLUMNS, "occupancy_rate")
    ]
    readings = (
        filter_not_null(history, "station_id")
        .groupBy("station_id", "event_time")
        .agg(
            *latest_values,
            avg("temp").alias("avg_temp"),
            F.max("rain").alias("max_rain"),
            count("*").alias("source_rows"),
            (~F.min("bikes_available").eqNullSafe(F.max("bikes_available"))).alias(
                "conflicting"
            ),
        )
        .withColumn("event_date", utc_date("event_time"))
    )
    path = f"{output}/readings"
    parquet.write_partitions(
        parquet.cluster_by_partition(readings, "event_date"), path, "event_date"
    )
    return parquet.read_folder(history.sparkSession, path, readings.schema)


@query
def compact_archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archive duplicates from weather joins and rewritten batches into one row per reading."""
    compacted = compact(
        tables.history(spark, data_dir), new_scratch_path(spark, "compacted")
    )
    return compacted.drop("event_date")
