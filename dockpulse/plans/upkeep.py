"""History table maintenance: file compaction, and retention that rolls old days into summaries.

Both jobs retire partition folders. They only delete files in a workspace created by the same run;
in any other archive, retired folders are left for its owner to clean up.
"""

import datetime
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_distinct,
    isnull,
    lit,
    try_divide,
    xxhash64,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket, bucket_start, utc_date
from dockpulse.operators.rows import union_by_name
from dockpulse.plans.archiving import import_history
from dockpulse.session import overridden
from dockpulse.sources import parquet, tables
from dockpulse.sources.archive import ArchiveTable, Folder
from dockpulse.sources.scratch import Workspace

RETENTION_DAYS = 7
ROWS_PER_FILE = 1_000_000
DATES_PER_WRITE = 64

# A compaction task reads several splits of one date. Small splits, packed by size regardless of
# file count, keep the tasks balanced.
_EVEN_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "4k",
}


def summarize_hourly(history: DataFrame) -> DataFrame:
    """Compute the hourly station aggregates that are retained after history rows expire."""
    return history.groupBy(
        "station_id", bucket_start("event_time", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count("occupancy_rate").alias("rated_rows"),
        avg("occupancy_rate").alias("avg_occupancy"),
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
        avg("temp").alias("avg_temp"),
        F.max("rain").alias("max_rain"),
        F.count("temp").alias("temp_rows"),
    )


def expire(
    history: ArchiveTable, summary_path: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Replace dates more than ``retention_days`` before the latest date with hourly summaries.

    Expired rows are removed only after their summary is written to ``summary_path`` and the row
    counts reconcile. Newer dates are not rewritten. Late-arriving rows for an expired date stay in
    the table until the next run adds them to that date's summary.

    Returns:
        All summaries stored so far.
    """
    spark = history.spark
    schema = _summarize_hourly_with_date(history.read_folders([])).schema

    def close_expired_folders(folders: list[Folder]) -> list[Folder]:
        cutoff_date = max(folder.day for folder in folders) - datetime.timedelta(
            days=retention_days
        )
        expired = [folder for folder in folders if folder.day < cutoff_date]
        if expired:
            history.close_days_before(cutoff_date)
        return expired

    def write_summaries(df: DataFrame, load_id: str) -> None:
        clustered = parquet.cluster_by_partition(
            _summarize_hourly_with_date(df), "event_date"
        )
        with parquet.small_shuffles(df):
            parquet.append_once(clustered, summary_path, load_id, "event_date")
        written = spark.read.parquet(summary_path).filter(col("load") == load_id)
        if written.agg(F.sum("row_count")).first()[0] != df.count():
            raise RuntimeError(
                "the summaries do not account for every row; nothing has expired"
            )

    history.replace_folders("expiry", close_expired_folders, write_summaries)
    return _merge_summaries(parquet.read_folder(spark, summary_path, schema))


def merge_files(history: ArchiveTable) -> None:
    """Compact each date partition except the latest into files of up to about a million rows.

    The data is already partitioned by date, so no shuffle is needed: each task reads a subset of
    one date's files and writes a single file. The compacted files atomically replace the old ones
    once their checksums match. Dates at or below their target file count are skipped.
    """

    def compute_target_file_counts(df: DataFrame) -> dict[datetime.date, int]:
        row_counts = df.groupBy("event_date").count().collect()
        return {day: math.ceil(count / ROWS_PER_FILE) for day, count in row_counts}

    def find_fragmented_folders(folders: list[Folder]) -> list[Folder]:
        file_counts = _count_files_by_day(history.read_folders(folders))
        candidates = [
            f for f in folders if f.day < max(file_counts) and file_counts[f.day] > 1
        ]
        target_counts = compute_target_file_counts(history.read_folders(candidates))
        return [
            folder
            for folder in candidates
            if file_counts[folder.day] > target_counts[folder.day]
        ]

    def compact(df: DataFrame, load_id: str) -> None:
        target_counts = compute_target_file_counts(df)
        daily_dfs = [
            df.filter(col("event_date") == day).coalesce(target_counts[day])
            for day in target_counts
        ]
        for start in range(0, len(daily_dfs), DATES_PER_WRITE):
            # Without the empty DataFrame, Spark would fuse single-partition dates into one task.
            batch = union_by_name(
                [history.read_folders([]), *daily_dfs[start : start + DATES_PER_WRITE]]
            )
            sorted_batch = batch.sortWithinPartitions(
                "event_date", "station_id", "event_time"
            )
            with overridden(history.spark, _EVEN_SPLIT_SETTINGS):
                parquet.append_once(
                    sorted_batch.drop("load"), history.path, load_id, "event_date"
                )
        compacted = history.read_folders(
            [Folder(day, load_id) for day in target_counts]
        )
        if _compute_checksums(compacted) != _compute_checksums(df):
            raise RuntimeError(
                "the merged files hold other rows; the old files stay in the table"
            )

    history.replace_folders("merge", find_fragmented_folders, compact)


def _summarize_hourly_with_date(history: DataFrame) -> DataFrame:
    return summarize_hourly(history).withColumn("event_date", utc_date("hour_start"))


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries from any number of runs into one row per station and hour.

    Dates summarized by a single run are already at that grain and are not re-aggregated.
    """

    def weighted_avg(value_col: str, weight_col: str) -> Column:
        return try_divide(
            F.sum(col(value_col) * col(weight_col)), F.sum(weight_col)
        ).alias(value_col)

    runs_per_day = Counter(
        folder.day for folder in set(map(Folder.at, summaries.inputFiles()))
    )
    needs_merge = col("event_date").isin(
        [day for day in runs_per_day if runs_per_day[day] > 1]
    )
    partial_summaries = summaries.filter(needs_merge)
    merged = partial_summaries.groupBy("station_id", "hour_start").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("rated_rows").alias("rated_rows"),
        weighted_avg("avg_occupancy", "rated_rows"),
        F.min("min_bikes").alias("min_bikes"),
        F.max("max_bikes").alias("max_bikes"),
        weighted_avg("avg_temp", "temp_rows"),
        F.max("max_rain").alias("max_rain"),
    )
    return union_by_name(
        [merged, summaries.filter(~needs_merge).select(*merged.columns)]
    )


def _count_files_by_day(df: DataFrame) -> Counter[datetime.date]:
    return Counter(Folder.at(path).day for path in df.inputFiles())


def _compute_checksums(df: DataFrame) -> set[tuple]:
    data_columns = [name for name in df.columns if name != "load"]
    row_hash = xxhash64(*data_columns, *map(isnull, data_columns)).cast(
        "decimal(20, 0)"
    )
    return set(df.groupBy("event_date").agg(F.count("*"), F.sum(row_hash)).collect())


@query
def expire_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire history rows older than a week and return the hourly summaries that replace them."""
    workspace = Workspace(spark, "retention")
    history = import_history(spark, data_dir, workspace.path)
    summaries = expire(history, f"{workspace.path}/hourly_history")
    workspace.remove(history.retired_paths())
    return summaries


@query
def merge_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a history table built from hourly appends and report row and file counts per date."""
    workspace = Workspace(spark, "merging")
    history = ArchiveTable.history(spark, workspace.path).create()
    hourly_load_id = concat(lit("hour-"), bucket("processed_at", SECONDS_PER_HOUR))
    history.import_rows(tables.history(spark, data_dir), load=hourly_load_id)
    files_before = _count_files_by_day(history.read())
    merge_files(history)
    workspace.remove(history.retired_paths())

    compacted = history.read()
    files_after = _count_files_by_day(compacted)
    file_counts = spark.createDataFrame(
        [
            (day, day < max(files_before), files_before[day], files_after[day])
            for day in files_before
        ],
        "event_date date, closed boolean, files_before long, files_after long",
    )
    daily_stats = compacted.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("processed_at").alias("batches"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return daily_stats.join(file_counts, "event_date").select(
        "event_date", "closed", *daily_stats.columns[1:], "files_before", "files_after"
    )
