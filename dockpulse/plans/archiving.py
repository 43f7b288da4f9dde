"""Load and backfill the archive tables."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    lit,
    timestamp_seconds,
    when,
)

from dockpulse import schemas
from dockpulse.catalog import query
from dockpulse.functions.clock import utc_date
from dockpulse.functions.stock import has_valid_name_length
from dockpulse.operators.rows import union_by_name
from dockpulse.plans import messages
from dockpulse.plans.enrichment import pair_with_weather
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables
from dockpulse.sources.archive import IMPORT_LOAD_NAME, ArchiveTable
from dockpulse.sources.scratch import cached, new_scratch_path
from dockpulse.sources.topics import Topic


def load_table(rows: DataFrame, table: ArchiveTable, rejects: str) -> None:
    """Import a history or alert table export, overwriting earlier imports for the same dates.

    Rows whose name is too long are written to the ``rejects`` directory.

    Raises:
        ValueError: The input does not match the table schema.
        RuntimeError: The stored and rejected row counts do not add up to the input count.
    """
    schemas.require_schema(rows.schema, table.schema, f"the input for {table.path}")
    dated_rows = rows.withColumn("event_date", utc_date("event_time"))
    event_date = col("event_date")
    observation = Observation()
    observed = dated_rows.withColumn("fits", has_valid_name_length()).observe(
        observation,
        count("*").alias("rows"),
        collect_set(when(col("fits"), event_date)).alias("stored_days"),
        collect_set(when(~col("fits"), event_date)).alias("rejected_days"),
    )
    table.create().import_rows(observed.filter("fits"))
    metrics = observation.get

    written = table.read().filter(
        event_date.isin(metrics["stored_days"]) & (col("load") == IMPORT_LOAD_NAME)
    )
    if metrics["rejected_days"]:
        with parquet.use_small_splits(rows.sparkSession):
            parquet.write_partitions(
                dated_rows.filter(~has_valid_name_length()), rejects, "event_date"
            )
        rejected = parquet.read_folder(table.spark, rejects, dated_rows.schema)
        written = union_by_name(
            [written, rejected.filter(event_date.isin(metrics["rejected_days"]))]
        )
    if (written_count := written.count()) != metrics["rows"]:
        raise RuntimeError(
            f"{written_count} rows are stored or rejected, but {metrics['rows']} were read"
        )


def load_archive(
    spark: SparkSession, history_export: str, alert_export: str, archive_path: str
) -> list[ArchiveTable]:
    """Create the history and alert tables if needed, import Parquet exports, and return the tables."""
    targets = [
        ArchiveTable.history(spark, archive_path),
        ArchiveTable.alerts(spark, archive_path),
    ]
    load_tasks = [
        partial(
            load_table,
            spark.read.parquet(export),
            table,
            f"{archive_path}/rejected/{table.name}",
        )
        for export, table in zip((history_export, alert_export), targets)
    ]
    run_concurrently(spark, load_tasks)
    return targets


def summarise_by_date(table: ArchiveTable) -> DataFrame:
    """Return the row count, station count, id range and event time range for each date."""
    station_stats = (
        table.read()
        .groupBy("event_date", "station_id")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    return station_stats.groupBy(lit(table.name).alias("table_name"), "event_date").agg(
        F.sum("row_count").alias("row_count"),
        count("station_id").alias("stations"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def backfill(
    station_topic: Topic,
    weather_topic: Topic,
    history: ArchiveTable,
    rejects: str,
    rules: Rules = DEFAULT_RULES,
) -> int:
    """Backfill missing reading-weather pairs from the topics and return the number of rows added.

    Readings are matched to the history by station and event time, scanning only the dates for
    which the topic has weather. Each date is committed atomically, so a rerun after an
    interruption adds exactly the missing dates. Pairs whose name is too long are appended to
    ``rejects`` unless already present. Expired dates are skipped, since their summaries do not
    identify individual readings.
    """
    spark = history.spark
    weather = messages.weather_readings(weather_topic.read(spark), rules)
    if first_day := history.create().first_day():
        weather = weather.filter(utc_date("weather_time") >= first_day)
    weather_dates, first_bucket = weather.agg(
        collect_set(utc_date("weather_time")), F.min("bucket")
    ).first()
    if not weather_dates:
        return 0

    start_time = timestamp_seconds(lit(first_bucket * rules.bucket_seconds))
    recent_history = history.read().filter(
        col("event_date").isin(weather_dates) & (col("event_time") >= start_time)
    )
    archived_keys = recent_history.select(
        col("station_id").alias("known_id"), col("event_time").alias("known_time")
    ).distinct()
    join_conditions = [
        col("station_id").eqNullSafe(col("known_id")),
        col("event_time") == col("known_time"),
    ]
    station_messages = station_topic.read(spark)
    readings = messages.station_readings(station_messages, rules).drop(
        "key", "value", "body"
    )
    with (
        parquet.small_shuffles(station_messages, recent_history),
        cached(
            readings.join(archived_keys, join_conditions, "anti")
        ) as missing_readings,
    ):
        pairs = pair_with_weather(missing_readings, weather, rules)
        rejected = pairs.filter(~has_valid_name_length()).withColumn(
            "event_date", utc_date("event_time")
        )
        new_rejects = rejected.exceptAll(
            parquet.read_folder(spark, rejects, rejected.schema)
        )
        load_name = f"backfill-{uuid.uuid4().hex[:12]}"
        parquet.append_once(new_rejects, rejects, load_name, "event_date")
        return history.append(pairs.filter(has_valid_name_length()), load_name)


def import_history(
    spark: SparkSession, data_dir: str, archive_path: str
) -> ArchiveTable:
    """Import the history from ``data_dir`` into a new archive and return the table."""
    table = ArchiveTable.history(spark, archive_path).create()
    table.import_rows(tables.history(spark, data_dir))
    return table


@query
def load_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and alerts into date-partitioned tables and summarise each date."""
    exports = tables.path(data_dir, "station_status"), tables.path(
        data_dir, "alert_log"
    )
    loaded_tables = load_archive(spark, *exports, new_scratch_path(spark, "archive"))
    return union_by_name([summarise_by_date(table) for table in loaded_tables])


@query
def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the topics and count existing and added rows per date and station."""
    archive_path = new_scratch_path(spark, "backfill")
    history = import_history(spark, data_dir, archive_path)
    topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
    backfill(*topics, history, f"{archive_path}/rejected/backfill")
    is_imported = col("load") == IMPORT_LOAD_NAME
    return (
        history.read()
        .groupBy("event_date", "station_id")
        .agg(
            count_if(is_imported).alias("rows_before"),
            count_if(~is_imported).alias("rows_added"),
            avg("occupancy_rate").alias("avg_occupancy"),
        )
    )
