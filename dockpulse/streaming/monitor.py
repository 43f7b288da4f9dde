"""The main job: join station and weather readings, archive the pairs, store and publish alerts."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.functions.clock import MICROS_PER_SECOND
from dockpulse.functions.stock import is_low, has_valid_name_length, occupancy_columns
from dockpulse.plans import messages
from dockpulse.plans.alerts import encode_alerts
from dockpulse.plans.enrichment import PAIR_COLUMNS, batch_metrics
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.schemas import DOUBLE, LONG, make_struct
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables
from dockpulse.sources.archive import ArchiveTable
from dockpulse.sources.database import Database
from dockpulse.sources.scratch import cached
from dockpulse.sources.topics import FolderTopic, Topic
from dockpulse.streaming.pairing import join_weather
from dockpulse.streaming.replay import replay
from dockpulse.streaming.runtime import StreamJob, watermark_delay

log = logging.getLogger(__name__)

MAX_LOGGED_ALERTS = 20

REJECTED_TABLE = "rejected_pairs"
STATISTICS_TABLE = "batch_statistics"
STATISTICS_SCHEMA = make_struct(
    batch_number=LONG,
    row_count=LONG,
    alert_count=LONG,
    avg_occupancy=DOUBLE,
    avg_temp=DOUBLE,
    avg_bikes=DOUBLE,
    rejected_count=LONG,
)


@dataclass(frozen=True)
class MonitorSinks:
    """Output sinks for the monitor. If ``database`` is set, both tables are mirrored to it."""

    history: ArchiveTable
    alerts: ArchiveTable
    alert_topic: Topic
    database: Database | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        archive_dir: str,
        alert_topic: Topic | None = None,
        database: Database | None = None,
    ) -> "MonitorSinks":
        """Build the sinks under ``archive_dir``, including an alert topic unless one is given."""
        topic = alert_topic or FolderTopic(f"{archive_dir}/alert_messages")
        history = ArchiveTable.history(spark, archive_dir)
        alerts = ArchiveTable.alerts(spark, archive_dir)
        return cls(history, alerts, topic, database)

    def create(self, spark: SparkSession) -> None:
        """Create the alert topic and tables if they do not exist."""
        self.alert_topic.create(spark)
        for table in (self.history, self.alerts):
            table.create()
            if self.database:
                self.database.create(spark, table.name, table.schema)

    def store(self, table: ArchiveTable, pairs: DataFrame, load_name: str) -> None:
        """Append pairs to an archive table and mirror them to the database, if configured."""
        if table.append(pairs, load_name) and self.database:
            self.database.mirror(table.read_load(load_name), table.name)


def start_monitor(
    job: StreamJob,
    stations: Topic,
    weather: Topic,
    sinks: MonitorSinks,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the monitor, or resume it from its checkpoint.

    A failed write fails the batch, and the retry writes only the missing output. Writes are
    therefore exactly-once for tables and folder topics, and at-least-once for Kafka.
    """
    sinks.create(job.spark)
    delay = watermark_delay(rules.lateness_seconds)
    readings = (
        messages.filter_on_time_stations(job.follow(stations), rules)
        .select("message_id", *messages.STATION_FIELDS, "event_time")
        .withWatermark("event_time", delay)
    )
    weather_df = (
        messages.filter_on_time_weather(job.follow(weather), rules)
        .select("temp", "rain", "weather_time")
        .withWatermark("weather_time", delay)
    )

    joined = join_weather(job, readings, weather_df, rules)

    def process_batch(pairs: DataFrame, batch_id: int) -> None:
        with cached(pairs):
            write_batch(pairs, batch_id, job, sinks, rules)

    enriched = joined.withColumns(occupancy_columns(rules)).select(*PAIR_COLUMNS)
    return job.for_each_batch(enriched, process_batch)


def write_batch(
    pairs: DataFrame, batch_id: int, job: StreamJob, sinks: MonitorSinks, rules: Rules
) -> None:
    """Write a cached or materialized batch to all sinks concurrently and record its statistics."""
    stats = _compute_batch_statistics(pairs, batch_id, rules)
    if not stats["row_count"] and not stats["rejected_count"]:
        return

    load_name = job.load_name(batch_id)
    accepted = pairs.filter(has_valid_name_length())
    rejected = pairs.filter(~has_valid_name_length())
    alerts = accepted.filter(is_low(rules))
    stats_df = parquet.create_single_row_df(job.spark, STATISTICS_SCHEMA, stats)
    writes = [
        partial(sinks.store, sinks.history, accepted, load_name),
        partial(parquet.append_once, stats_df, job.path(STATISTICS_TABLE), load_name),
    ]
    if stats["alert_count"]:
        writes.append(partial(sinks.store, sinks.alerts, alerts, load_name))
        writes.append(
            partial(sinks.alert_topic.publish, encode_alerts(alerts), load_name)
        )
    if stats["rejected_count"]:
        writes.append(
            partial(parquet.append_once, rejected, job.path(REJECTED_TABLE), load_name)
        )
    run_concurrently(job.spark, writes)

    log.info("batch done: %s", stats)
    if stats["alert_count"] and log.isEnabledFor(logging.INFO):
        lowest_occupancy = (
            alerts.select("name", "occupancy_rate").distinct().orderBy("occupancy_rate")
        )
        for name, rate in lowest_occupancy.take(MAX_LOGGED_ALERTS):
            log.info("low stock: %s at %.1f%%", name, rate)


def _compute_batch_statistics(
    pairs: DataFrame, batch_id: int, rules: Rules
) -> dict[str, float]:
    """Compute a batch's statistics row. Rejected pairs contribute only to ``rejected_count``."""
    stats = {
        "batch_number": batch_id,
        "row_count": 0,
        "alert_count": 0,
        "rejected_count": 0,
    }
    for is_valid, metrics in (
        pairs.groupBy(has_valid_name_length())
        .agg(struct(*batch_metrics(rules)))
        .collect()
    ):
        stats.update(
            metrics.asDict() if is_valid else {"rejected_count": metrics.row_count}
        )
    return stats


def _read_stored_pairs(table: ArchiveTable) -> DataFrame:
    return table.read().select(
        *[name for name in table.schema.names if name in PAIR_COLUMNS]
    )


@query
def monitor_stations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the station and weather topics through the monitor and return the history table."""
    job = StreamJob.one_off(spark, "monitor")
    sinks = MonitorSinks.under(spark, job.folder)
    topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
    replay(partial(start_monitor, sinks=sinks), job, *topics, drain=False)
    return _read_stored_pairs(sinks.history)


@query
def monitor_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert table after restarting the monitor mid-bucket, halfway through a replay."""
    job = StreamJob.one_off(spark, "monitor")
    sinks = MonitorSinks.under(spark, job.folder)
    topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
    arrival_micros = unix_micros("received_at")
    min_arrival, max_arrival = (
        topics[0].scan(spark).agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    bucket_micros = DEFAULT_RULES.bucket_seconds * MICROS_PER_SECOND
    stops = (
        []
        if min_arrival is None
        else [
            (min_arrival + max_arrival) // 2 // bucket_micros * bucket_micros
            + bucket_micros // 2
        ]
    )
    replay(partial(start_monitor, sinks=sinks), job, *topics, drain=False, stops=stops)
    return _read_stored_pairs(sinks.alerts)
