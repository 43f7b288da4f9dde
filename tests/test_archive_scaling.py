"""Tests for shuffle volume and task size in the archive load and maintenance jobs."""

import json
from collections import Counter
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    repeat,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from dockpulse import schemas
from dockpulse.plans import archiving, upkeep
from dockpulse.sources import tables
from dockpulse.sources.archive import ArchiveTable
from tests.support import T0, history_row, values, weather_message, write_tables

DAY = 86_400
LARGE_ROW_COUNT = 200_000


class Task(NamedTuple):
    """Spark task metrics: rows read, shuffled and written, and peak execution memory in bytes."""

    read: int
    shuffled: int
    written: int
    memory: int


@pytest.fixture
def logged_tasks(spark, tmp_path_factory):
    """Return a context manager yielding a list of task metrics, read from the event log on exit."""

    @contextmanager
    def capture_task_metrics():
        jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        conf = sc.getConf()
        for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
            conf.set(key, "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield (tasks := [])
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "log").read_bytes().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                rows_read = metrics["Input Metrics"]["Records Read"]
                rows_shuffled = metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                rows_written = metrics["Output Metrics"]["Records Written"]
                tasks.append(
                    Task(
                        rows_read,
                        rows_shuffled,
                        rows_written,
                        metrics["Peak Execution Memory"],
                    )
                )

    return capture_task_metrics


@pytest.fixture
def session(spark):
    """Return a session that packs scan partitions to their size limit, as for a very large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def table(session, tmp_path):
    return ArchiveTable.history(session, str(tmp_path / "archive")).create()


def history(spark, num_rows, days, tasks=1):
    """Generate one history row per station, assigned round-robin to ``days`` dates."""
    row_id = col("id")
    columns = {name: lit(value) for name, value in history_row(0, 0).items()} | {
        "id": row_id,
        "station_id": row_id,
        "event_time": timestamp_seconds(T0 + row_id % days * DAY),
    }
    typed_columns = [
        columns[f.name].cast(f.dataType).alias(f.name) for f in schemas.HISTORY_SCHEMA
    ]
    return spark.range(num_rows, numPartitions=tasks).select(*typed_columns)


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Create a data directory with 50 MB of history. Names are hashes so they do not compress."""
    data_dir = str(tmp_path_factory.mktemp("bulky"))
    id_hash = concat(*[sha2(concat(lit(salt), "id"), 512) for salt in "ab"])
    history_df = history(spark, LARGE_ROW_COUNT, days=30, tasks=20).withColumn(
        "name", id_hash.substr(1, 250)
    )
    history_df.write.parquet(tables.path(data_dir, "station_status"))
    return data_dir


def test_large_import_is_split_into_small_tasks(
    session, table, bulky_dir, logged_tasks
):
    original_conf = session.conf.getAll
    with logged_tasks() as tasks:
        table.import_rows(tables.history(session, bulky_dir))
    assert sum(task.written for task in tasks) == LARGE_ROW_COUNT
    assert max(task.written for task in tasks) < LARGE_ROW_COUNT / 3
    assert session.conf.getAll == original_conf


def test_compaction_writes_balanced_files_without_shuffle(
    session, table, logged_tasks, monkeypatch
):
    monkeypatch.setattr(upkeep, "ROWS_PER_FILE", 20_000)
    session.conf.unset("spark.sql.files.minPartitionNum")
    table.import_rows(history(session, 150_000, days=2, tasks=8))
    table.append(history(session, 60, days=2, tasks=30), "late")
    ids_before = values(table.read(), "id")
    with logged_tasks() as tasks:
        upkeep.merge_files(table)
    assert values(table.read(), "id") == ids_before
    assert sum(task.shuffled for task in tasks) < 100
    rows_per_file = Counter(
        values(table.read().filter("load LIKE 'merge-%'"), "_metadata.file_path")
    )
    assert (
        rows_per_file.total() == 75_030
        and len(rows_per_file) <= 4
        and max(rows_per_file.values()) < 30_000
    )


def test_compaction_uses_one_task_per_small_date_partition(
    session, table, logged_tasks
):
    table.import_rows(history(session, 140, days=70, tasks=2))
    rows_before = values(table.read(), *schemas.HISTORY_SCHEMA.names)
    with logged_tasks() as tasks:
        upkeep.merge_files(table)
    assert values(table.read(), *schemas.HISTORY_SCHEMA.names) == rows_before
    assert [task.written for task in tasks if task.written] == [2] * 69


def test_load_writes_valid_and_rejected_rows_in_small_tasks(
    session, table, bulky_dir, logged_tasks, tmp_path
):
    name_col = when(col("id") % 2 == 0, repeat("name", 2)).otherwise(col("name"))
    history_df = tables.history(session, bulky_dir).withColumn("name", name_col)
    with logged_tasks() as tasks:
        archiving.load_table(history_df, table, str(tmp_path / "rejects"))
    assert table.read().count() == LARGE_ROW_COUNT / 2
    assert sum(task.written for task in tasks) == LARGE_ROW_COUNT
    assert max(task.read for task in tasks if task.written) < LARGE_ROW_COUNT / 6


def test_backfill_joins_and_writes_in_small_tasks(
    session, table, bulky_dir, logged_tasks, tmp_path
):
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table.import_rows(history(session, 10, days=1))
    weather_topic = tables.weather_topic(
        write_tables(tmp_path, weather_messages=[weather_message(1, 0)])
    )
    station_topic = tables.station_topic(str(tmp_path / "retained"))
    payload = to_json(struct("station_id", "name", lit(T0).alias("timestamp")))
    messages_df = tables.history(session, bulky_dir).select(payload.alias("value"))
    station_topic.publish(messages_df.repartition(20), "retained")
    with logged_tasks() as tasks:
        inserted_count = archiving.backfill(
            station_topic, weather_topic, table, str(tmp_path / "rejects")
        )
    assert (
        inserted_count == LARGE_ROW_COUNT - 10
        and table.read().count() == LARGE_ROW_COUNT
    )
    assert max(max(task.shuffled, task.written) for task in tasks) < LARGE_ROW_COUNT / 3


def test_expired_rows_are_aggregated_once_in_small_tasks(
    session, table, bulky_dir, logged_tasks, tmp_path
):
    table.import_rows(tables.history(session, bulky_dir))
    with logged_tasks() as tasks:
        summary_df = upkeep.expire(table, str(tmp_path / "hourly"))
    with logged_tasks() as read_tasks:
        row_counts = values(summary_df, "row_count")
    assert row_counts == [(1,)] * (LARGE_ROW_COUNT - table.read().count())
    assert max(task.shuffled for task in tasks if task.read) < len(row_counts) / 3
    assert not any(task.shuffled or task.memory for task in read_tasks)
