"""Tests for the streaming monitor job across micro-batches and restarts."""

import json
import os
import re
import signal
import threading

import pytest
from pyspark.errors import StreamingQueryException

from dockpulse import schemas
from dockpulse.rules import Rules
from dockpulse.sources.topics import FolderTopic
from dockpulse.streaming import monitor
from dockpulse.streaming.runtime import (
    REFUSALS_SCHEMA,
    REFUSALS_TABLE,
    StreamJob,
    run_until_stopped,
)
from tests.support import (
    add_file,
    inject_failure,
    collect_records,
    station_message,
    values,
    weather_message,
)


class MonitorHarness:
    """Runs a monitor on isolated topics, restarting it for each batch of input messages."""

    def __init__(self, spark, base_dir):
        self.stations = FolderTopic(str(base_dir / "stations"))
        self.weather = FolderTopic(str(base_dir / "weather"))
        self.job = StreamJob(spark, str(base_dir / "job"), interval=None)
        self.sinks = monitor.MonitorSinks.under(spark, str(base_dir / "archive"))

    def start(self, stations=(), weather=(), rules=Rules()):
        add_file(self.stations.path, stations)
        add_file(self.weather.path, weather)
        return monitor.start_monitor(
            self.job, self.stations, self.weather, self.sinks, rules
        )

    def run(self, *args, **kwargs):
        query = self.start(*args, **kwargs)
        query.awaitTermination()
        return query

    def pairs(self):
        return values(self.sinks.history.read(), "station_id", "temp")


@pytest.fixture
def rig(spark, tmp_path):
    return MonitorHarness(spark, tmp_path)


def test_join_state_survives_restarts_until_evicted(rig):
    rig.run(
        [station_message(1, 0, station_id=1), station_message(2, 895, station_id=2)]
    )
    assert rig.pairs() == []

    rig.run(
        [],
        [
            weather_message(1, 600, temp=1.0, delay=300),
            weather_message(2, 905, temp=2.0),
        ],
    )
    assert rig.pairs() == [(1, 1.0), (2, 1.0)]

    on_time_message = station_message(3, 306, station_id=3, delay=600)
    late_message = station_message(4, 306, station_id=4, delay=601)
    rig.run(
        [on_time_message, late_message], [weather_message(3, 899, temp=3.0, delay=8)]
    )
    assert rig.pairs() == [
        (station_id, temp) for station_id in (1, 2, 3) for temp in (1.0, 3.0)
    ]

    query = rig.run(
        [station_message(5, 7_200, station_id=5)], [weather_message(4, 7_200)]
    )
    num_salts = rig.job.fixed("salts", None)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1 + num_salts
    ids = values(rig.sinks.history.read(), "id")
    assert len(ids) == len(set(ids)) == 7


def test_routes_rows_to_correct_sinks(spark, rig):
    readings = [
        station_message(1, 0, station_id=1, bikes=1),
        station_message(2, 0, station_id=2, bikes=2),
        station_message(3, 0, station_id=3, bikes=0, name="x" * 256),
    ]
    rig.run(readings, [weather_message(1, 0, temp=7.5)])

    assert rig.pairs() == [(1, 7.5), (2, 7.5)]
    (alert,) = collect_records(
        rig.sinks.alerts.read().select(*schemas.ALERT_LOG_SCHEMA.names)
    )
    assert alert["station_id"] == 1 and None not in alert.values()
    ((key, value),) = values(rig.sinks.alert_topic.read(spark), "key", "value")
    assert (key, json.loads(value)["event_time"]) == (b"1", "2025-10-20T00:00:00.000Z")
    rejected_df = spark.read.parquet(rig.job.path(monitor.REJECTED_TABLE))
    assert values(rejected_df, "station_id") == [(3,)]
    statistics_df = rig.job.read(monitor.STATISTICS_TABLE, monitor.STATISTICS_SCHEMA)
    assert values(statistics_df, "*") == [(0, 2, 1, 7.5, 7.5, 1.5, 1)]


@pytest.mark.parametrize("step", ["write_note", "move"])
@pytest.mark.parametrize("sink", ["station_status", "alert_messages"])
def test_write_error_fails_batch_and_retry_is_idempotent(spark, rig, step, sink):
    rig.sinks.create(spark)
    input_messages = [station_message(1, 0, bikes=0)], [weather_message(1, 0)]
    with inject_failure(step, sink), pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        rig.run(*input_messages)
    rig.run()
    assert rig.pairs() == [(1, 12.0)]
    assert (
        rig.sinks.alerts.read().count()
        == rig.sinks.alert_topic.read(spark).count()
        == 1
    )


def test_batch_ids_do_not_collide_across_jobs(spark, rig, tmp_path):
    rig.run([station_message(1, 0)], [weather_message(1, 0)])
    new_harness = MonitorHarness(spark, tmp_path / "successor")
    new_harness.sinks = rig.sinks
    new_harness.run([station_message(1, 0, station_id=2)], [weather_message(1, 0)])
    assert rig.pairs() == [(1, 12.0), (2, 12.0)]


def test_hourly_buckets_respect_join_tolerance_and_cannot_change_on_restart(rig):
    weather = [weather_message(1, 1_800, temp=1.0), weather_message(2, 1_801, temp=2.0)]
    rig.run([station_message(1, 0)], weather, rules=Rules(bucket_seconds=3_600))
    assert rig.pairs() == [(1, 1.0)]
    with pytest.raises(ValueError, match="bucket width"):
        rig.run()


def test_logs_rejected_message_count_and_plan_has_no_python_udfs(rig, caplog, capsys):
    delays = {1: 600, 2: 601, 3: -1}
    readings = [
        station_message(message_id, 0, delay=delay)
        for message_id, delay in delays.items()
    ]
    query = rig.start(readings, [weather_message(1, 0, delay=9_000)])
    with caplog.at_level("INFO", "dockpulse"):
        run_until_stopped(rig.job, query)
    assert "3 refused as untimely" in caplog.text
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_rejection_counts_are_stored_once_even_without_join_output(rig):
    readings = [station_message(1, 0), station_message(2, 0, delay=601)]
    query = rig.start(readings, [weather_message(1, 0, delay=9_000)])
    for _ in range(2):
        run_until_stopped(rig.job, query)
    run_until_stopped(rig.job, rig.start([station_message(3, 60)]))
    assert rig.pairs() == []
    assert values(rig.job.read(REFUSALS_TABLE, REFUSALS_SCHEMA), "*") == [(0, 3, 2, 0)]


def test_monitor_shuts_down_gracefully_on_sigterm(spark, rig):
    rig.job = StreamJob(spark, rig.job.folder, interval="200 milliseconds")
    original_conf = spark.conf.getAll
    query = rig.start([station_message(1, 0)], [weather_message(1, 0)])
    query.processAllAvailable()
    threading.Timer(0.5, os.kill, (os.getpid(), signal.SIGTERM)).start()
    run_until_stopped(rig.job, query)
    assert not query.isActive and query.exception() is None
    assert rig.pairs() == [(1, 12.0)]
    assert spark.conf.getAll == original_conf
