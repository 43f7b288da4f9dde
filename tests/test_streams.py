"""Tests for streaming jobs: micro-batching, state management and restart recovery."""

import json

import pytest

from dockpulse import schemas
from dockpulse.catalog import get_all_queries, get_reference_sql
from dockpulse.sources import files, parquet, tables
from dockpulse.sources.topics import FolderTopic
from dockpulse.streaming import (
    alert_flow,
    dashboards,
    ingest,
    station_events,
    station_filters,
)
from dockpulse.streaming.end_to_end import run_all
from dockpulse.streaming.replay import replay
from dockpulse.streaming.runtime import StreamJob
from tests.support import (
    T0,
    add_file,
    assert_same_rows,
    at,
    inject_failure,
    duckdb_records,
    message,
    poll,
    collect_records,
    station_message,
    values,
    weather_message,
)

STREAMING_QUERIES = [
    name for name in get_all_queries() if "stream" in name and get_reference_sql(name)
]


@pytest.fixture
def feed(job, tmp_path):
    """Return a helper that publishes one batch per input topic and runs the job to completion."""

    def publish_and_run(start_query, *batches):
        topics = [
            FolderTopic(str(tmp_path / f"topic-{n}")) for n in range(len(batches))
        ]
        for topic, rows in zip(topics, batches):
            add_file(topic.path, rows)
        query = start_query(job, *topics)
        query.awaitTermination()
        return query

    return publish_and_run


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_are_independent_of_batch_boundaries(
    spark, side_by_side, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(
        files, "size_in_bytes", lambda *_: 3 * parquet.get_batch_bytes(spark)
    )
    actual = side_by_side(
        lambda name: collect_records(get_all_queries()[name](spark, awkward_dir))
    )
    assert_same_rows(actual, duckdb_records(get_reference_sql(name), awkward_dir))


def test_emits_final_rows_when_no_data_micro_batches_are_disabled(spark, awkward_dir):
    name = "stream_alert_incidents"
    config_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    session = spark.newSession()
    session.conf.set(config_key, "false")
    expected = duckdb_records(get_reference_sql(name), awkward_dir)
    assert_same_rows(
        collect_records(get_all_queries()[name](session, awkward_dir)), expected
    )
    assert session.conf.get(config_key) == "false"


def test_single_query_reads_unordered_backlog_once_in_balanced_batches(
    spark, job, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        files, "size_in_bytes", lambda *_: 4 * parquet.get_batch_bytes(spark)
    )
    topic = tables.station_topic(sample_dir)
    started_queries = []

    def start_query(*args):
        started_queries.append(station_filters.start_dedupe(*args))
        return started_queries[-1]

    replay(start_query, job, topic, drain=False)
    (query,) = started_queries
    batch_sizes = [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) < 1.3 * min(batch_sizes)
    assert sum(batch_sizes) == topic.scan(spark).count()
    assert count_state_rows(query) < 1.5 * max(batch_sizes)


def test_deduplicates_across_restarts_and_evicts_expired_state(job, feed):
    feed(
        station_filters.start_dedupe,
        [station_message(1, 0), station_message(2, 600, delay=0)],
    )
    duplicate = station_message(3, 0, delay=600)
    correction = station_message(4, 0, bikes=6, delay=600)
    feed(station_filters.start_dedupe, [duplicate, correction])
    query = feed(station_filters.start_dedupe, [station_message(5, 9_000)])
    clean_df = job.read("clean_readings", station_filters.CLEAN_READINGS_SCHEMA)
    expected = [(at(0), 5), (at(0), 6), (at(600), 5), (at(9_000), 5)]
    assert values(clean_df, "event_time", "bikes_available") == expected
    assert count_state_rows(query) == 1


def test_running_job_processes_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "BATCH_BYTES_PER_CORE", 1)
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(spark, str(tmp_path / "job"), interval="0 seconds")
    for i in range(3):
        add_file(topic.path, [station_message(i, i)])
    query = station_filters.start_dedupe(job, topic)
    job.catch_up(query, drain=False)
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [1] * 3


def test_cooldown_handles_station_exceeding_bursts_per_pass(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(alert_flow, "BURSTS_PER_PASS", 25)
    actual = collect_records(alert_flow.stream_alert_cooldown(spark, awkward_dir))
    assert_same_rows(
        actual, duckdb_records(get_reference_sql("stream_alert_cooldown"), awkward_dir)
    )


def test_emits_alerts_during_weather_stream_outage(job, feed):
    last_weather = [weather_message(1, 0)]
    feed(
        station_filters.start_low_readings,
        [station_message(1, 900, bikes=0)],
        last_weather,
    )
    query = feed(
        station_filters.start_low_readings, [station_message(2, 2_500, bikes=9)], []
    )
    low_readings_df = job.read("low_readings", station_filters.LOW_READINGS_SCHEMA)
    assert values(low_readings_df, "message_id", "weather_message_id") == [(1, None)]
    assert count_state_rows(query) == 0


def test_dashboard_updates_before_window_closes(spark, job, feed):
    for i, bikes in enumerate([4, 8]):
        feed(dashboards.start_window_occupancy, [station_message(i, i, bikes=bikes)])
        occupancy_df = spark.read.parquet(job.path("window_occupancy"))
        assert values(occupancy_df, "messages", "last_bikes") == [(i + 1, bikes)]


def test_transitions_follow_event_time_order_across_restarts(job, feed):
    start_query = station_events.start_stock_transitions
    feed(start_query, [station_message(1, 200, bikes=0)])
    feed(
        start_query,
        [
            station_message(2, 100, bikes=1, delay=500),
            station_message(3, 2_000, bikes=0),
        ],
    )
    transitions_df = job.read("transitions", station_events.TRANSITIONS_SCHEMA)
    assert values(transitions_df, "event_time", "change") == [(at(100), "raised")]

    job.drain()
    feed(start_query, [station_message(4, 2_100, bikes=2)])
    transitions_df = job.read("transitions", station_events.TRANSITIONS_SCHEMA)
    expected = [(at(100), "raised"), (at(2_100), "cleared")]
    assert values(transitions_df, "event_time", "change") == expected


def test_station_inactivity_is_reported_while_ongoing_and_closed_on_recovery(job, feed):
    def make_other_station_messages(start, end):
        return [
            station_message(10 + s, s, station_id=2) for s in range(start, end, 100)
        ]

    feed(
        station_events.start_silence_watch,
        [station_message(1, 0), *make_other_station_messages(0, 1_200)],
    )
    assert values(station_events.silences(job), "*") == [(1, at(0), None)]
    resumed_messages = [station_message(s, s) for s in range(1_200, 2_000, 300)]
    feed(
        station_events.start_silence_watch,
        [*resumed_messages, *make_other_station_messages(1_200, 2_000)],
    )
    assert values(station_events.silences(job), "*") == [(1, at(0), at(1_200))]


def test_cooldown_emits_first_alert_immediately_and_persists_across_restarts(job, feed):
    def read_passed_alerts():
        alerts_df = job.read("passed_alerts", alert_flow.PASSED_ALERTS_SCHEMA)
        return values(alerts_df, "message_id", "suppressed_before")

    feed(
        alert_flow.start_cooldown,
        [message(2, 0, station_id=1), message(1, 0, station_id=1)],
    )
    assert read_passed_alerts() == [(1, 0)]
    within_cooldown = message(3, 1_799, station_id=1)
    at_expiry = message(4, 1_800, station_id=1)
    feed(alert_flow.start_cooldown, [within_cooldown, at_expiry])
    assert read_passed_alerts() == [(1, 0), (4, 2)]


def test_ingest_publishes_each_station_record_once_and_quarantines_invalid_polls(
    spark, job, tmp_path
):
    poll_log_path = str(tmp_path / "polls")
    topic = FolderTopic(str(tmp_path / "topic"))
    first_batch = [
        poll(1, 0.9, [{"uid": 1, "bikes": "3"}, None]),
        poll(2, 0, [{}], http_status=503),
    ]
    for batch in (first_batch, [], [poll(3, 60, [{"uid": 2}])]):
        add_file(poll_log_path, batch, schemas.STATION_POLLS_SCHEMA)
        ingest.start_station_ingest(job, poll_log_path, topic).awaitTermination()

    published = values(topic.read(spark), "message_id", "key", "value")
    assert [row[:2] for row in published] == [(1, None), (2, None)]
    expected_payload = dict(
        zip(schemas.STATION_MESSAGE_SCHEMA.names, (1, None, 3, 0, 0, T0))
    )
    assert json.loads(published[0][2]) == expected_payload
    skipped_df = spark.read.parquet(job.path(ingest.SKIPPED_TABLE))
    assert values(skipped_df, "poll_id", "reason", "body") == [
        (2, "error_status", first_batch[1]["body"])
    ]


def test_end_to_end_pipeline_is_idempotent(spark, awkward_dir, tmp_path):
    def run_and_collect_outputs():
        log_paths = [
            tables.path(awkward_dir, f"{source}_polls")
            for source in ("station", "weather")
        ]
        run_all(spark, *log_paths, str(tmp_path))
        output_roots = ("topics", "archive", "reports")
        output_dirs = [
            path for root in output_roots for path in tmp_path.glob(f"{root}/*")
        ]
        output_dirs.append(tmp_path / "notifier/outbox")
        return {
            path.name: collect_records(spark.read.parquet(str(path)))
            for path in output_dirs
        }

    first_run = run_and_collect_outputs()
    second_run = run_and_collect_outputs()
    assert len(first_run) == 8 and all(first_run.values())
    assert (
        len(first_run["outbox"])
        == len(first_run["alert_messages"])
        == len(first_run["alert_log"])
    )
    for name in first_run:
        assert_same_rows(second_run[name], first_run[name])


def test_backfilled_polls_are_joined_exactly_once(spark, tmp_path):
    log_paths = [str(tmp_path / name) for name in ("station_polls", "weather_polls")]

    def run_pipeline(station_hours, weather_hours):
        station_polls = [
            poll(hour, hour * 3_600, [{"uid": hour}]) for hour in station_hours
        ]
        weather_polls = [
            {
                **poll(hour, hour * 3_600 + 60, []),
                "body": json.dumps({"main": {"temp": hour}}),
            }
            for hour in weather_hours
        ]
        add_file(log_paths[0], station_polls, schemas.STATION_POLLS_SCHEMA)
        add_file(log_paths[1], weather_polls, schemas.WEATHER_POLLS_SCHEMA)
        return values(
            run_all(spark, *log_paths, str(tmp_path / "system")), "station_id", "temp"
        )

    with inject_failure("write_note", "checkpoint/progress"), pytest.raises(OSError):
        run_pipeline([2, 4], [0, 4])
    assert run_pipeline([0], [2]) == [(0, 0.0), (2, 2.0), (4, 4.0)]
