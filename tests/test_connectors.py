"""Offline tests for the HTTP feed, Kafka and JDBC connectors. All addresses and keys are fake."""

import http.client
import io
import urllib.error
import urllib.request
import urllib.response
import uuid

import pytest

from dockpulse import schemas
from dockpulse.plans.messages import decode_stations
from dockpulse.sources.database import Database
from dockpulse.sources.topics import FolderTopic, KafkaTopic, from_kafka, topic_at
from dockpulse.streaming import ingest, monitor, poller
from dockpulse.streaming.runtime import StreamJob
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    frame,
    history_row,
    poll,
    collect_records,
    station_message,
    values,
    weather_message,
)


@pytest.mark.parametrize(
    "outcome, response",
    [
        (b'{"name": "\xc5\xbb\xff"}', (200, '{"name": "Ż\ufffd"}')),
        (
            urllib.error.HTTPError("https://feed.invalid", 503, "busy", {}, None),
            (503, None),
        ),
        (TimeoutError(), (None, None)),
        (http.client.IncompleteRead(b"{"), (None, None)),
    ],
)
def test_http_get_returns_response_instead_of_raising(monkeypatch, outcome, response):
    def fake_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return urllib.response.addinfourl(
            io.BytesIO(outcome), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert poller.http_get("https://feed.invalid") == response


def test_poller_logs_every_feed_per_trigger_for_ingestion(spark, job, tmp_path):
    feeds_csv = tmp_path / "feeds.csv"
    feeds_csv.write_text(
        "feed_id,url\n7,https://up.invalid/?key=made-up\n8,https://down.invalid\n"
    )
    body = poll(0, 0, [{"uid": 5, "bikes": 2}])["body"]
    log_dir = str(tmp_path / "polls")
    topic = FolderTopic(str(tmp_path / "topic"))

    def fake_http_get(url):
        return (200, body) if "key" in url else (None, None)

    poller_job = StreamJob(spark, str(tmp_path / "polling"), interval=None)
    for _ in range(2):
        feeds = poller.read_feeds(spark, str(feeds_csv))
        poller.start_poller(
            poller_job, feeds, log_dir, fake_http_get
        ).awaitTermination()
    polls_df = spark.read.parquet(log_dir)
    assert (
        values(polls_df, "feed_id", "http_status") == [(7, 200)] * 2 + [(8, None)] * 2
    )
    assert len(set(values(polls_df, "poll_id"))) == 4 and "made-up" not in str(
        collect_records(polls_df)
    )

    ingest.start_station_ingest(job, log_dir, topic).awaitTermination()
    readings_df = decode_stations(topic.read(spark))
    assert values(readings_df, "station_id", "bikes_available") == [(5, 2)] * 2


def test_kafka_url_is_parsed_into_connector_options():
    topic = topic_at(
        "kafka://one.invalid:9092,two.invalid:9092/stations?startingOffsets=latest"
    )
    servers = {"kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092"}
    expected_options = {**servers, "subscribe": "stations", "startingOffsets": "latest"}
    assert topic.consumer_options() == expected_options
    assert topic.producer_options().items() >= {**servers, "topic": "stations"}.items()
    assert (
        KafkaTopic("one.invalid", "alerts").consumer_options()["startingOffsets"]
        == "earliest"
    )
    assert topic_at("topics/alerts") == FolderTopic("topics/alerts")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        topic_at("kafka://one.invalid:9092")


def test_kafka_message_ids_are_unique_and_monotonic_per_partition(spark):
    metadata_types = {
        "partition": schemas.INT,
        "offset": schemas.LONG,
        "timestamp": schemas.TIMESTAMP,
    }
    schema = schemas.make_struct(
        key=schemas.BINARY, value=schemas.BINARY, **metadata_types
    )
    partition_offsets = [(0, 0), (1, 0), (0, 1), (999, 1), (0, 2**40)]
    rows = [
        {"partition": p, "offset": o, "timestamp": at(n)}
        for n, (p, o) in enumerate(partition_offsets)
    ]
    messages_df = from_kafka(frame(spark, rows, schema))
    schemas.require_schema(messages_df.schema, schemas.TOPIC_SCHEMA, "a Kafka topic")
    ids = [
        message_id for _, message_id in values(messages_df, "received_at", "message_id")
    ]
    assert ids == sorted(set(ids))


@pytest.fixture
def database(spark, tmp_path):
    """Return an empty in-memory database, using the embedded Derby that ships with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


def test_mirror_inserts_only_missing_rows(spark, database):
    rows = [
        history_row(n * 2**40, n, station_id=2**62 + n, rain=None) for n in range(5)
    ]
    for _ in range(2):
        database.create(spark, "station_status", schemas.HISTORY_SCHEMA)
    assert database.read(spark, "station_status").isEmpty()
    assert database.indexed_columns(spark, "station_status") == {
        "id",
        "event_time",
        "station_id",
    }
    for batch in (rows[1:3], [], rows):
        database.mirror(frame(spark, batch, schemas.HISTORY_SCHEMA), "station_status")
    assert_same_rows(collect_records(database.read(spark, "station_status")), rows)


def test_monitor_mirrors_history_and_alerts_to_database(spark, job, database, tmp_path):
    topics = FolderTopic(str(tmp_path / "stations")), FolderTopic(
        str(tmp_path / "weather")
    )
    sinks = monitor.MonitorSinks.under(
        spark, str(tmp_path / "archive"), database=database
    )
    add_file(topics[0].path, [station_message(1, 0, bikes=0), station_message(2, 60)])
    add_file(topics[1].path, [weather_message(1, 0)])
    monitor.start_monitor(job, *topics, sinks).awaitTermination()
    for table, expected_count in ((sinks.history, 2), (sinks.alerts, 1)):
        mirrored_rows = collect_records(database.read(spark, table.name))
        assert len(mirrored_rows) == expected_count
        assert_same_rows(
            mirrored_rows, collect_records(table.read().select(*table.schema.names))
        )
