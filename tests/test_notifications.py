"""Tests for alert message formatting and delivery. All addresses and tokens are fake."""

import io
import json
import random
import time
import urllib.error
import urllib.request
import urllib.response

import pytest

from dockpulse.catalog import get_reference_sql
from dockpulse.plans import alerts
from dockpulse.schemas import TOPIC_SCHEMA
from dockpulse.sources import parquet
from dockpulse.sources.topics import FolderTopic
from dockpulse.streaming import delivery, notifier
from tests import support
from tests.support import (
    add_file,
    assert_same_rows,
    duckdb_records,
    message,
    collect_records,
    values,
)


def test_published_alerts_match_enriched_readings(spark, awkward_dir):
    readings = duckdb_records(
        f"{get_reference_sql('enrich_readings')} WHERE occupancy_rate < 10", awkward_dir
    )
    for reading in readings:
        reading["event_time"] = f"{reading['event_time']:%Y-%m-%dT%H:%M:%S}.000Z"
    published = collect_records(alerts.publish_alert_messages(spark, awkward_dir))
    decoded = [json.loads(row["value"]) for row in published]
    assert_same_rows(
        decoded, [{k: v for k, v in r.items() if v is not None} for r in readings]
    )
    for row, fields in zip(published, decoded):
        assert row["key"] == (
            str(fields["station_id"]) if "station_id" in fields else None
        )
        assert row["field_count"] == len(fields)
        assert row["occupancy_rate"] == fields["occupancy_rate"]
        assert row["event_time"].isoformat()[:19] == fields["event_time"][:19]


def test_nothing_is_published_without_alerts(spark, tmp_path):
    data_dir = support.write_tables(
        tmp_path,
        station_messages=[support.station_message(1, 0, bikes=2)],
        weather_messages=[support.weather_message(1, 0)],
    )
    assert alerts.publish_alert_messages(spark, data_dir).isEmpty()


def test_notifier_resumes_and_quarantines_undecodable_messages(job, tmp_path):
    topic = FolderTopic(str(tmp_path / "alerts"))
    for batch in (
        [message(1, 0), {**message(2, 1), "value": b"\xff"}],
        [message(3, 2)],
        [],
    ):
        add_file(topic.path, batch)
        notifier.start_notifier(job, topic).awaitTermination()
    outbox_df = job.read(notifier.OUTBOX_TABLE, notifier.OUTBOX_SCHEMA)
    assert values(outbox_df, "message_id", "channel") == [
        (1, "console"),
        (3, "console"),
    ]
    quarantined_df = job.read(notifier.UNDECODABLE_TABLE, TOPIC_SCHEMA)
    assert values(quarantined_df, "message_id", "value") == [(2, b"\xff")]
