"""Tests for audits against hand-computed results. The corrupted message is synthetic."""

from dockpulse import schemas
from dockpulse.plans import archive_health, enrichment, messages, topic_health
from tests.support import (
    at,
    frame,
    history_row,
    message,
    station_message,
    values,
    weather_message,
)


def test_quarantine_preserves_raw_bytes_and_writes_valid_rows(spark, tmp_path):
    malformed = {**message(2, 0), "value": b"\xff{"}
    negative_count = station_message(3, 0, bikes=-1)
    future_dated = weather_message(2, 60, delay=-1)
    stations_df = frame(
        spark,
        [station_message(1, 0, delay=9_000), malformed, negative_count],
        schemas.TOPIC_SCHEMA,
    )
    weather_df = frame(
        spark, [weather_message(1, 0), future_dated], schemas.TOPIC_SCHEMA
    )

    quarantined_df = topic_health.quarantine(stations_df, weather_df, str(tmp_path))
    assert values(quarantined_df, "topic", "message_id", "reason", "value") == [
        ("station", 2, "not_an_object", malformed["value"]),
        ("station", 3, "bad_count", negative_count["value"]),
        ("weather", 2, "future_time", future_dated["value"]),
    ]
    clean_stations_df = spark.read.parquet(str(tmp_path / "clean_stations"))
    assert values(clean_stations_df, "message_id", "bikes_available") == [(1, 5)]
    clean_weather_df = spark.read.parquet(str(tmp_path / "clean_weather"))
    assert values(clean_weather_df, "message_id", "temp") == [(1, 12.0)]


def test_alert_is_attributed_to_trigger_that_completes_its_join(spark, tmp_path):
    station_rows = [
        station_message(1, 20, bikes=1, name="Pier"),
        station_message(2, 20, bikes=2),
    ]
    weather_rows = [weather_message(1, 0), weather_message(2, 299)]
    metrics_df = enrichment.record_triggers(
        messages.filter_on_time_stations(
            frame(spark, station_rows, schemas.TOPIC_SCHEMA)
        ),
        messages.filter_on_time_weather(
            frame(spark, weather_rows, schemas.TOPIC_SCHEMA)
        ),
        str(tmp_path),
    )
    counts = values(metrics_df, "trigger_start", "row_count", "alert_count")
    assert counts == [(at(20), 2, 1), (at(300), 2, 1)]
    alerts_df = spark.read.parquet(str(tmp_path / "trigger_alerts"))
    assert values(alerts_df, "*") == [(at(20), "Pier", 5.0), (at(300), "Pier", 5.0)]


def test_alert_reconciliation_starts_at_earliest_retained_message(spark):
    def make_alert(message_id, second):
        return message(
            message_id, second, station_id=1, event_time=at(second).isoformat()
        )

    logged = [
        history_row(n, second) for n, second in enumerate([-60, 0, 60, 120, 180, 180])
    ]
    published = [
        make_alert(n, second) for n, second in enumerate([0, 120, 120, 180, 240])
    ]
    discrepancies_df = archive_health.publishing_discrepancies(
        frame(spark, logged, schemas.ALERT_LOG_SCHEMA),
        frame(spark, published, schemas.TOPIC_SCHEMA),
    )
    assert values(discrepancies_df, "event_time", "finding") == [
        (at(60), "not_published"),
        (at(120), "more_published"),
        (at(180), "fewer_published"),
        (at(240), "not_logged"),
    ]
