"""Tests for the CLI, run in the shared test Spark session. The webhook URL is fake."""

import pytest

from dockpulse import cli
from dockpulse.catalog import get_all_queries
from tests.support import (
    history_row,
    message,
    poll,
    station_message,
    values,
    weather_message,
    write_tables,
)

INPUTS = {
    "station-polls": "station_polls",
    "stations": "station_messages",
    "weather": "weather_messages",
    "alerts": "alert_messages",
    "history": "station_status",
    "alert-log": "alert_log",
    "responses": "chat_responses",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cli"),
        station_polls=[poll(1, 0, [{"uid": 1, "lat": 52, "lng": 21}])],
        station_messages=[
            station_message(1, 0, bikes=0),
            station_message(2, 60, bikes=3),
        ],
        weather_messages=[weather_message(1, 0)],
        alert_messages=[message(1, 0, station_id=1)],
        station_status=[history_row(1, -9 * 86_400), history_row(2, 0)],
    )


@pytest.fixture
def run(spark, data_dir):
    """Return a CLI runner that expands ``+option`` to ``--option <input table path>``."""

    def expand_token(token):
        if not token.startswith("+"):
            return [token]
        return [f"--{token[1:]}", f"{data_dir}/{INPUTS[token[1:]]}.parquet"]

    return lambda line: cli.main(
        [arg for token in line.split() for arg in expand_token(token)]
    )


def test_list_describes_every_query(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "line, table, rows",
    [
        ("reports +history", "emptiest_stations", 1),
        ("quarantine +stations +weather", "clean_stations", 2),
        ("current-stations +history +stations", "current_stations", 1),
        ("daily-rollup +history --loads 2", "daily_rollup", 2),
        ("station-map +station-polls", "station_map", 1),
        ("notify +alerts --once", "outbox", 2),
        ("bot +alerts +responses --once", "receipts", 2),
        ("transitions +stations --drain --low-stock-percent 20", "transitions", 1),
    ],
)
def test_job_writes_output_table(spark, run, tmp_path, monkeypatch, line, table, rows):
    monkeypatch.setenv("DISCORD_WEBHOOK_URL", "https://chat.invalid/hook")
    monkeypatch.delenv("TELEGRAM_BOT_TOKEN", raising=False)
    run(f"{line} --output {tmp_path}")
    assert spark.read.parquet(str(tmp_path / table)).count() == rows


def test_query_prints_or_writes_result(spark, run, data_dir, tmp_path, capsys):
    run(f"query report_emptiest_stations --data {data_dir}")
    assert "Quay" in capsys.readouterr().out
    run(f"query rack_count_audit --data {data_dir} --output {tmp_path}")
    assert values(
        spark.read.parquet(str(tmp_path / "rack_count_audit")), "row_count"
    ) == [(2,)]


def test_monitor_reads_alert_rules_from_options(spark, run, tmp_path):
    sink_args = f"--alerts {tmp_path}/topic --archive {tmp_path}/archive --output {tmp_path}/job"
    run(f"monitor +stations +weather {sink_args} --once --low-stock-percent 20")
    alerts_df = spark.read.parquet(f"{tmp_path}/archive/alert_log")
    assert values(alerts_df, "occupancy_rate") == [(0.0,), (15.0,)]


def test_archive_load_backfill_expire_compact_and_query(spark, run, tmp_path, capsys):
    archive_arg = f"--archive {tmp_path}/archive"
    run(f"load +history +alert-log {archive_arg}")
    run(f"backfill +stations +weather {archive_arg}")
    run(f"expire {archive_arg}")
    obsolete_paths = capsys.readouterr().out.splitlines()
    assert obsolete_paths == [
        f"{tmp_path}/archive/station_status/event_date=2025-10-11/load=import"
    ]
    run(f"merge-files {archive_arg}")
    assert capsys.readouterr().out.splitlines() == obsolete_paths

    script = tmp_path / "bikes.sql"
    script.write_text("-- What is left.\nSELECT bikes_available FROM station_status;\n")
    run(f"sql {script} {archive_arg} --output {tmp_path}")
    assert values(spark.read.parquet(str(tmp_path / "bikes")), "*") == [(3,), (5,)]
