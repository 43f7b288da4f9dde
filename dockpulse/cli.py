"""Command-line interface: one subcommand per job, plus ``query`` for the named queries."""

import argparse
import dataclasses
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dockpulse.catalog import get_all_queries, get_description
from dockpulse.models import next_hour, station_types
from dockpulse.plans import (
    archiving,
    readings,
    reports,
    station_map,
    station_tables,
    topic_health,
    upkeep,
)
from dockpulse.plans.notifications import ChatAccounts
from dockpulse.rules import Rules
from dockpulse.session import build_session
from dockpulse.sources import parquet, tables
from dockpulse.sources.archive import ArchiveTable
from dockpulse.sources.chats import ChatClient, LiveChatClient, RecordedChatClient
from dockpulse.sources.database import Database
from dockpulse.sources.topics import topic_at
from dockpulse.streaming import (
    alert_flow,
    dashboards,
    delivery,
    ingest,
    poller,
    station_events,
    station_filters,
)
from dockpulse.streaming.end_to_end import run_all
from dockpulse.streaming.monitor import MonitorSinks, start_monitor
from dockpulse.streaming.notifier import start_notifier
from dockpulse.streaming.runtime import StreamJob, run_until_stopped

_TOPIC_HELP = "a folder or kafka://host:port/topic"
_RULE_OPTIONS = {
    rule.name.replace("_", "-"): {
        "type": rule.type,
        "default": rule.default,
        "help": "default: %(default)s",
    }
    for rule in dataclasses.fields(Rules)
}

OPTIONS = {
    "feeds": {"required": True, "help": "CSV file with the header feed_id,url"},
    "poll-log": {
        "required": True,
        "help": "folder of the Parquet log that gets the responses",
    },
    "station-polls": {
        "required": True,
        "help": "Parquet log of the station feeds' responses",
    },
    "weather-polls": {
        "required": True,
        "help": "Parquet log of the weather service's responses",
    },
    "stations": {
        "required": True,
        "type": topic_at,
        "help": f"station topic: {_TOPIC_HELP}",
    },
    "weather": {
        "required": True,
        "type": topic_at,
        "help": f"weather topic: {_TOPIC_HELP}",
    },
    "alerts": {
        "required": True,
        "type": topic_at,
        "help": f"alert topic: {_TOPIC_HELP}",
    },
    "history": {
        "required": True,
        "help": "history table: a Parquet location or a JDBC URL",
    },
    "alert-log": {"required": True, "help": "Parquet export of the alert table"},
    "archive": {
        "required": True,
        "help": "folder that holds the history and alert tables",
    },
    "output": {
        "required": True,
        "help": "folder for the job's own tables and progress",
    },
    "jdbc-url": {
        "help": "also copy both tables to this database, as DB_USER with DB_PASSWORD"
    },
    "trigger": {
        "default": "10 seconds",
        "help": "interval between batches (%(default)s)",
    },
    "once": {"action": "store_true", "help": "process what is there, then stop"},
    "drain": {
        "action": "store_true",
        "help": "like --once, but emit everything and end for good",
    },
    "outbox": {"required": True, "help": "the outbox table that notify or bot fills"},
    "receipts": {
        "required": True,
        "help": "the receipts table that deliver or bot fills",
    },
    "responses": {
        "help": "contact nobody, and answer posts from this Parquet log of responses"
    },
    "posts-per-second": {
        "type": float,
        "default": 1.0,
        "help": "for each service (%(default)s)",
    },
    "kept-days": {
        "type": int,
        "default": upkeep.RETENTION_DAYS,
        "help": "days kept in full",
    },
    "loads": {
        "type": int,
        "default": 1,
        "help": "number of loads to split the new rows into",
    },
    **_RULE_OPTIONS,
}
_STREAM_OPTIONS = ("output", "trigger", "once", "drain")
_CHAT_OPTIONS = ("responses", "posts-per-second")

# Streaming jobs and their input options, in parameter order.
_STREAM_JOBS = {
    "ingest-stations": (ingest.start_station_ingest, "station-polls", "stations"),
    "ingest-weather": (ingest.start_weather_ingest, "weather-polls", "weather"),
    "dedupe": (station_filters.start_dedupe, "stations"),
    "low-readings": (station_filters.start_low_readings, "stations", "weather"),
    "below-usual": (station_filters.start_below_usual, "stations", "history"),
    "window-occupancy": (dashboards.start_window_occupancy, "stations"),
    "weather-report": (dashboards.start_weather_report, "stations", "weather"),
    "transitions": (station_events.start_stock_transitions, "stations"),
    "silences": (station_events.start_silence_watch, "stations"),
    "cooldown": (alert_flow.start_cooldown, "alerts"),
    "incidents": (alert_flow.start_incidents, "alerts"),
    "alert-load": (alert_flow.start_alert_load, "alerts"),
}

# Batch jobs that read the history table and write to an output directory.
_HISTORY_JOBS = {
    "reports": reports.write_reports,
    "compact": readings.compact,
    "station-versions": station_tables.write_station_versions,
    "forecast": next_hour.run_forecast,
    "low-stock-risk": next_hour.run_risk,
    "station-types": station_types.learn_types,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session or creating a new one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in get_all_queries().items():
            print(f"{name}: {get_description(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = active_session or build_session(
        f"dockpulse {args.command}", args.local_cores, settings
    )
    try:
        args.run(spark, args)
    finally:
        if not active_session:
            spark.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dockpulse", description="Bike-share station monitoring."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str, help_from: Callable | None = None
    ):
        subparser = subparsers.add_parser(
            name, help=get_description(help_from or handler).replace("``", "")
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    subparsers.add_parser("list", help="Print the named queries and what they answer.")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    sql_parser = add_command("sql", _sql, "archive")
    sql_parser.add_argument(
        "script", type=Path, help="file with one Spark SQL statement"
    )
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="store the result in this folder, don't show it"
        )

    topics = ("stations", "weather")
    add_command("poll", _poll, "feeds", "poll-log", *_STREAM_OPTIONS).set_defaults(
        trigger="60 seconds"
    )
    add_command(
        "run-all", _run_all, "station-polls", "weather-polls", "output", *_RULE_OPTIONS
    )
    add_command(
        "monitor",
        _monitor,
        *topics,
        "alerts",
        "archive",
        "jdbc-url",
        *_STREAM_OPTIONS,
        *_RULE_OPTIONS,
    )
    add_command("notify", _notify, "alerts", *_STREAM_OPTIONS)
    add_command("deliver", _deliver, "outbox", *_CHAT_OPTIONS, *_STREAM_OPTIONS)
    add_command("bot", _bot, "alerts", *_CHAT_OPTIONS, *_STREAM_OPTIONS)
    add_command("retry", _retry, "receipts", "outbox", "output", *_CHAT_OPTIONS)
    for name, (start, *inputs) in _STREAM_JOBS.items():
        rule_options = (
            _RULE_OPTIONS if "rules" in inspect.signature(start).parameters else ()
        )
        handler = _make_stream_command(start, inputs, takes_rules=bool(rule_options))
        add_command(
            name, handler, *inputs, *_STREAM_OPTIONS, *rule_options, help_from=start
        )
    add_command("load", _load, "history", "alert-log", "archive")
    add_command("backfill", _backfill, *topics, "archive", *_RULE_OPTIONS)
    add_command("expire", _expire, "archive", "kept-days")
    add_command("merge-files", _merge_files, "archive")
    add_command("quarantine", _quarantine, *topics, "output")
    add_command(
        "current-stations", _current_stations, "history", "stations", "output", "loads"
    )
    add_command("daily-rollup", _daily_rollup, "history", "output", "loads")
    add_command("station-map", _station_map, "station-polls", "output")
    for name, job in _HISTORY_JOBS.items():
        add_command(
            name, _make_history_command(job), "history", "output", help_from=job
        )
    return parser


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of input tables."""
    _write_or_show(
        get_all_queries()[args.name](spark, args.data), args.output, args.name
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run custom SQL against the archive's ``station_status`` and ``alert_log`` tables."""
    for table_factory in (ArchiveTable.history, ArchiveTable.alerts):
        table = table_factory(spark, args.archive)
        table.read().createOrReplaceTempView(table.name)
    _write_or_show(
        spark.sql(args.script.read_text(encoding="utf-8")),
        args.output,
        args.script.stem,
    )


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the station feeds or the weather service and log the responses."""
    feeds = poller.read_feeds(spark, args.feeds)
    _run_stream(spark, args, poller.start_poller, feeds, args.poll_log)


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline end to end: ingest, join, archive, alert, notify and report."""
    channels = ChatAccounts.from_environment(os.environ).channels()
    run_all(
        spark,
        args.station_polls,
        args.weather_polls,
        args.output,
        _build_rules(args),
        channels,
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Join station readings with weather, archive the results, and store and publish alerts."""
    database = _build_database(args.jdbc_url) if args.jdbc_url else None
    sinks = MonitorSinks.under(spark, args.archive, args.alerts, database)
    _run_stream(
        spark,
        args,
        start_monitor,
        args.stations,
        args.weather,
        sinks,
        _build_rules(args),
    )


def _notify(spark: SparkSession, args: Namespace) -> None:
    """Queue outbox notifications for the console and chat services enabled in the environment."""
    channels = ChatAccounts.from_environment(os.environ).channels()
    _run_stream(spark, args, start_notifier, args.alerts, channels)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Deliver outbox notifications to the console or their chat services."""
    _run_stream(
        spark, args, delivery.start_delivery, args.outbox, _build_chats(spark, args)
    )


def _bot(spark: SparkSession, args: Namespace) -> None:
    """Print every alert and post it to the chat services enabled in the environment."""
    channels = ChatAccounts.from_environment(os.environ).channels()
    _run_stream(
        spark,
        args,
        delivery.start_bot,
        args.alerts,
        channels,
        _build_chats(spark, args),
    )


def _retry(spark: SparkSession, args: Namespace) -> None:
    """Retry failed notifications and write undeliverable ones to a dead-letter table."""
    dead_letter_path = f"{args.output}/{delivery.UNDELIVERABLE_TABLE}"
    delivery.retry_failed(
        spark, args.receipts, args.outbox, dead_letter_path, _build_chats(spark, args)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Create the archive tables and import Parquet exports into them."""
    archiving.load_archive(spark, args.history, args.alert_log, args.archive)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill readings missing from the archive using the messages retained in the topics."""
    history = ArchiveTable.history(spark, args.archive)
    rejects_path = f"{args.archive}/rejected/backfill"
    archiving.backfill(
        args.stations, args.weather, history, rejects_path, _build_rules(args)
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Replace expired archive days with hourly rollups and print the obsolete directories."""
    history = ArchiveTable.history(spark, args.archive)
    upkeep.expire(history, f"{args.archive}/hourly_history", args.kept_days)
    for path in history.retired_paths():
        print(path)


def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's small files for past days and print the obsolete directories."""
    for table_factory in (ArchiveTable.history, ArchiveTable.alerts):
        table = table_factory(spark, args.archive)
        upkeep.merge_files(table)
        for path in table.retired_paths():
            print(path)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split both input topics into tables of valid and quarantined records."""
    topic_health.quarantine(
        args.stations.read(spark), args.weather.read(spark), args.output
    )


def _current_stations(spark: SparkSession, args: Namespace) -> None:
    """Update the table of each station's latest state."""
    sources = _read_history(spark, args), args.stations.read(spark)
    station_tables.update_current_stations(
        *sources, f"{args.output}/current_stations", args.loads
    )


def _daily_rollup(spark: SparkSession, args: Namespace) -> None:
    """Merge newly archived rows into the daily station rollup."""
    path = f"{args.output}/daily_rollup"
    station_tables.update_daily_rollup(_read_history(spark, args), path, args.loads)


def _station_map(spark: SparkSession, args: Namespace) -> None:
    """Write the map layer from the logged feed responses."""
    station_map.write_map_layer(
        tables.read_station_polls_at(spark, args.station_polls), args.output
    )


def _make_stream_command(
    start: Callable, inputs: Sequence[str], takes_rules: bool
) -> Callable:
    def run(spark: SparkSession, args: Namespace) -> None:
        input_values = [
            (
                _read_history(spark, args)
                if name == "history"
                else getattr(args, name.replace("-", "_"))
            )
            for name in inputs
        ]
        settings = {"rules": _build_rules(args)} if takes_rules else {}
        _run_stream(spark, args, start, *input_values, **settings)

    return run


def _make_history_command(job: Callable[[DataFrame, str], object]) -> Callable:
    return lambda spark, args: job(_read_history(spark, args), args.output)


def _write_or_show(df: DataFrame, output_dir: str | None, table_name: str) -> None:
    if output_dir:
        parquet.write_table(df, output_dir, table_name)
    else:
        df.show(truncate=False)


def _run_stream(
    spark: SparkSession, args: Namespace, start: Callable, *inputs, **settings
) -> None:
    """Run ``start(job, *inputs, **settings)`` until stopped, or per ``--once`` or ``--drain``."""
    job = StreamJob(
        spark, args.output, None if args.once or args.drain else args.trigger
    )
    run_until_stopped(job, start(job, *inputs, **settings))
    if args.drain:
        job.drain()
        run_until_stopped(job, start(job, *inputs, **settings))


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        **{rule.name: getattr(args, rule.name) for rule in dataclasses.fields(Rules)}
    )


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.history.startswith("jdbc:"):
        return _build_database(args.history).read(spark, "station_status")
    return tables.read_history_at(spark, args.history)


def _build_chats(spark: SparkSession, args: Namespace) -> ChatClient:
    if args.responses:
        return RecordedChatClient(spark.read.parquet(args.responses))
    return LiveChatClient(
        ChatAccounts.from_environment(os.environ).urls(), args.posts_per_second
    )


def _build_database(url: str) -> Database:
    env_vars = {"user": "DB_USER", "password": "DB_PASSWORD"}
    return Database(
        url, {key: os.environ[v] for key, v in env_vars.items() if v in os.environ}
    )
