"""End-to-end pipeline from logged responses to reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds

from dockpulse import schemas
from dockpulse.catalog import query
from dockpulse.functions.stock import is_low
from dockpulse.functions.weather import is_wet
from dockpulse.operators.rows import union_by_name
from dockpulse.plans.enrichment import pair_with_weather
from dockpulse.plans.messages import station_readings, weather_readings
from dockpulse.plans.notifications import CONSOLE_ONLY, Channels
from dockpulse.plans.reports import summarize_stations, write_reports
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.sources import files, parquet, tables
from dockpulse.sources.scratch import materialize, new_scratch_path
from dockpulse.sources.topics import FolderTopic
from dockpulse.streaming.ingest import start_station_ingest, start_weather_ingest
from dockpulse.streaming.monitor import MonitorSinks, write_batch
from dockpulse.streaming.notifier import start_notifier
from dockpulse.streaming.runtime import StreamJob, alongside


def run_all(
    spark: SparkSession,
    station_polls_path: str,
    weather_polls_path: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    channels: Channels = CONSOLE_ONLY,
) -> DataFrame:
    """Run the ingest, join, archive, alert, notify and report stages; return the history table.

    Each stage resumes from its checkpoint, so a rerun processes only newly added poll files,
    regardless of their poll timestamps.
    """

    def create_job(name: str) -> StreamJob:
        return StreamJob(
            spark, f"{output_dir}/{name}", interval=None, idle_batches=False
        )

    stations, weather, alerts = (
        FolderTopic(f"{output_dir}/topics/{name}_messages")
        for name in ("station", "weather", "alert")
    )
    sinks = MonitorSinks.under(spark, f"{output_dir}/archive", alerts)

    with alongside(
        start_station_ingest(create_job("station_ingest"), station_polls_path, stations)
    ):
        start_weather_ingest(
            create_job("weather_ingest"), weather_polls_path, weather
        ).awaitTermination()
    join_new_loads(create_job("monitor"), stations, weather, sinks, rules)
    history = sinks.history.read()
    with alongside(start_notifier(create_job("notifier"), alerts, channels)):
        write_reports(history, f"{output_dir}/reports")
    return history


def join_new_loads(
    job: StreamJob,
    stations: FolderTopic,
    weather: FolderTopic,
    sinks: MonitorSinks,
    rules: Rules,
) -> None:
    """Incrementally join station and weather messages and write new pairs to the monitor's sinks.

    Assumes each topic has a single publisher whose load names sort in publication order. Each
    batch records its end offsets (load counts) before writing, so an interrupted batch is replayed
    with the same input.
    """
    spark = job.spark
    progress_path = job.path("checkpoint/progress")
    sinks.create(spark)
    loads = {topic: topic.loads(spark) for topic in (stations, weather)}
    latest_offsets = [len(loads[stations]), len(loads[weather])]

    def read_loads(topic: FolderTopic, start: int, end: int) -> DataFrame:
        return parquet.read_subfolders(
            spark, topic.path, schemas.TOPIC_SCHEMA, loads[topic][start:end]
        )

    batch_id, committed_offsets = files.read_json_file(
        spark, progress_path, default=[0, [0, 0]]
    )
    while committed_offsets != latest_offsets:
        end_offsets = job.fixed(f"loads-{batch_id}", latest_offsets)
        new_readings = station_readings(
            read_loads(stations, committed_offsets[0], end_offsets[0]), rules
        )
        all_weather = weather_readings(read_loads(weather, 0, end_offsets[1]), rules)
        joined_dfs = [pair_with_weather(new_readings, all_weather, rules)]
        if committed_offsets[0] and committed_offsets[1] < end_offsets[1]:
            new_weather = weather_readings(
                read_loads(weather, committed_offsets[1], end_offsets[1]), rules
            )
            prior_messages = read_loads(stations, 0, committed_offsets[0]).filter(
                _is_within_weather_range(new_weather, rules)
            )
            joined_dfs.append(
                pair_with_weather(
                    station_readings(prior_messages, rules), new_weather, rules
                )
            )
        write_batch(
            materialize(union_by_name(joined_dfs), "pairs"), batch_id, job, sinks, rules
        )
        batch_id = batch_id + 1
        committed_offsets = end_offsets
        files.write_note(spark, progress_path, [batch_id, committed_offsets])


def _is_within_weather_range(weather: DataFrame, rules: Rules) -> Column:
    """Build a predicate for messages within the time range of the weather buckets.

    Relies on ingestion setting ``received_at`` to the poll timestamp.
    """
    bucket_bounds = weather.agg(F.min("bucket"), F.max("bucket") + 1).first()
    return col("received_at").between(
        *[
            timestamp_seconds(lit(bound).cast("long") * rules.bucket_seconds)
            for bound in bucket_bounds
        ]
    )


@query
def polls_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the logged responses and return per-station metrics."""
    poll_paths = tables.path(data_dir, "station_polls"), tables.path(
        data_dir, "weather_polls"
    )
    return summarize_stations(
        run_all(spark, *poll_paths, new_scratch_path(spark, "system")),
        count_if(is_wet()).alias("wet_records"),
        count_if(is_low()).alias("alerts"),
    )
