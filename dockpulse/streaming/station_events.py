"""Detect station state transitions: running low, recovering, going silent and resuming.

Messages arrive out of order. A streaming aggregation, with partial aggregation in each task,
reduces them to one row per station and second and buffers each row until the watermark passes it.
Each batch of finalized rows then needs only the previous state of its stations.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.functions.clock import seconds_between
from dockpulse.functions.stock import is_low
from dockpulse.operators.rows import filter_not_null
from dockpulse.plans.messages import filter_on_time_stations
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, make_struct
from dockpulse.sources import tables
from dockpulse.sources.topics import Topic
from dockpulse.streaming.replay import replay
from dockpulse.streaming.runtime import StreamJob

SILENCE_SECONDS = 300

TRANSITIONS_SCHEMA = make_struct(
    station_id=LONG, event_time=TIMESTAMP, change=STRING, occupancy_rate=DOUBLE
)
PRESENCE_SCHEMA = make_struct(station_id=LONG, event_time=TIMESTAMP, change=STRING)


def start_stock_transitions(
    job: StreamJob, stations: Topic, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append to ``transitions`` when a station enters or leaves the low-stock state."""
    valid_readings = filter_not_null(
        filter_on_time_stations(job.follow(stations), rules),
        "station_id",
        "occupancy_rate",
    )
    latest_rate = max_by("occupancy_rate", "message_id").alias("occupancy_rate")
    readings = _aggregate_with_watermark(job, valid_readings, rules, latest_rate)
    return job.append_with_carry_over(
        readings, "transitions", partial(stock_changes, rules=rules)
    )


def stock_changes(readings: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return the low-stock transitions and the latest reading of each station that is still low."""
    is_low_stock = is_low(rules)
    windowed_df = readings.withColumns(
        {
            "was_low": _over_station_window(lag(is_low_stock, 1, False)),
            "next": _over_station_window(lead("event_time")),
        }
    )
    changes = windowed_df.filter(
        (is_low_stock != col("was_low")) & ~col("carried")
    ).withColumn("change", when(is_low_stock, "raised").otherwise("cleared"))
    return changes.select(*TRANSITIONS_SCHEMA.names), windowed_df.filter(
        is_low_stock & isnull("next")
    )


def start_silence_watch(
    job: StreamJob, stations: Topic, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append to ``presence`` when a station starts (``heard``) or stops (``silent``) reporting.

    Messages with a null station ID are tracked as one station, since they show event-time progress.
    """
    messages = filter_on_time_stations(job.follow(stations), rules)
    sightings = _aggregate_with_watermark(
        job, messages, rules, count("*").alias("messages")
    )
    return job.append_with_carry_over(sightings, "presence", presence_changes)


def presence_changes(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the presence transitions and the latest row of each station that is still active.

    A station reported as silent is evicted from state and treated as new if it reports again.
    """
    (max_epoch_seconds,) = sightings.agg(F.max(unix_seconds("event_time"))).first()
    max_event_time = timestamp_seconds(lit(max_epoch_seconds))
    gap_before = seconds_between(_over_station_window(lag("event_time")), "event_time")
    gap_after = seconds_between("event_time", coalesce("next", max_event_time))
    windowed_df = sightings.withColumn(
        "next", _over_station_window(lead("event_time"))
    ).withColumns(
        {
            "heard": ~col("carried")
            & coalesce(gap_before > SILENCE_SECONDS, lit(True)),
            "silent": gap_after > SILENCE_SECONDS,
        }
    )
    change_types = array_compact(
        array(*[when(col(flag), flag) for flag in ("heard", "silent")])
    )
    changes = windowed_df.withColumn("change", explode(change_types)).select(
        *PRESENCE_SCHEMA.names
    )
    return changes, windowed_df.filter(isnull("next") & ~col("silent"))


def silences(job: StreamJob) -> DataFrame:
    """Return one row per silent period, with a null ``resumed_at`` if it is ongoing.

    A station has at most two transitions in five minutes, regardless of its message volume.
    """
    station_window = Window.partitionBy("station_id").orderBy("event_time", "change")
    return (
        filter_not_null(job.read("presence", PRESENCE_SCHEMA), "station_id")
        .withColumn("resumed_at", lead("event_time").over(station_window))
        .filter(col("change") == "silent")
        .select("station_id", col("event_time").alias("last_seen"), "resumed_at")
    )


def _aggregate_with_watermark(
    job: StreamJob, messages: DataFrame, rules: Rules, agg_expr: Column
) -> DataFrame:
    projected_df = messages.select(
        "message_id", "station_id", "occupancy_rate", "event_time"
    )
    watermarked_df = job.with_watermark(
        projected_df, "event_time", rules.lateness_seconds
    )
    return watermarked_df.groupBy("station_id", "event_time").agg(agg_expr)


def _over_station_window(window_expr: Column) -> Column:
    return window_expr.over(Window.partitionBy("station_id").orderBy("event_time"))


@query
def stream_stock_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert when a station runs low and one when it recovers, not one per poll."""
    job = StreamJob.one_off(spark, "transitions")
    replay(start_stock_transitions, job, tables.station_topic(data_dir))
    return job.read("transitions", TRANSITIONS_SCHEMA)


@query
def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that stopped reporting and so could not have raised a low-stock alert."""
    job = StreamJob.one_off(spark, "silences")
    replay(start_silence_watch, job, tables.station_topic(data_dir))
    return silences(job)
