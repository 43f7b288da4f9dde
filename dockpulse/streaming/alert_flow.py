"""Streaming jobs that reduce alert noise: cooldowns, incident grouping and alert load metrics.

These jobs use arrival timestamps, so the topic must be read in arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    get,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    session_window,
    sort_array,
    struct,
    transform,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    seconds_between,
)
from dockpulse.operators.joins import join_lookup
from dockpulse.operators.rows import top_n_per_key, filter_not_null, union_by_name
from dockpulse.plans.alerts import decode_valid_alerts
from dockpulse.schemas import DOUBLE, LONG, TIMESTAMP, make_struct
from dockpulse.session import overridden
from dockpulse.sources import tables
from dockpulse.sources.scratch import materialize_with_metric
from dockpulse.sources.topics import Topic
from dockpulse.streaming.replay import replay
from dockpulse.streaming.runtime import StreamJob

# Maximum number of bursts per station that a task processes in one iteration.
BURSTS_PER_PASS = 20_000

COOLDOWN_SECONDS = 1_800
INCIDENT_GAP_SECONDS = 1_800

PASSED_ALERTS_SCHEMA = make_struct(
    message_id=LONG,
    station_id=LONG,
    received_at=TIMESTAMP,
    occupancy_rate=DOUBLE,
    suppressed_before=LONG,
)
INCIDENTS_SCHEMA = make_struct(
    station_id=LONG,
    opened_at=TIMESTAMP,
    last_alert_at=TIMESTAMP,
    alerts=LONG,
    min_occupancy=DOUBLE,
    max_rain=DOUBLE,
)
ALERT_LOAD_SCHEMA = make_struct(
    window_start=TIMESTAMP, alerts=LONG, stations=LONG, empty_stations=LONG
)


def start_cooldown(job: StreamJob, alerts: Topic) -> StreamingQuery:
    """Append at most one alert per station every 30 minutes to ``passed_alerts``."""
    decoded = decode_valid_alerts(job.follow(alerts)).withColumn(
        "alerts", lit(1).cast("long")
    )
    projected = decoded.select(
        "message_id", "station_id", "received_at", "occupancy_rate", "alerts"
    )
    return job.append_with_carry_over(projected, "passed_alerts", cool_down)


def cool_down(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Suppress alerts that arrive during their station's cooldown.

    Alerts with a null station ID always pass. For the rest, the result depends on the previous
    passed alert, so each station is processed sequentially, up to ``BURSTS_PER_PASS`` bursts per
    iteration. Remaining bursts within the current cooldown are collapsed into a count, and later
    ones are processed in the next iteration.

    Returns:
        The passed alerts and the carry-over state: each station's last passed alert, with the
        ``alerts`` count since then.
    """
    unkeyed_alerts = alerts.filter(isnull("station_id")).withColumn(
        "suppressed_before", lit(0)
    )
    passed_dfs, state_dfs = [unkeyed_alerts], []
    pending = filter_not_null(alerts, "station_id")
    conf_overrides = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(BURSTS_PER_PASS)
    }
    while True:
        with overridden(alerts.sparkSession, conf_overrides):
            chains, unfinished_count = materialize_with_metric(
                _build_cooldown_chains(pending), "cooldowns", count_if("more")
            )
        passed_dfs.append(_extract_passed_alerts(chains))
        last_passed = element_at("passes", -1)
        state_struct = last_passed.withField(
            "alerts", col("alerts") - last_passed.earlier
        )
        state_df = chains.select(
            "station_id", "more", "until", inline(array(state_struct))
        )
        state_dfs.append(state_df.filter(~col("more")))
        if not unfinished_count:
            return union_by_name(
                [df.select(*PASSED_ALERTS_SCHEMA.names) for df in passed_dfs]
            ), union_by_name(state_dfs)
        pending = _get_pending_alerts(alerts, state_df.filter("more"), unfinished_count)


def _build_cooldown_chains(alerts: DataFrame) -> DataFrame:
    """Apply the cooldown to each station's first ``BURSTS_PER_PASS`` bursts.

    A burst is a group of alerts with the same timestamp. Unsuppressed bursts go in ``passes``.
    """
    bursts = alerts.groupBy("station_id", "carried", "received_at").agg(
        F.min("message_id").alias("message_id"),
        min_by("occupancy_rate", "message_id").alias("occupancy_rate"),
        F.sum("alerts").alias("alerts"),
    )
    order_by = [desc("carried"), "received_at"]
    running_total = F.sum("alerts").over(
        Window.partitionBy("station_id").orderBy(*order_by)
    )
    burst = struct(
        "number", "carried", "received_at", "message_id", "occupancy_rate", "earlier"
    )
    sorted_bursts = sort_array(collect_list(burst))

    def append_if_cooldown_elapsed(acc: Column, candidate: Column) -> Column:
        elapsed_seconds = seconds_between(
            element_at(acc, -1).received_at, candidate.received_at
        )
        return when(elapsed_seconds < COOLDOWN_SECONDS, acc).otherwise(
            array_append(acc, candidate)
        )

    return (
        top_n_per_key(bursts, ["station_id"], order_by, BURSTS_PER_PASS, "number")
        .withColumn("earlier", running_total - col("alerts"))
        .groupBy("station_id")
        .agg(
            aggregate(
                sorted_bursts, F.slice(sorted_bursts, 1, 1), append_if_cooldown_elapsed
            ).alias("passes"),
            F.sum("alerts").alias("alerts"),
            max_by("received_at", "number").alias("until"),
            (count("*") == BURSTS_PER_PASS).alias("more"),
        )
    )


def _extract_passed_alerts(chains: DataFrame) -> DataFrame:
    def add_suppressed_count(burst: Column, index: Column) -> Column:
        suppressed_count = burst.earlier - get("passes", index - 1).earlier - 1
        return burst.withField("suppressed_before", coalesce(suppressed_count, lit(0)))

    passed_alerts = chains.select(
        "station_id", inline(transform("passes", add_suppressed_count))
    )
    return passed_alerts.filter(~col("carried"))


def _get_pending_alerts(
    alerts: DataFrame, state_df: DataFrame, stations: int
) -> DataFrame:
    """Return the carry-over state and unprocessed alerts of unfinished stations.

    Alerts within a cooldown take its start timestamp, so they collapse into a single burst.
    """
    progress = state_df.select(
        "station_id", "until", col("received_at").alias("passed_at")
    )
    is_unprocessed = ~col("carried") & (col("received_at") > col("until"))
    in_cooldown = seconds_between("passed_at", "received_at") < COOLDOWN_SECONDS
    remaining = join_lookup(
        alerts, progress, ["station_id"], stations, is_unprocessed
    ).withColumn(
        "received_at", when(in_cooldown, col("passed_at")).otherwise(col("received_at"))
    )
    return union_by_name([state_df.withColumn("carried", lit(True)), remaining])


def start_incidents(job: StreamJob, alerts: Topic) -> StreamingQuery:
    """Sessionize each station's alerts with a 30-minute gap and append them to ``incidents``."""
    decoded = filter_not_null(decode_valid_alerts(job.follow(alerts)), "station_id")
    projected = decoded.select("station_id", "received_at", "occupancy_rate", "rain")
    incidents = (
        job.with_watermark(projected, "received_at", lateness_seconds=0)
        .groupBy(
            "station_id",
            session_window("received_at", f"{INCIDENT_GAP_SECONDS} seconds"),
        )
        .agg(
            F.min("received_at").alias("opened_at"),
            F.max("received_at").alias("last_alert_at"),
            count("*").alias("alerts"),
            F.min("occupancy_rate").alias("min_occupancy"),
            F.max("rain").alias("max_rain"),
        )
    )
    return job.append_to(incidents, "incidents", INCIDENTS_SCHEMA)


def start_alert_load(job: StreamJob, alerts: Topic) -> StreamingQuery:
    """Append alert and station counts to ``alert_load`` for 1-hour windows sliding by 15 minutes.

    A two-stage aggregation gives exact distinct counts without storing sets of stations in state.
    """
    decoded = decode_valid_alerts(job.follow(alerts))
    projected = decoded.select("station_id", "received_at", "bikes_available")
    sliding_window = window(
        "received_at",
        f"{SECONDS_PER_HOUR} seconds",
        f"{SECONDS_PER_QUARTER_HOUR} seconds",
    )
    empty_station_id = when(col("fewest_bikes") <= 0, col("station_id"))
    alert_load = (
        job.with_watermark(projected, "received_at", lateness_seconds=0)
        .groupBy(sliding_window, "station_id")
        .agg(count("*").alias("alerts"), F.min("bikes_available").alias("fewest_bikes"))
        .groupBy("window")
        .agg(
            F.sum("alerts").alias("alerts"),
            count("station_id").alias("stations"),
            count(empty_station_id).alias("empty_stations"),
        )
        .withColumn("window_start", col("window.start"))
    )
    return job.append_to(alert_load, "alert_load", ALERT_LOAD_SCHEMA)


@query
def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one alert per station every 30 minutes, with the count suppressed before it."""
    job = StreamJob.one_off(spark, "cooldown")
    replay(start_cooldown, job, tables.alert_topic(data_dir), drain=False)
    return job.read("passed_alerts", PASSED_ALERTS_SCHEMA)


@query
def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's alerts into incidents using session windows."""
    job = StreamJob.one_off(spark, "incidents")
    replay(start_incidents, job, tables.alert_topic(data_dir))
    return job.read("incidents", INCIDENTS_SCHEMA)


@query
def stream_sliding_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerting stations in 1-hour windows sliding by 15 minutes."""
    job = StreamJob.one_off(spark, "alert-load")
    replay(start_alert_load, job, tables.alert_topic(data_dir))
    return job.read("alert_load", ALERT_LOAD_SCHEMA)
