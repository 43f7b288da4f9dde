"""Measure the timing, duration and frequency of bike shortages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    bucket,
    seconds_between,
    utc_date,
)
from dockpulse.functions.stock import is_full, is_low
from dockpulse.functions.text import report_figure
from dockpulse.operators.joins import join_lookup
from dockpulse.operators.rows import top_n_per_key, filter_not_null
from dockpulse.operators.timeline import (
    find_consecutive_runs,
    with_lag_lead,
    with_running_aggregates,
)
from dockpulse.plans.readings import STALE_SECONDS, deduplicate_readings
from dockpulse.sources import tables
from dockpulse.sources.scratch import materialize, materialize_with_metric

CHRONIC_DAYS = 3


def find_shortage_episodes(history: DataFrame) -> DataFrame:
    """Find runs of low-stock readings, with minimum occupancy and recovery time, if observed."""
    readings = deduplicate_readings(history, ["occupancy_rate"]).withColumn(
        "low", is_low()
    )
    episodes = find_consecutive_runs(
        readings,
        ["station_id"],
        "event_time",
        same=["low"],
        max_gap_seconds=STALE_SECONDS,
        least=["occupancy_rate"],
        keep=col("low"),
    )
    recovery_observed = seconds_between("last_at", "next_at") <= STALE_SECONDS
    return episodes.select(
        "station_id",
        col("first_at").alias("started_at"),
        col("last_at").alias("last_low_at"),
        when(recovery_observed, col("next_at")).alias("recovered_at"),
        col("length").alias("readings"),
        col("occupancy_rate").alias("min_occupancy"),
    )


def compute_service_levels(history: DataFrame) -> DataFrame:
    """Compute the seconds each station was observed, low on stock and full per day.

    Each reading is valid until the next one or until it goes stale. Intervals are split at midnight.
    """
    flagged = history.withColumn("full", is_full())
    readings = deduplicate_readings(flagged, ["occupancy_rate"], ["full"])
    intervals = with_lag_lead(
        readings, ["station_id"], ["event_time"], following=["event_time"]
    )
    start = unix_micros("event_time")
    end = least(
        unix_micros("next_event_time"), start + STALE_SECONDS * MICROS_PER_SECOND
    )
    days = sequence(
        bucket("event_time", SECONDS_PER_DAY),
        bucket(timestamp_micros(end - 1), SECONDS_PER_DAY),
    )
    day_start = col("day") * (SECONDS_PER_DAY * MICROS_PER_SECOND)
    duration_micros = col("held")

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(when(condition, duration_micros).otherwise(0)) / MICROS_PER_SECOND

    return (
        filter_not_null(intervals, "next_event_time")
        .withColumn("day", explode(days))
        .withColumn(
            "held",
            least(end, day_start + SECONDS_PER_DAY * MICROS_PER_SECOND)
            - greatest(start, day_start),
        )
        .withColumn("service_date", date_from_unix_date(col("day").cast("int")))
        .groupBy("station_id", "service_date")
        .agg(
            (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            sum_seconds_if(is_low()).alias("low_seconds"),
            sum_seconds_if(col("full")).alias("full_seconds"),
            (
                F.sum(duration_micros * col("occupancy_rate")) / F.sum(duration_micros)
            ).alias("weighted_occupancy"),
        )
    )


def compute_recovery_times(alert_log: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the time from each alerted reading to the station's next reading that is not low.

    Alerts and stocked readings are unioned into one timeline per station to avoid a range join
    between each alert and all later readings.
    """
    key_cols = ["station_id", "event_time"]
    alerts = alert_log.select(*key_cols, lit(True).alias("alert"))
    stocked_readings = history.filter(~is_low()).select(
        *key_cols, lit(False).alias("alert")
    )
    timeline = materialize(
        filter_not_null(alerts.unionByName(stocked_readings), *key_cols)
        .groupBy(*key_cols)
        .agg(
            count_if("alert").alias("logged_rows"),
            bool_or(~col("alert")).alias("stocked"),
        ),
        "instants",
    )
    recovery_cols = {"recovered_at": when(col("stocked"), col("event_time"))}
    return (
        with_running_aggregates(
            timeline, ["station_id"], "event_time", "min", recovery_cols, ahead=True
        )
        .filter(col("logged_rows") > 0)
        .select(
            "station_id",
            col("event_time").alias("alert_time"),
            "logged_rows",
            "recovered_at",
            seconds_between("event_time", "recovered_at").alias("recovery_seconds"),
        )
    )


def find_alert_streaks(alert_log: DataFrame) -> DataFrame:
    """Find streaks of at least three consecutive days with alerts for each station."""
    daily_alerts = (
        filter_not_null(alert_log, "station_id")
        .groupBy("station_id", utc_date("event_time").alias("day"))
        .agg(count_distinct("event_time").alias("readings"))
    )
    row_number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    latest_date = alert_log.select(utc_date(F.max("event_time"))).scalar()
    return (
        daily_alerts.withColumn("streak", date_sub("day", row_number))
        .groupBy("station_id", "streak")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("readings").alias("alert_readings"),
        )
        .filter(col("days") >= CHRONIC_DAYS)
        .withColumn("ongoing", col("last_date") == latest_date)
        .drop("streak")
    )


def rank_emptiest_stations_daily(history: DataFrame, count: int = 10) -> DataFrame:
    """Rank each day's emptiest stations and include their previous-day rank.

    To avoid ranking every station, the previous rank is computed only for the top ``count``, by
    counting the stations that sorted at or before each of them on the previous day.
    """
    daily_stats = (
        filter_not_null(history, "station_id", "occupancy_rate")
        .groupBy(utc_date("event_time").alias("event_date"), "station_id")
        .agg(
            report_figure(avg("occupancy_rate")).alias("avg_occupancy_pct"),
            F.count("*").alias("row_count"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy(unix_date("event_date"))
    previous_occupancy = F.max("avg_occupancy_pct").over(
        station_window.rangeBetween(-1, -1)
    )
    daily_stats = materialize(
        daily_stats.withColumn("earlier_pct", previous_occupancy), "station-days"
    )

    top_stations = top_n_per_key(
        daily_stats,
        ["event_date"],
        ["avg_occupancy_pct", "station_id"],
        count,
        "day_rank",
    )
    top_stations, row_count = materialize_with_metric(
        top_stations, "listed-stations", F.count("*")
    )
    previous_day_stats = daily_stats.select(
        date_add("event_date", 1).alias("event_date"),
        col("avg_occupancy_pct").alias("rival_pct"),
        col("station_id").alias("rival_id"),
    )
    ranks_at_or_before = struct("rival_pct", "rival_id") <= struct(
        "earlier_pct", "station_id"
    )
    stations_to_rank = filter_not_null(top_stations, "earlier_pct")
    previous_ranks = (
        join_lookup(
            previous_day_stats,
            stations_to_rank,
            ["event_date"],
            row_count,
            ranks_at_or_before,
            identity="rival_id",
        )
        .groupBy("event_date", "station_id")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_stations.join(
        previous_ranks, ["event_date", "station_id"], "left"
    ).select(
        "event_date",
        "day_rank",
        "station_id",
        "avg_occupancy_pct",
        "row_count",
        "previous_rank",
    )


@query
def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive low-stock readings into episodes with start, end and minimum occupancy."""
    return find_shortage_episodes(tables.history(spark, data_dir))


@query
def station_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each station was low or full per day, and its time-weighted occupancy."""
    return compute_service_levels(tables.history(spark, data_dir))


@query
def alert_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long the station took to recover from low stock after each logged alert."""
    return compute_recovery_times(
        tables.alert_log(spark, data_dir), tables.history(spark, data_dir)
    )


@query
def chronic_alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with alerts on consecutive days, which may need more bikes or regular visits."""
    return find_alert_streaks(tables.alert_log(spark, data_dir))


@query
def daily_emptiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten emptiest stations with their previous-day rank."""
    return rank_emptiest_stations_daily(tables.history(spark, data_dir))
