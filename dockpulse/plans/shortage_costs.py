"""Measure the impact of shortages: lost rentals and notification delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import (
    SECONDS_PER_HOUR,
    bucket,
    seconds_between,
    utc_hour,
)
from dockpulse.operators.rows import filter_not_null
from dockpulse.plans.alerts import decode_valid_alerts
from dockpulse.plans.shortages import find_shortage_episodes
from dockpulse.plans.usage import compute_bike_deltas
from dockpulse.sources import tables

CHAT_SERVICES = ("discord", "telegram")


def lost_pickups(history: DataFrame) -> DataFrame:
    """Estimate lost pickups for each station that ran empty, as empty time times hour-of-day demand.

    Demand is the pickup rate while the station had bikes, excluding van visits. Empty time is
    reported as unknown for hours of the day in which the station was never observed with bikes.
    """
    was_empty = col("previous_bikes_available") <= 0
    duration = col("span")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    hourly_stats = (
        compute_bike_deltas(history)
        .filter(~col("by_van"))
        .groupBy("station_id", utc_hour("previous_event_time"))
        .agg(
            sum_if(was_empty, duration).alias("empty"),
            sum_if(~was_empty, duration).alias("stocked"),
            sum_if(~was_empty & (col("step") < 0), -col("step")).alias("pickups"),
        )
    )
    has_known_demand = col("stocked") > 0
    demand_rate = try_divide("pickups", "stocked")
    return (
        hourly_stats.groupBy("station_id")
        .agg(
            F.sum("empty").alias("empty_seconds"),
            sum_if(~has_known_demand, col("empty")).alias("unknown_seconds"),
            sum_if(has_known_demand, col("empty") * demand_rate).alias("lost_pickups"),
            F.sum("pickups").alias("seen_pickups"),
        )
        .filter(col("empty_seconds") > 0)
    )


def summarize_shortage_notifications(
    history: DataFrame, alert_messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize alerts and chat deliveries per episode within the alert topic's retention period.

    The join key includes the hour to avoid skew from stations with many alerts.
    """
    deliveries = (
        responses.filter(
            col("channel").isin(*CHAT_SERVICES) & (col("http_status") < 400)
        )
        .groupBy("message_id")
        .agg(F.min("responded_at").alias("accepted_at"))
    )
    notifications = (
        filter_not_null(decode_valid_alerts(alert_messages), "station_id", "event_time")
        .join(deliveries, "message_id", "left")
        .groupBy(col("station_id").alias("alerted_id"), "event_time")
        .agg(
            count("*").alias("alerts"),
            count("accepted_at").alias("delivered"),
            *[F.min(name).alias(name) for name in ("received_at", "accepted_at")],
        )
    )
    within_retention = (
        col("started_at") >= alert_messages.select(F.min("received_at")).scalar()
    )
    episode_hours = explode(
        sequence(
            bucket("started_at", SECONDS_PER_HOUR),
            bucket("last_low_at", SECONDS_PER_HOUR),
        )
    )
    join_conditions = [
        col("station_id") == col("alerted_id"),
        col("hour") == bucket("event_time", SECONDS_PER_HOUR),
        col("event_time").between(col("started_at"), col("last_low_at")),
    ]
    delivery_status = (
        when(col("alerts") == 0, "not_published")
        .when(col("delivered") == 0, "not_delivered")
        .otherwise("delivered")
    )
    return (
        find_shortage_episodes(history)
        .filter(within_retention)
        .withColumn("hour", episode_hours)
        .join(notifications, join_conditions, "left")
        .groupBy("station_id", "started_at", "last_low_at")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in ("alerts", "delivered")],
            F.min("received_at").alias("first_published_at"),
            seconds_between("started_at", F.min("accepted_at")).alias("notice_seconds"),
        )
        .withColumn("finding", delivery_status)
    )


@query
def estimate_lost_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals each station lost while empty, to identify costly shortages."""
    return lost_pickups(tables.history(spark, data_dir))


@query
def trace_shortage_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chat notification delivery status and latency for each shortage."""
    return summarize_shortage_notifications(
        tables.history(spark, data_dir),
        tables.alert_topic(data_dir).read(spark),
        tables.chat_responses(spark, data_dir),
    )
