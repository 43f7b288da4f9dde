"""Sensitivity analysis for the alert threshold and the lateness limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from dockpulse.catalog import query
from dockpulse.functions.clock import seconds_between, utc_date
from dockpulse.functions.stock import is_low
from dockpulse.operators.rows import filter_not_null, union_by_name
from dockpulse.plans import messages
from dockpulse.sources import tables

THRESHOLDS_PERCENT = (5, 10, 15, 20, 25)
LATENESS_LIMITS_SECONDS = (60, 300, 600, 1_800, 3_600)


def compare_thresholds(
    history: DataFrame, thresholds: Sequence[int] = THRESHOLDS_PERCENT
) -> DataFrame:
    """Count the history rows and stations that would alert, per day and threshold.

    All thresholds are counted in one aggregation, so only each station's daily totals are exploded.
    """
    threshold_counts = [
        struct(
            lit(percent).alias("threshold_pct"),
            count_if(col("occupancy_rate") < percent).alias("alerts"),
        )
        for percent in thresholds
    ]
    return (
        filter_not_null(history, "occupancy_rate")
        .groupBy(utc_date("event_time").alias("event_date"), "station_id")
        .agg(count("*").alias("samples"), array(*threshold_counts).alias("outcomes"))
        .select("event_date", "station_id", "samples", inline("outcomes"))
        .groupBy("event_date", "threshold_pct")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("alerts").alias("alerts"),
            count("station_id").alias("stations"),
            count(when(col("alerts") > 0, col("station_id"))).alias(
                "alerting_stations"
            ),
        )
    )


def compare_lateness_limits(
    readings: DataFrame,
    weather: DataFrame,
    limits: Sequence[int] = LATENESS_LIMITS_SECONDS,
) -> DataFrame:
    """Count the messages and low-stock readings streaming jobs would drop, per topic and limit.

    Messages timestamped after their arrival are dropped under any limit and are not counted.
    """

    def compute_delays(
        topic: str, df: DataFrame, time_col: str, low_stock: Column
    ) -> DataFrame:
        delay = seconds_between(time_col, "received_at")
        return df.select(
            lit(topic).alias("topic"), delay.alias("delay"), low_stock.alias("low")
        )

    def build_limit_metrics(limit: int) -> Column:
        is_late = col("delay") > limit
        return struct(
            lit(limit).alias("limit_seconds"),
            count("*").alias("messages"),
            count_if(is_late).alias("refused"),
            count_if(is_late & col("low")).alias("refused_low"),
        )

    topic_delays = [
        compute_delays("station", readings, "event_time", is_low()),
        compute_delays("weather", weather, "weather_time", lit(False)),
    ]
    return (
        union_by_name(topic_delays)
        .filter(col("delay") >= 0)
        .groupBy("topic")
        .agg(array(*map(build_limit_metrics, limits)).alias("outcomes"))
        .select("topic", inline("outcomes"))
    )


@query
def alert_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily alerts and alerting stations for thresholds of 5 to 25 percent."""
    return compare_thresholds(tables.history(spark, data_dir))


@query
def lateness_limit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and low-stock readings dropped by lateness limits of 1 to 60 minutes."""
    return compare_lateness_limits(*messages.read_topic_readings(spark, data_dir))
