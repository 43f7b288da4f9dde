"""Completeness, duplicate and latency checks for the monitor's writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket_start, seconds_between
from dockpulse.functions.stock import is_low
from dockpulse.operators.quantiles import banded_quantiles
from dockpulse.operators.rows import union_by_name
from dockpulse.plans.alerts import decode_valid_alerts
from dockpulse.sources import tables
from dockpulse.sources.scratch import materialize


def alert_discrepancies(history: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return readings whose counts of low-stock history rows and logged alerts differ."""
    datasets = {"history_rows": history.filter(is_low()), "logged_rows": alert_log}
    return _find_count_mismatches(datasets, first_step="archived", second_step="logged")


def publishing_discrepancies(
    alert_log: DataFrame, alert_messages: DataFrame
) -> DataFrame:
    """Return readings whose counts of logged alerts and alert topic messages differ.

    Readings from before the topic's oldest retained message are excluded, since their messages
    may have expired.
    """
    datasets = {
        "logged_rows": alert_log,
        "published_rows": decode_valid_alerts(alert_messages),
    }
    within_retention = (
        col("event_time") >= alert_messages.select(F.min("received_at")).scalar()
    )
    return _find_count_mismatches(
        datasets, first_step="logged", second_step="published"
    ).filter(within_retention)


def write_delays(history: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum write latency per processing hour."""
    grouped_by_delay = history.groupBy(
        bucket_start("processed_at", SECONDS_PER_HOUR).alias("hour_start"),
        "processed_at",
        seconds_between("event_time", "processed_at").alias("delay"),
    )
    counts = materialize(grouped_by_delay.count(), "write-delays")
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    delays = banded_quantiles(
        counts, ["hour_start"], "delay", band_width=1, percents=percentiles
    )
    batch_counts = counts.groupBy("hour_start").agg(
        count_distinct("processed_at").alias("batches")
    )
    return delays.join(batch_counts, "hour_start").select(
        "hour_start", col("group_size").alias("row_count"), "batches", *percentiles
    )


def _find_count_mismatches(
    datasets: Mapping[str, DataFrame], first_step: str, second_step: str
) -> DataFrame:
    """Compare two tables' row counts per reading in one aggregation and classify each mismatch."""
    reading_keys = ["station_id", "event_time"]
    first_count, second_count = map(col, datasets)
    finding = (
        when(second_count == 0, f"not_{second_step}")
        .when(first_count == 0, f"not_{first_step}")
        .when(second_count < first_count, f"fewer_{second_step}")
        .otherwise(f"more_{second_step}")
    )
    return (
        union_by_name(
            [
                df.select(*reading_keys, lit(True).alias(name))
                for name, df in datasets.items()
            ]
        )
        .groupBy(*reading_keys)
        .agg(*[count(name).alias(name) for name in datasets])
        .filter(first_count != second_count)
        .withColumn("finding", finding)
    )


@query
def reconcile_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate alerts by comparing the history with the alert table."""
    return alert_discrepancies(
        tables.history(spark, data_dir), tables.alert_log(spark, data_dir)
    )


@query
def reconcile_alert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpublished or duplicate alerts by comparing the alert log with the alert topic."""
    alert_messages = tables.alert_topic(data_dir).read(spark)
    return publishing_discrepancies(tables.alert_log(spark, data_dir), alert_messages)


@query
def archive_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly archive write latency to expose pipeline stalls."""
    return write_delays(tables.history(spark, data_dir))
