"""Tests for the query plans and fallbacks that handle large tables and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from dockpulse.catalog import get_all_queries, get_reference_sql
from dockpulse.operators import joins, timeline
from dockpulse.plans import enrichment, reports
from dockpulse.rules import DEFAULT_RULES
from dockpulse.streaming.pairing import join_weather
from dockpulse.streaming.runtime import StreamJob
from tests.support import (
    assert_same_rows,
    duckdb_records,
    physical_plan,
    collect_records,
    values,
)

LOOKUP_QUERIES = [
    "bucket_width_comparison",
    "enrich_nearest_weather",
    "enrich_readings",
    "late_message_audit",
    "readings_without_weather",
    "stream_below_usual_level",
]


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size for (size,) in values(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def wide_session(spark):
    """Create a session with 16 shuffle partitions and AQE off, so they are never coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def hub(wide_session):
    """Generate a month of rows for a single station to simulate a hot key."""
    return wide_session.range(0, 43_200, 1, 4).select(
        col("id").alias("message_id"),
        lit(1).alias("station_id"),
        timestamp_seconds(col("id") * 60).alias("event_time"),
    )


def test_report_prunes_columns_and_avoids_global_sort(spark, awkward_dir):
    plan = physical_plan(reports.report_emptiest_stations(spark, awkward_dir))
    (scanned_cols,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    required_cols = ["station_id", "name", "bikes_available", "occupancy_rate"]
    assert re.findall(r"(\w+)#", scanned_cols) == required_cols
    assert "TakeOrderedAndProject" in plan and "partial_avg" in plan
    assert plan.count("Exchange") == 1


def test_small_weather_table_is_broadcast_without_shuffle(spark, awkward_dir):
    plan = physical_plan(enrichment.enrich_readings(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_results_are_unchanged_when_lookup_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    expected = duckdb_records(get_reference_sql(name), awkward_dir)
    assert_same_rows(
        collect_records(get_all_queries()[name](spark, awkward_dir)), expected
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(hub, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    lookup_df = hub.sparkSession.range(3).toDF("station_id")
    assert (
        largest_partition_share(
            joins.join_lookup(hub, lookup_df, ["station_id"], lookup_rows=3)
        )
        < 0.2
    )


def test_window_operators_spread_hot_key_across_partitions(hub):
    keys = ["station_id"]
    windowed_dfs = [
        timeline.with_lag_lead(
            hub, keys, ["event_time"], previous=["message_id"]
        ).filter("previous_message_id = message_id - 1"),
        timeline.find_consecutive_runs(
            hub, keys, "event_time", same=["message_id"]
        ).filter("next_at IS NOT NULL"),
        timeline.with_running_aggregates(
            hub, keys, "event_time", "sum", {"earlier": lit(1)}
        ).filter("earlier = message_id AND earlier > 0"),
    ]
    for df in windowed_dfs:
        assert df.count() == hub.count() - 1
        assert largest_partition_share(df) < 0.2


def test_aggregate_join_spreads_large_group_across_partitions(hub):
    hub.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = hub.withColumn("station_id", least(col("message_id") % 50, lit(10)))
    aggregates_df = skewed_df.groupBy("station_id").agg(
        count("*").alias("size"), F.min("message_id")
    )
    joined_df = joins.join_group_aggregates(
        skewed_df, aggregates_df, ["station_id"], "message_id"
    )
    assert (
        joined_df.filter(col("min(message_id)") == col("station_id")).count()
        == hub.count()
    )
    assert largest_partition_share(joined_df) < 0.3


def test_weather_join_partitioning_is_independent_of_row_order(hub, tmp_path):
    session = hub.sparkSession
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = StreamJob(session, str(tmp_path))
    timestamp = timestamp_seconds(lit(0))
    weather_df = session.range(1).select(timestamp.alias("weather_time"))

    def get_partition_ids(sort_order):
        readings_df = hub.sortWithinPartitions(sort_order).withColumn(
            "event_time", timestamp
        )
        joined_df = join_weather(job, readings_df, weather_df, DEFAULT_RULES)
        return joined_df.select("message_id", spark_partition_id())

    asc_df = get_partition_ids(asc("message_id"))
    desc_df = get_partition_ids(desc("message_id"))
    assert values(asc_df, "*") == values(desc_df, "*")
    assert largest_partition_share(asc_df) < 0.3


def test_only_boundary_rows_are_shuffled_twice(hub):
    lagged_df = timeline.with_lag_lead(
        hub, ["station_id"], ["event_time"], previous=["message_id"]
    )
    branches = physical_plan(lagged_df).split("Range")
    interior_ops, boundary_ops = (
        re.findall(r"(?:- |\) )(Filter|\w*Exchange)", branch) for branch in branches
    )
    assert (interior_ops, boundary_ops) == (
        ["Filter", "Exchange"],
        ["Exchange", "Filter", "ReusedExchange"],
    )


@pytest.mark.parametrize(
    "name", ["alert_recovery_times", "archive_write_delay", "daily_emptiest_stations"]
)
def test_history_is_not_rescanned_after_aggregation(spark, awkward_dir, name):
    assert "station_status" not in str(
        get_all_queries()[name](spark, awkward_dir).inputFiles()
    )


def test_fleet_timeline_does_not_sort_history(spark, awkward_dir):
    assert "Sort" not in physical_plan(
        get_all_queries()["fleet_timeline"](spark, awkward_dir)
    )
