"""Tests for approximate aggregates and samples against exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from dockpulse.catalog import get_reference_sql
from dockpulse.plans import estimates
from dockpulse.sources import tables
from tests.support import T0, duckdb_records, collect_records, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows_by(data_dir, key):
    groups = defaultdict(list)
    for row in duckdb_records(get_reference_sql("dated_history"), data_dir):
        groups[key(row)].append(row)
    return groups


def sorted_occupancy_rates(rows):
    return sorted(
        row["occupancy_rate"] for row in rows if row["occupancy_rate"] is not None
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    truncate_to_hour = {"minute": 0, "second": 0, "microsecond": 0}
    rows_by_hour = group_rows_by(
        data_dir, lambda row: row["event_time"].replace(**truncate_to_hour)
    )
    hourly_quantiles = collect_records(
        estimates.approx_occupancy_quantiles(spark, data_dir)
    )
    assert len(hourly_quantiles) == sum(
        1 for rows in rows_by_hour.values() if sorted_occupancy_rates(rows)
    )
    for quantiles in hourly_quantiles:
        rates = sorted_occupancy_rates(rows_by_hour[quantiles["hour_start"]])
        assert quantiles["samples"] == len(rates)
        for column, probability in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert quantiles[column] in rates
            assert (
                bisect_left(rates, quantiles[column])
                <= (probability + 0.01) * len(rates) + 1
            )
            assert (
                bisect_right(rates, quantiles[column])
                >= (probability - 0.01) * len(rates) - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_date = group_rows_by(
        data_dir, lambda row: row["station_id"] is not None and row["utc"].date()
    )
    del rows_by_date[False]
    result = collect_records(estimates.approx_active_stations(spark, data_dir))
    assert {r["event_date"]: r["row_count"] for r in result} == {
        d: len(rows_by_date[d]) for d in rows_by_date
    }
    for row in result:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            window_dates = [
                day
                for day in rows_by_date
                if 0 <= (row["event_date"] - day).days < window_days
            ]
            window_rows = [r for day in window_dates for r in rows_by_date[day]]
            low_stock_rows = [
                r
                for r in window_rows
                if r["occupancy_rate"] is not None and r["occupancy_rate"] < 10
            ]
            for column, rows in (
                ("stations", window_rows),
                ("low_stations", low_stock_rows),
            ):
                exact_count = len({r["station_id"] for r in rows})
                assert row[column + suffix] == pytest.approx(
                    exact_count, rel=0.05, abs=3
                )


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    history_df = spark.range(0, 90_000, 1, 1).select(
        xxhash64("id").alias("station_id"),
        lit(50.0).alias("occupancy_rate"),
        timestamp_seconds(lit(T0)).alias("event_time"),
    )
    count_columns = ["stations", "stations_7d", "low_stations"]
    (baseline,) = values(estimates.active_stations(history_df), *count_columns)
    assert baseline == pytest.approx((90_000, 90_000, 0), rel=0.02)
    duplicated_df = history_df.union(history_df).repartition(40)
    assert values(estimates.active_stations(duplicated_df), *count_columns) == [
        baseline
    ]


def test_heavy_hitter_stations_are_found_within_error_bounds(spark, data_dir):
    alerts = values(tables.alert_log(spark, data_dir), "station_id")
    exact_counts = Counter(
        station_id for (station_id,) in alerts if station_id is not None
    )
    total = exact_counts.total()
    approx_counts = {
        s: (n, t)
        for s, n, t in estimates.approx_noisiest_stations(spark, data_dir).collect()
    }
    assert {s for s, n in exact_counts.items() if n >= 0.002 * total} <= set(
        approx_counts
    )
    for station_id, (alerts, total_alerts) in approx_counts.items():
        assert exact_counts[station_id] >= 0.001 * total and total_alerts == total
        assert abs(alerts - exact_counts[station_id]) <= 0.001 * total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    station_id = when(row_id % 3 == 0, -1).when(row_id % 300 == 1, -2).otherwise(row_id)
    result = estimates.noisiest_stations(
        spark.range(900_000).select(station_id.alias("station_id"))
    )
    counts = dict(values(result, "station_id", "alerts"))
    assert counts == pytest.approx({-1: 300_000, -2: 3_000}, abs=900)


def test_stratified_sample_is_weighted_representative_and_deterministic(
    spark, data_dir
):
    strata = group_rows_by(data_dir, lambda row: (row["rain_label"], row["temp_label"]))
    sample = collect_records(estimates.sample_history_by_weather(spark, data_dir))
    for stratum, rows in strata.items():
        sampled_rows = [
            row for row in sample if (row["rain_label"], row["temp_label"]) == stratum
        ]
        ids = {row["id"] for row in sampled_rows}
        assert len(ids) == len(sampled_rows) == min(len(rows), 1_000)
        assert ids <= {row["id"] for row in rows}
        assert {row["weight"] for row in sampled_rows} == {
            len(rows) / len(sampled_rows)
        }
        tolerance = (
            5
            * statistics.pstdev(sorted_occupancy_rates(rows))
            / math.sqrt(len(sorted_occupancy_rates(sampled_rows)))
        )
        assert (
            abs(
                statistics.fmean(sorted_occupancy_rates(sampled_rows))
                - statistics.fmean(sorted_occupancy_rates(rows))
            )
            <= tolerance
        )
    repartitioned_sample_df = estimates.weather_sample(
        tables.history(spark, data_dir).repartition(5)
    )
    assert values(repartitioned_sample_df, "id") == sorted(
        (row["id"],) for row in sample
    )
