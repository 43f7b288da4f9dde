"""Tests for model accuracy on held-out data and for fitted values against NumPy."""

import datetime
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from dockpulse import schemas
from dockpulse.catalog import get_reference_sql
from dockpulse.models import next_hour, station_types, weather_effects
from dockpulse.sources import tables
from tests.support import (
    assert_same_rows,
    duckdb_records,
    frame,
    history_row,
    collect_records,
    values,
)

HOUR = 3_600


def columns(rows, *names):
    return [np.array([row[name] for row in rows]) for name in names]


def drop_column(rows, name):
    return [{key: value for key, value in row.items() if key != name} for row in rows]


def test_forecast_beats_previous_hour_baseline(spark, sample_dir, tmp_path):
    rows = collect_records(
        next_hour.run_forecast(tables.history(spark, sample_dir), str(tmp_path))
    )
    sql = f"SELECT station_id, hour_start, actual, previous FROM ({get_reference_sql('held_out_hours')})"
    assert_same_rows(drop_column(rows, "predicted"), duckdb_records(sql, sample_dir))

    actual, *predictions = columns(rows, "actual", "predicted", "previous")
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((predicted - actual) ** 2)) for predicted in predictions
    )
    assert model_rmse <= 0.85 * baseline_rmse
    (metrics,) = values(spark.read.parquet(str(tmp_path / "quality")), "*")
    assert metrics == pytest.approx((len(rows), model_rmse, baseline_rmse))


def test_risk_model_meets_auc_and_calibration_thresholds(spark, sample_dir, tmp_path):
    rows = collect_records(
        next_hour.run_risk(tables.history(spark, sample_dir), str(tmp_path))
    )
    held_out_sql = get_reference_sql("held_out_hours")
    sql = f"SELECT station_id, hour_start, ran_low FROM ({held_out_sql}) WHERE stocked"
    assert_same_rows(drop_column(rows, "risk"), duckdb_records(sql, sample_dir))

    ran_low, risk = columns(rows, "ran_low", "risk")
    roc_auc = np.mean(risk[ran_low][:, None] > risk[~ran_low][None, :])
    assert roc_auc >= 0.85 and abs(risk.mean() - ran_low.mean()) <= 0.03
    (metrics,) = values(spark.read.parquet(str(tmp_path / "quality")), "*")
    assert metrics == pytest.approx(
        (len(rows), roc_auc, risk.mean(), ran_low.mean()), abs=0.005
    )


@pytest.mark.parametrize(
    "run, guess", [(next_hour.run_forecast, "predicted"), (next_hour.run_risk, "risk")]
)
def test_no_data_leakage_from_target_hour_or_later(
    spark, awkward_dir, tmp_path, run, guess
):
    history_df = tables.history(spark, awkward_dir)
    target_hour = datetime.datetime(2025, 10, 29, 12, tzinfo=datetime.timezone.utc)
    is_future = col("event_time") >= target_hour
    measure_cols = ("occupancy_rate", "temp", "rain")
    perturbed_cols = {
        c: when(is_future, 77 - col(c)).otherwise(col(c)) for c in measure_cols
    }
    original_df, perturbed_df = (
        run(df, str(tmp_path / name))
        .filter(col("hour_start") <= target_hour)
        .select("station_id", "hour_start", guess)
        for name, df in (
            ("original", history_df),
            ("altered", history_df.withColumns(perturbed_cols)),
        )
    )
    assert (target_hour,) in values(original_df, "hour_start")
    assert_same_rows(collect_records(perturbed_df), collect_records(original_df))


@pytest.mark.parametrize(
    "run, guess", [(next_hour.run_forecast, 25.0), (next_hour.run_risk, 0.5)]
)
def test_insufficient_training_data_gives_neutral_predictions(
    spark, tmp_path, run, guess
):
    history_df = frame(
        spark, [history_row(1, 0), history_row(2, HOUR)], schemas.HISTORY_SCHEMA
    )
    assert [row[-1] for row in run(history_df, str(tmp_path)).collect()] == [
        pytest.approx(guess)
    ]


def test_station_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    rows = collect_records(
        station_types.learn_types(tables.history(spark, sample_dir), str(tmp_path))
    )
    reference_rows = duckdb_records(get_reference_sql("daily_profiles"), sample_dir)
    profiles = {row["station_id"]: row["profile"] for row in reference_rows}
    assert sorted(row["station_id"] for row in rows) == sorted(profiles)

    features = np.array([profiles[row["station_id"]] for row in rows])
    labels, assigned_distances, profile_means = columns(
        rows, "cluster_no", "distance", "profile_mean"
    )
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distance_matrix = np.linalg.norm(features[:, None] - centroids[None, :], axis=2)
    assert profile_means == pytest.approx(features.mean(axis=1))
    assert assigned_distances == pytest.approx(
        distance_matrix[np.arange(len(rows)), labels]
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2
    types_df = spark.read.parquet(str(tmp_path / "types"))
    assert values(types_df, "cluster_no", "stations") == list(
        enumerate(np.bincount(labels))
    )


@pytest.mark.parametrize(
    "levels, clusters", [([3, 3, 9], 2), ([3] * 60 + [4, 5, 6, 20], 4)]
)
def test_duplicate_profiles_do_not_create_empty_clusters(
    spark, tmp_path, levels, clusters
):
    rows = [
        history_row(0, hour * HOUR, station_id=station_id, bikes=bikes)
        for station_id, bikes in enumerate(levels)
        for hour in range(24)
    ]
    history_df = frame(
        spark, [*rows, history_row(0, 0, station_id=-1)], schemas.HISTORY_SCHEMA
    )
    labels = values(station_types.learn_types(history_df, str(tmp_path)), "cluster_no")
    assert len(labels) == len(levels) and set(labels) == {(i,) for i in range(clusters)}


def least_squares(history_rows):
    rows_by_station = defaultdict(list)
    for row in history_rows:
        if None not in [
            row[name] for name in ("station_id", "occupancy_rate", "temp", "rain")
        ]:
            hour = row["event_time"].timestamp() // HOUR
            rows_by_station[row["station_id"]].append({**row, "hour": hour})
    for station_id, rows in sorted(rows_by_station.items()):
        rate, temp, rain, hour = columns(rows, "occupancy_rate", "temp", "rain", "hour")
        angle = 2 * np.pi * (hour % 24) / 24
        design = np.column_stack(
            [np.ones(len(rows)), temp, rain > 0, np.sin(angle), np.cos(angle)]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, rate)
        if rank == 5 and len(set(hour)) >= 100 and len(set(rate)) > 1:
            rmse = np.sqrt(np.mean((design @ coefficients - rate) ** 2))
            result = (
                station_id,
                len(rows),
                *coefficients[:3],
                np.hypot(*coefficients[3:]),
                rmse,
            )
            yield dict(zip(weather_effects.EFFECTS_SCHEMA.names, result))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_weather_effects_match_numpy(spark, request, data):
    history_df = tables.history(spark, request.getfixturevalue(data))
    expected = list(least_squares(collect_records(history_df)))
    assert expected
    assert_same_rows(
        collect_records(weather_effects.weather_effects(history_df)), expected
    )


def test_regression_excludes_stations_with_degenerate_or_insufficient_data(spark):
    variants = {
        "sound": lambda i: {},
        "never wet": lambda i: {"rain": 0.0},
        "one temperature": lambda i: {"temp": 0.1},
        "temperature follows rain": lambda i: {"temp": 3.3 + i % 2},
        "two hours of the day": lambda i: {
            "second": (i * 24 + 5 * (i % 3 == 0)) * HOUR
        },
        "one rate": lambda i: {"bikes": 3},
        "too few hours": lambda i: {"second": i % 99 * HOUR},
    }
    rows = []
    for station_id, variant in enumerate(variants.values()):
        for i in range(120):
            weather = {"temp": i % 7 * 1.1, "rain": i % 2 * 0.5}
            defaults = {"second": i * HOUR, "bikes": i * i % 17, **weather}
            rows.append(
                history_row(i, station_id=station_id, **{**defaults, **variant(i)})
            )
    fitted = collect_records(
        weather_effects.weather_effects(frame(spark, rows, schemas.HISTORY_SCHEMA))
    )
    assert [row["station_id"] for row in fitted] == [0]
    assert_same_rows(fitted, list(least_squares(rows)))
