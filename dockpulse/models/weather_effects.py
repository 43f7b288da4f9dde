"""Per-station least-squares regression of occupancy on temperature, rain and time of day.

The fit needs only sums of products, which Spark partially aggregates before the shuffle. Each task
then solves the normal equations for thousands of stations at once without reading their rows.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket
from dockpulse.functions.weather import is_wet
from dockpulse.operators.rows import filter_not_null
from dockpulse.schemas import DOUBLE, LONG, make_struct
from dockpulse.sources import tables

MIN_HOURS = 100

EFFECTS_SCHEMA = make_struct(
    station_id=LONG,
    samples=LONG,
    intercept=DOUBLE,
    temp_effect=DOUBLE,
    rain_effect=DOUBLE,
    daily_swing=DOUBLE,
    rmse=DOUBLE,
)

# The five predictors followed by the target. Each is the product of a row-level term and a term
# that is constant within an hour.
_VARIABLES = (
    ("one", "one"),
    ("temp", "one"),
    ("wet", "one"),
    ("one", "sine"),
    ("one", "cosine"),
    ("rate", "one"),
)
# Predictors are treated as collinear if their scaled Gram matrix has a numerically zero eigenvalue.
_MIN_EIGENVALUE = 1e-11


def weather_effects(history: DataFrame) -> DataFrame:
    """Return regression coefficients for each station with enough hours and a unique solution."""
    rate, one = col("occupancy_rate"), lit(1.0)
    row_terms = {
        "one": one,
        "rate": rate,
        "temp": col("temp"),
        "wet": is_wet().cast("double"),
    }
    hour_terms = {
        "one": one,
        "sine": _daily_harmonic(math.sin),
        "cosine": _daily_harmonic(math.cos),
    }
    row_products = [
        F.sum(row_terms[a] * row_terms[b]).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(sorted(row_terms), 2)
    ]
    products = [
        F.sum(col("_".join(sorted((row_a, row_b)))) * col(hour_a) * col(hour_b))
        for (row_a, hour_a), (row_b, hour_b) in combinations_with_replacement(
            _VARIABLES, 2
        )
    ]
    return (
        filter_not_null(history, "station_id", "occupancy_rate", "temp", "rain")
        .groupBy("station_id", bucket("event_time", SECONDS_PER_HOUR).alias("hour"))
        .agg(*row_products, F.min(rate).alias("lowest"), F.max(rate).alias("highest"))
        .withColumns(hour_terms)
        .groupBy("station_id")
        .agg(
            array(*products).alias("products"),
            ((count("*") >= MIN_HOURS) & (F.min("lowest") < F.max("highest"))).alias(
                "eligible"
            ),
        )
        .filter("eligible")
        .mapInArrow(_solve_least_squares, EFFECTS_SCHEMA)
    )


def _daily_harmonic(trig_func: Callable[[float], float]) -> Column:
    # Round so that mathematically equal values, such as the sine at hours 0 and 12, match exactly.
    values = [round(trig_func(2 * math.pi * hour / 24), 14) for hour in range(24)]
    return lit(values)[pmod("hour", lit(24))]


def _solve_least_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num_vars = len(_VARIABLES)
    row_idx, col_idx = np.triu_indices(num_vars)
    for batch in batches:
        gram = np.empty((len(batch), num_vars, num_vars))
        products = batch["products"].flatten().to_numpy().reshape(-1, len(row_idx))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = products

        norm = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
        with np.errstate(all="ignore"):
            scaled = np.nan_to_num(
                gram / norm[:, :, None] / norm[:, None, :], posinf=0, neginf=0
            )
        full_rank = np.linalg.eigvalsh(scaled[:, :-1, :-1])[:, 0] > _MIN_EIGENVALUE
        xtx = scaled[full_rank, :-1, :-1]
        xty = scaled[full_rank, :-1, -1]
        samples = gram[full_rank, 0, 0]
        norm = norm[full_rank]

        weights = np.linalg.solve(xtx, xty[:, :, None])[:, :, 0]
        intercept, temp_effect, rain_effect, *harmonics = (
            weights * norm[:, -1:] / norm[:, :-1]
        ).T
        residual_fraction = np.maximum(1 - (weights * xty).sum(axis=1), 0)
        columns = [
            batch["station_id"].filter(full_rank),
            samples.astype("int64"),
            intercept,
            temp_effect,
            rain_effect,
            np.hypot(*harmonics),
            norm[:, -1] * np.sqrt(residual_fraction / samples),
        ]
        yield pa.record_batch(columns, names=EFFECTS_SCHEMA.names)


@query
def fit_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and rain effects on station occupancy, controlling for time of day."""
    return weather_effects(tables.history(spark, data_dir))
