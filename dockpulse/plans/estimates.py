"""Approximate dashboard metrics from fixed-size sketches, and sampling for interactive analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket_start, utc_date
from dockpulse.functions.stock import is_low
from dockpulse.functions.weather import label_columns
from dockpulse.operators.joins import salt
from dockpulse.operators.rows import top_n_per_key, filter_not_null
from dockpulse.sources import tables

# Sketch sizes: a rank error of 0.1%, a distinct-count error near 0.4%, and a frequency error of
# at most 0.05% of all rows.
QUANTILE_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 16
TRACKED_STATIONS = 5_000

# Midpoint between the alert shares that must (0.2%) and must not (0.1%) be reported.
NOISY_STATION_MIN_SHARE = 0.0015

_SKETCH_SHARDS = 32


def occupancy_bands(history: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of occupancy per hour."""
    percentiles = (10, 50, 90)
    sketch = percentile_approx(
        "occupancy_rate", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_columns = [
        col("bands")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    return (
        filter_not_null(history, "occupancy_rate")
        .groupBy(bucket_start("event_time", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(count("*").alias("samples"), sketch.alias("bands"))
        .select("hour_start", "samples", *percentile_columns)
    )


def active_stations(history: DataFrame) -> DataFrame:
    """Estimate distinct counts of reporting and low-stock stations per day and trailing week.

    HyperLogLog sketches are built once per day and merged to get the weekly estimates.
    """
    station_id = col("station_id")
    sketch_inputs = {"stations": station_id, "low_stations": when(is_low(), station_id)}
    daily_sketches = (
        filter_not_null(history, "station_id")
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            count("*").alias("rows"),
            *[
                hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ],
        )
    )

    def same_day_or_null(column: str) -> Column:
        return when(col("days_later") == 0, col(column))

    def estimate_distinct(sketches: Column) -> Column:
        # A sketch's estimate depends on row order until it is merged, so union it with itself.
        merged = hll_union_agg(sketches)
        return hll_sketch_estimate(hll_union(merged, merged))

    estimates = (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.sum(same_day_or_null("rows")).alias("row_count"),
            *[
                estimate_distinct(same_day_or_null(name)).alias(name)
                for name in sketch_inputs
            ],
            *[
                estimate_distinct(col(name)).alias(f"{name}_7d")
                for name in sketch_inputs
            ],
        )
    )
    return filter_not_null(estimates, "row_count")


def noisiest_stations(alert_log: DataFrame) -> DataFrame:
    """Find stations with a significant share of all alerts, using frequent-item sketches.

    Stations are sharded so that the sketches are merged in parallel.
    """
    alerts = filter_not_null(alert_log, "station_id")
    top_k = int(1 / NOISY_STATION_MIN_SHARE) + 1
    sketch = call_function(
        "approx_top_k", "station_id", lit(top_k), lit(TRACKED_STATIONS)
    )
    return (
        alerts.groupBy(salt("station_id", _SKETCH_SHARDS))
        .agg(sketch.alias("frequent"))
        .select(inline("frequent").alias("station_id", "alerts"))
        .withColumn("total_alerts", alerts.select(count("*")).scalar())
        .filter(col("alerts") >= NOISY_STATION_MIN_SHARE * col("total_alerts"))
    )


def weather_sample(
    history: DataFrame, sample_size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows uniformly per weather stratum, with sampling weights.

    Each id is hashed to a sampling key, and the rows with the smallest keys are selected. Rows
    with keys above a threshold are filtered out before sorting; the probability that this leaves
    too few is below 1 in 10^40.
    """
    stratum_columns = list(label_columns())
    labelled = history.withColumns(label_columns())
    stratum_counts = labelled.groupBy(*stratum_columns).agg(
        count("*").alias("population")
    )
    sampling_key = xxhash64("id", lit(seed)) / 2.0**64 + 0.5
    is_candidate = sampling_key * col("population") <= 2 * sample_size + 200
    # Safe to broadcast: there are six weather strata regardless of the size of the history.
    candidates = labelled.join(broadcast(stratum_counts), stratum_columns).filter(
        is_candidate
    )
    weight = col("population") / least("population", lit(sample_size))
    return top_n_per_key(
        candidates, stratum_columns, [sampling_key, "id"], sample_size, "draw"
    ).select(
        "id",
        *stratum_columns,
        "station_id",
        "event_time",
        "occupancy_rate",
        weight.alias("weight"),
    )


@query
def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of network occupancy."""
    return occupancy_bands(tables.history(spark, data_dir))


@query
def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and low-stock stations per day and trailing week."""
    return active_stations(tables.history(spark, data_dir))


@query
def approx_noisiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations that cause a large share of all alerts, with approximate counts."""
    return noisiest_stations(tables.alert_log(spark, data_dir))


@query
def sample_history_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small weighted sample of the archive, stratified to represent rare weather well."""
    return weather_sample(tables.history(spark, data_dir))
