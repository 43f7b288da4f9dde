"""Station and network usage over time."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions import clock
from dockpulse.functions.clock import MICROS_PER_SECOND, SECONDS_PER_QUARTER_HOUR
from dockpulse.functions.stock import is_full, is_low
from dockpulse.operators.quantiles import with_quantile
from dockpulse.operators.rows import filter_not_null, latest
from dockpulse.operators.timeline import with_lag_lead
from dockpulse.plans.readings import STALE_SECONDS, deduplicate_readings
from dockpulse.sources import tables

VAN_VISIT_MIN_BIKES = 8
BASELINE_MIN_READINGS = 10
OUTLIER_MAD_THRESHOLD = 5


def resample_readings(
    history: DataFrame, step_seconds: int = SECONDS_PER_QUARTER_HOUR
) -> DataFrame:
    """Resample each station's history to a regular grid, forward-filling non-stale readings."""
    readings = deduplicate_readings(history, ["occupancy_rate"], ["bikes_available"])
    with_next_time = with_lag_lead(
        readings, ["station_id"], ["event_time"], following=["event_time"]
    )
    start = unix_micros("event_time")
    before_next = coalesce(unix_micros("next_event_time") - 1, start)
    end = least(before_next, start + STALE_SECONDS * MICROS_PER_SECOND)
    first_step = clock.bucket(timestamp_micros(start - 1), step_seconds) + 1
    last_step = clock.bucket(timestamp_micros(end), step_seconds)
    return (
        with_next_time.filter(first_step <= last_step)
        .withColumn("step", explode(sequence(first_step, last_step)))
        .select(
            "station_id",
            timestamp_seconds(col("step") * step_seconds).alias("grid_time"),
            col("event_time").alias("observed_at"),
            "bikes_available",
            "occupancy_rate",
        )
    )


def build_network_timeline(history: DataFrame) -> DataFrame:
    """Count parked bikes and empty, low and full stations from each quarter hour's latest states."""
    # Pack time and id into one number: ordering by a struct would make Spark sort the whole history.
    micros = unix_micros("event_time").cast("decimal(18, 0)")
    flagged = filter_not_null(history, "station_id", "bikes_available").withColumns(
        {
            "bucket_start": clock.bucket_start("event_time", SECONDS_PER_QUARTER_HOUR),
            "low": is_low(),
            "full": is_full(),
            "recency": micros * lit(Decimal(2**64)) + col("id"),
        }
    )
    latest_states = latest(
        flagged,
        keys=["bucket_start", "station_id"],
        order=["recency"],
        columns=["bikes_available", "low", "full"],
    )
    return latest_states.groupBy("bucket_start").agg(
        F.count("*").alias("stations"),
        F.sum("bikes_available").alias("total_bikes"),
        count_if(col("bikes_available") <= 0).alias("empty_stations"),
        count_if("low").alias("low_stations"),
        count_if("full").alias("full_stations"),
    )


def build_weekly_profiles(history: DataFrame) -> DataFrame:
    """Compute mean and median occupancy and low-stock share per station and hour of the week."""
    group_keys = ["station_id", "weekday", "hour_of_day"]
    histogram = (
        deduplicate_readings(history, ["occupancy_rate"])
        .groupBy(
            "station_id",
            clock.utc_weekday("event_time").alias("weekday"),
            clock.utc_hour("event_time").alias("hour_of_day"),
            "occupancy_rate",
        )
        .count()
    )
    rate = col("occupancy_rate")
    count = col("count")
    group_window = Window.partitionBy(*group_keys)
    midpoint_offset = 2 * F.sum(count).over(group_window.orderBy(rate)) - F.sum(
        count
    ).over(group_window)
    lower_median = F.min(when(col("past_middle") >= 0, rate))
    upper_median = F.min(when(col("past_middle") > 0, rate))
    return (
        histogram.withColumn("past_middle", midpoint_offset)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("readings"),
            (F.sum(rate * count) / F.sum(count)).alias("avg_occupancy"),
            ((lower_median + upper_median) / 2).alias("median_occupancy"),
            (F.sum(when(is_low(), count).otherwise(0)) / F.sum(count)).alias(
                "low_share"
            ),
        )
    )


def compute_bike_deltas(history: DataFrame) -> DataFrame:
    """Compute ``step`` (bike delta), ``span`` and ``by_van`` from a non-stale previous reading."""
    readings = with_lag_lead(
        deduplicate_readings(history, ["bikes_available"]),
        ["station_id"],
        ["event_time"],
        previous=["event_time", "bikes_available"],
    )
    delta = col("bikes_available").cast("long") - col("previous_bikes_available")
    elapsed_seconds = clock.seconds_between("previous_event_time", "event_time")
    delta_columns = {
        "step": delta,
        "span": elapsed_seconds,
        "by_van": F.abs(delta) >= VAN_VISIT_MIN_BIKES,
    }
    return readings.filter(elapsed_seconds <= STALE_SECONDS).withColumns(delta_columns)


def compute_daily_flows(history: DataFrame) -> DataFrame:
    """Estimate pickups, drop-offs and van visits per station and day from bike count deltas."""
    delta = col("step")
    is_van_visit = col("by_van")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        compute_bike_deltas(history)
        .groupBy("station_id", clock.utc_date("event_time").alias("event_date"))
        .agg(
            sum_if(~is_van_visit & (delta < 0), -delta).alias("pickups"),
            sum_if(~is_van_visit & (delta > 0), delta).alias("dropoffs"),
            count_if(is_van_visit).alias("van_visits"),
            sum_if(is_van_visit, delta).alias("van_net_bikes"),
        )
    )


def compute_weekly_trends(history: DataFrame) -> DataFrame:
    """Compute each station's daily mean occupancy with its 7-day lag and 7-day rolling average."""
    daily_occupancy = (
        filter_not_null(history, "station_id", "occupancy_rate")
        .groupBy("station_id", clock.utc_date("event_time").alias("event_date"))
        .agg(avg("occupancy_rate").alias("avg_occupancy"))
    )
    station_window = Window.partitionBy("station_id").orderBy(unix_date("event_date"))
    trailing_window = station_window.rangeBetween(-6, 0)
    return daily_occupancy.withColumns(
        {
            "week_before": F.max("avg_occupancy").over(
                station_window.rangeBetween(-7, -7)
            ),
            "trailing_avg": avg("avg_occupancy").over(trailing_window),
            "trailing_days": F.count("*").over(trailing_window).cast("int"),
        }
    )


def find_outlier_readings(history: DataFrame) -> DataFrame:
    """Find bike count outliers by median absolute deviation per station, hour and weekend flag."""
    group_keys = ["station_id", "hour_of_day", "weekend"]
    readings = deduplicate_readings(history, ["bikes_available"]).withColumns(
        {
            "hour_of_day": clock.utc_hour("event_time"),
            "weekend": clock.is_weekend("event_time"),
        }
    )
    bikes = col("bikes_available")
    deviation = F.abs(bikes.cast("long") - col("usual_bikes"))
    histogram = with_quantile(
        readings.groupBy(*group_keys, bikes).count(),
        group_keys,
        bikes,
        50,
        "usual_bikes",
    )
    outlier_values = (
        with_quantile(histogram, group_keys, deviation, 50, "spread")
        .filter(col("group_size") >= BASELINE_MIN_READINGS)
        .filter(deviation > OUTLIER_MAD_THRESHOLD * greatest("spread", lit(1)))
    )
    return readings.join(outlier_values, [*group_keys, "bikes_available"]).select(
        "station_id", "event_time", "bikes_available", "usual_bikes", "spread"
    )


@query
def resample_station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to a 15-minute time series per station."""
    return resample_readings(tables.history(spark, data_dir))


@query
def fleet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parked bikes and empty, low and full stations across the network per quarter hour."""
    return build_network_timeline(tables.history(spark, data_dir))


@query
def station_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical occupancy and low-stock risk by weekday and hour."""
    return build_weekly_profiles(tables.history(spark, data_dir))


@query
def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pickups, drop-offs and van visits per station and day."""
    return compute_daily_flows(tables.history(spark, data_dir))


@query
def station_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily station occupancy with its trailing week and the same day a week earlier."""
    return compute_weekly_trends(tables.history(spark, data_dir))


@query
def unusual_bike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose bike count is an outlier for the station and time of day."""
    return find_outlier_readings(tables.history(spark, data_dir))
