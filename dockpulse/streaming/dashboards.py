"""Live dashboard tables whose rows are upserted while their time window is open."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    bucket,
    bucket_start,
)
from dockpulse.functions.stock import is_low
from dockpulse.functions.weather import RAIN_LABELS, TEMP_LABELS, rain_label, temp_label
from dockpulse.operators.rows import filter_not_null, union_by_name
from dockpulse.plans.messages import filter_on_time_stations, filter_on_time_weather
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.schemas import DOUBLE, INT, LONG, TIMESTAMP, make_struct
from dockpulse.sources import tables
from dockpulse.sources.merged import MergedTable
from dockpulse.sources.topics import Topic
from dockpulse.streaming.replay import replay
from dockpulse.streaming.runtime import StreamJob, watermark_delay

WINDOW_OCCUPANCY_SCHEMA = make_struct(
    station_id=LONG,
    window_start=TIMESTAMP,
    messages=LONG,
    low_messages=LONG,
    avg_occupancy=DOUBLE,
    min_bikes=INT,
    last_bikes=INT,
    epoch_hour=LONG,
)

WEATHER_CATEGORIES = {
    f"{rain}_{temp}": (rain, temp) for rain, temp in product(RAIN_LABELS, TEMP_LABELS)
}
BUCKET_TOTALS_SCHEMA = make_struct(
    bucket_start=TIMESTAMP,
    readings=LONG,
    rated_readings=LONG,
    occupancy_sum=DOUBLE,
    bikes_sum=LONG,
    **dict.fromkeys(WEATHER_CATEGORIES, LONG),
    epoch_day=LONG,
)


def window_occupancy_table(job: StreamJob) -> MergedTable:
    """Return the occupancy table, which has one row per station and window."""
    return MergedTable(
        job.spark, job.path("window_occupancy"), WINDOW_OCCUPANCY_SCHEMA, "epoch_hour"
    )


def start_window_occupancy(
    job: StreamJob, stations: Topic, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert metrics per station and time bucket into ``window_occupancy``."""
    readings = filter_on_time_stations(job.follow(stations), rules)
    window_metrics = (
        filter_not_null(readings, "station_id", "bikes_available")
        .select(
            "message_id",
            "station_id",
            "bikes_available",
            "occupancy_rate",
            "event_time",
        )
        .withWatermark("event_time", watermark_delay(rules.lateness_seconds))
        .groupBy("station_id", window("event_time", f"{rules.bucket_seconds} seconds"))
        .agg(
            count("*").alias("messages"),
            count_if(is_low(rules)).alias("low_messages"),
            avg("occupancy_rate").alias("avg_occupancy"),
            F.min("bikes_available").alias("min_bikes"),
            max_by("bikes_available", struct("event_time", "message_id")).alias(
                "last_bikes"
            ),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("epoch_hour", bucket("window_start", SECONDS_PER_HOUR))
    )
    return _upsert_into(
        job, window_metrics, window_occupancy_table(job), ["station_id", "window_start"]
    )


def start_weather_report(
    job: StreamJob, stations: Topic, weather: Topic, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain the per-bucket totals read by :func:`build_hourly_weather_report`.

    Each station reading matches every weather reading in its bucket, so sums over the joined pairs
    equal station sums times weather counts. This avoids the join and keeps one state row per bucket.
    """
    if not rules.reach_covers_bucket:
        raise ValueError(
            "the live report needs all weather of a bucket to be within reach"
        )
    readings = filter_on_time_stations(job.follow(stations), rules).select(
        "event_time", "occupancy_rate", "bikes_available"
    )
    weather_df = filter_on_time_weather(job.follow(weather), rules).select(
        col("weather_time").alias("event_time"),
        concat_ws("_", rain_label(), temp_label()).alias("kind"),
    )
    delay = watermark_delay(rules.lateness_seconds)
    totals = (
        union_by_name(
            [df.withWatermark("event_time", delay) for df in (readings, weather_df)]
        )
        .groupBy(window("event_time", f"{rules.bucket_seconds} seconds"))
        .agg(
            count_if(col("kind").isNull()).alias("readings"),
            count("occupancy_rate").alias("rated_readings"),
            F.sum("occupancy_rate").alias("occupancy_sum"),
            F.sum("bikes_available").alias("bikes_sum"),
            *[
                count_if(col("kind") == category).alias(category)
                for category in WEATHER_CATEGORIES
            ],
        )
        .withColumn("bucket_start", col("window.start"))
        .withColumn("epoch_day", bucket("bucket_start", SECONDS_PER_DAY))
    )
    return _upsert_into(job, totals, _bucket_totals_table(job), ["bucket_start"])


def build_hourly_weather_report(job: StreamJob) -> DataFrame:
    """Return the pair count, mean occupancy and mean bike count per hour and weather category.

    The report reflects the totals as of the latest micro-batch.
    """
    category_counts = [
        struct(
            lit(rain).alias("rain_label"),
            lit(temp).alias("temp_label"),
            col(category).alias("n"),
        )
        for category, (rain, temp) in WEATHER_CATEGORIES.items()
    ]

    def weighted_sum(column: str) -> Column:
        return F.sum(col(column) * col("n"))

    def weighted_mean(column: str) -> Column:
        return try_divide(weighted_sum(column), weighted_sum("rated_readings"))

    return (
        _bucket_totals_table(job)
        .read()
        .select("*", inline(array(*category_counts)))
        .filter((col("n") > 0) & (col("readings") > 0))
        .groupBy(
            bucket_start("bucket_start", SECONDS_PER_HOUR).alias("hour_start"),
            "rain_label",
            "temp_label",
        )
        .agg(
            weighted_sum("readings").alias("samples"),
            weighted_mean("occupancy_sum").alias("avg_occupancy"),
            weighted_mean("bikes_sum").alias("avg_bikes"),
        )
    )


def _bucket_totals_table(job: StreamJob) -> MergedTable:
    return MergedTable(
        job.spark, job.path("bucket_totals"), BUCKET_TOTALS_SCHEMA, "epoch_day"
    )


def _upsert_into(
    job: StreamJob, aggregates: DataFrame, table: MergedTable, keys: list[str]
) -> StreamingQuery:
    return job.for_each_batch(
        aggregates.select(*table.schema.names),
        lambda updates, batch_id: table.upsert(updates, batch_id, keys),
        mode="update",
    )


@query
def stream_window_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's occupancy per 15-minute window, as shown on the live dashboard."""
    job = StreamJob.one_off(spark, "window-occupancy")
    replay(start_window_occupancy, job, tables.station_topic(data_dir), drain=False)
    return window_occupancy_table(job).read().drop("epoch_hour")


@query
def stream_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly weather report incrementally from the station and weather streams."""
    job = StreamJob.one_off(spark, "weather-report")
    topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
    replay(start_weather_report, job, *topics, drain=False)
    return build_hourly_weather_report(job)
