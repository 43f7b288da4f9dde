"""Enrich station readings with weather and report on join coverage.

Weather has no location, so it joins on time alone and all stations share each join key. Each job
first builds a weather lookup table whose size depends on the time range, not the station count.
Readings are then joined in one pass, with no shuffle if the lookup is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import (
    SECONDS_PER_DAY,
    LAST_EPOCH_SECOND,
    bucket,
    bucket_start,
)
from dockpulse.functions.stock import is_low, low_flag
from dockpulse.operators.joins import join_lookup
from dockpulse.operators.rows import latest, union_by_name
from dockpulse.operators.timeline import with_lag_lead
from dockpulse.plans import messages
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import materialize, new_scratch_path

PAIR_COLUMNS = (
    *messages.STATION_FIELDS,
    "capacity",
    "occupancy_rate",
    "temp",
    "rain",
    "event_time",
)
TRIGGER_SECONDS = 10
BUCKET_WIDTHS = (300, 900, 3600)


def pair_with_weather(
    readings: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join station readings to weather in the same time bucket and within the join tolerance."""
    return _join_buckets(readings, weather, rules).select(*PAIR_COLUMNS)


def batch_metrics(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the aggregate expressions for a batch of reading-weather pairs."""
    return [
        count("*").alias("row_count"),
        count_if(is_low(rules)).alias("alert_count"),
        avg("occupancy_rate").alias("avg_occupancy"),
        avg("temp").alias("avg_temp"),
        avg("bikes_available").alias("avg_bikes"),
    ]


def record_triggers(
    readings: DataFrame,
    weather: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return per-trigger metrics and write the alerts to the ``trigger_alerts`` table.

    A pair is assigned to the trigger in which the later of its two messages arrived.
    """
    required_columns = [
        "message_id",
        "received_at",
        "bucket",
        "event_time",
        "bikes_available",
    ]
    name_if_low = when(is_low(rules), col("name")).alias("name")
    readings = materialize(
        readings.select(*required_columns, "occupancy_rate", name_if_low), "readings"
    )
    last_received_at = greatest("received_at", "weather_received_at")
    pairs = _join_buckets(readings, weather, rules).withColumn(
        "trigger_start", bucket_start(last_received_at, TRIGGER_SECONDS)
    )
    alerts = pairs.filter(is_low(rules)).select(
        "trigger_start", "name", "occupancy_rate"
    )
    parquet.write_table(alerts, output_dir, "trigger_alerts")
    return pairs.groupBy("trigger_start").agg(*batch_metrics(rules))


def with_nearest_weather(
    readings: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the nearest weather within the join tolerance to each reading; ties go to the earlier.

    Each weather timestamp covers the interval up to the midpoints with its neighbours, so a
    reading matches at most one lookup row and no ranking is needed after the join.
    """
    deduplicated = latest(weather, ["weather_time"], ["message_id"], ["temp", "rain"])
    deduplicated = with_lag_lead(
        deduplicated, [], ["weather_time"], ["weather_time"], ["weather_time"]
    )
    weather_second = unix_seconds("weather_time")

    def get_midpoint(neighbour_column: str) -> Column:
        return floor((weather_second + unix_seconds(neighbour_column)) / 2)

    first_second = greatest(
        get_midpoint("previous_weather_time") + 1, weather_second - rules.reach_seconds
    )
    last_second = least(
        get_midpoint("next_weather_time"), weather_second + rules.reach_seconds
    )
    intervals = deduplicated.select(
        "weather_time",
        "temp",
        "rain",
        first_second.alias("first_second"),
        last_second.alias("last_second"),
        _explode_buckets(first_second, last_second, rules.bucket_seconds).alias(
            "bucket"
        ),
    )
    max_lookup_rows = weather.count() * (
        2 * rules.reach_seconds // rules.bucket_seconds + 2
    )
    joined = join_lookup(
        readings, intervals, ["bucket"], max_lookup_rows, _in_span(), how="left"
    )
    return joined.drop("first_second", "last_second")


def unpaired_readings(
    readings: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return readings whose bucket has no weather, with an unbounded ``seconds_to_weather``.

    Gaps between buckets with weather are exploded into one row per week they overlap. A sentinel
    bucket before the epoch starts the gap that precedes the first weather reading.
    """
    week_seconds = 7 * SECONDS_PER_DAY
    bucket_seconds = rules.bucket_seconds
    weather_second = unix_seconds("weather_time")
    weather_buckets = weather.groupBy("bucket").agg(
        F.min(weather_second).alias("first"), F.max(weather_second).alias("last")
    )
    sentinel_bucket = weather.sparkSession.range(-1, 0, numPartitions=1).toDF("bucket")
    weather_buckets = union_by_name([weather_buckets, sentinel_bucket]).withColumn(
        "start", timestamp_seconds(col("bucket") * bucket_seconds)
    )
    gap_start = (col("bucket") + 1) * bucket_seconds
    gap_end = coalesce(col("next_bucket") * bucket_seconds - 1, lit(LAST_EPOCH_SECOND))
    gaps = (
        with_lag_lead(weather_buckets, [], ["start"], following=["bucket", "first"])
        .filter(gap_start <= gap_end)
        .select(
            gap_start.alias("first_second"),
            gap_end.alias("last_second"),
            col("last").alias("weather_before"),
            col("next_first").alias("weather_after"),
            _explode_buckets(gap_start, gap_end, week_seconds).alias("week"),
        )
    )
    max_lookup_rows = weather.count() + LAST_EPOCH_SECOND // week_seconds + 2
    readings_with_week = readings.withColumn("week", bucket("event_time", week_seconds))
    event_second = unix_seconds("event_time")
    seconds_to_weather = least(
        event_second - col("weather_before"), col("weather_after") - event_second
    )
    return join_lookup(
        readings_with_week, gaps, ["week"], max_lookup_rows, _in_span()
    ).select(*readings.columns, seconds_to_weather.alias("seconds_to_weather"))


def compare_bucket_widths(
    readings: DataFrame,
    weather: DataFrame,
    widths: Sequence[int] = BUCKET_WIDTHS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count matched readings and reading-weather pairs per bucket width and station.

    The pairs are never materialized. Each bucket is split into intervals that match the same
    weather readings, and each station reading joins to its interval's pre-aggregated totals.
    """
    exploded_widths = explode(lit(list(widths)))
    width = col("bucket_seconds")
    weather_second = unix_seconds("weather_time")
    join_keys = ["bucket_seconds", "bucket"]
    start_second = bucket("weather_time", width) * width
    match_ranges = (
        weather.groupBy("weather_time")
        .agg(
            count("*").alias("n"),
            count("temp").alias("temps"),
            F.sum("temp").alias("heat"),
        )
        .withColumn("bucket_seconds", exploded_widths)
        .withColumns(
            {
                "bucket": bucket("weather_time", width),
                "enters": greatest(start_second, weather_second - rules.reach_seconds),
                "leaves": least(
                    start_second + width, weather_second + rules.reach_seconds + 1
                ),
            }
        )
    )
    next_boundary = lead("first_second").over(
        Window.partitionBy(*join_keys).orderBy("first_second")
    )
    intervals = (
        match_ranges.select(
            *join_keys, explode(array("enters", "leaves")).alias("first_second")
        )
        .distinct()
        .withColumn("last_second", next_boundary - 1)
        .join(match_ranges, join_keys)
        .filter(col("first_second").between(col("enters"), col("leaves") - 1))
        .groupBy(*join_keys, "first_second", "last_second")
        .agg(*[F.sum(metric).alias(metric) for metric in ("n", "temps", "heat")])
    )
    bucketed = readings.withColumn("bucket_seconds", exploded_widths).withColumn(
        "bucket", bucket("event_time", width)
    )
    max_lookup_rows = weather.count() * 2 * len(widths)
    return (
        join_lookup(
            bucketed, intervals, join_keys, max_lookup_rows, _in_span(), how="left"
        )
        .groupBy("bucket_seconds", "station_id")
        .agg(
            count("*").alias("readings"),
            count("n").alias("matched_readings"),
            coalesce(F.sum("n"), lit(0)).alias("pairs"),
            try_divide(F.sum("heat"), F.sum("temps")).alias("avg_temp"),
        )
    )


def _join_buckets(readings: DataFrame, weather: DataFrame, rules: Rules) -> DataFrame:
    weather_received_at = col("received_at").alias("weather_received_at")
    lookup = weather.select(
        "bucket", "weather_time", "temp", "rain", weather_received_at
    )
    diff_seconds = F.abs(unix_seconds("event_time") - unix_seconds("weather_time"))
    return join_lookup(
        readings,
        lookup,
        ["bucket"],
        weather.count(),
        diff_seconds <= rules.reach_seconds,
    )


def _explode_buckets(first_second: Column, last_second: Column, width: int) -> Column:
    return explode(sequence(floor(first_second / width), floor(last_second / width)))


def _in_span() -> Column:
    return unix_seconds("event_time").between(col("first_second"), col("last_second"))


@query
def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all retained station readings, including late ones, to weather by 15-minute bucket."""
    return pair_with_weather(*messages.read_topic_readings(spark, data_dir))


@query
def trigger_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, alerts and mean occupancy, temperature and bikes per ten-second trigger."""
    readings = messages.filter_on_time_stations(
        tables.station_topic(data_dir).read(spark)
    )
    weather = messages.filter_on_time_weather(
        tables.weather_topic(data_dir).read(spark)
    )
    return record_triggers(readings, weather, new_scratch_path(spark, "triggers"))


@query
def enrich_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station reading to its single nearest weather reading, across bucket boundaries."""
    return with_nearest_weather(*messages.read_topic_readings(spark, data_dir)).select(
        "message_id",
        "station_id",
        "event_time",
        "occupancy_rate",
        "weather_time",
        "temp",
        "rain",
    )


@query
def readings_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that are never archived because weather is missing, and flag missed alerts."""
    return unpaired_readings(*messages.read_topic_readings(spark, data_dir)).select(
        "message_id",
        "station_id",
        "event_time",
        "occupancy_rate",
        low_flag().alias("missed_alert"),
        "seconds_to_weather",
    )


@query
def bucket_width_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched reading and pair counts per station for 5-, 15- and 60-minute buckets."""
    return compare_bucket_widths(*messages.read_topic_readings(spark, data_dir))
