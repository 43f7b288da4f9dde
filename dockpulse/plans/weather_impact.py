"""Weather impact on occupancy and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    getbit,
    inline,
    lit,
    lpad,
    sequence,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_QUARTER_HOUR, bucket, utc_hour
from dockpulse.functions.stock import is_low
from dockpulse.functions.weather import is_wet, label_columns
from dockpulse.operators.rows import filter_not_null
from dockpulse.sources import tables

CORRELATION_MIN_ROWS = 100
TEMP_BIN_WIDTH = 5
MAX_PLAUSIBLE_TEMP = 100
LIGHT_RAIN_MM = 2.5

# In 15-minute intervals: the dry period required before an onset, and the range reported around it.
MIN_DRY_INTERVALS = 8
INTERVALS_BEFORE_ONSET = 4
INTERVALS_AFTER_ONSET = 8

_WEATHER_LABEL_COLUMNS = ("rain_label", "temp_label")


def compute_weather_correlations(history: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of occupancy with temperature and with rain, per station."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    def correlate_with_occupancy(column: str) -> Column:
        stddev_product = stddev_pop("occupancy_rate") * stddev_pop(column)
        coefficient = try_divide(covar_pop("occupancy_rate", column), stddev_product)
        return when(has_variance("occupancy_rate") & has_variance(column), coefficient)

    return (
        filter_not_null(history, "station_id", "occupancy_rate", "temp", "rain")
        .groupBy("station_id")
        .agg(
            count("*").alias("samples"),
            correlate_with_occupancy("temp").alias("temp_correlation"),
            correlate_with_occupancy("rain").alias("rain_correlation"),
        )
        .filter(col("samples") >= CORRELATION_MIN_ROWS)
    )


def build_occupancy_cube(history: DataFrame) -> DataFrame:
    """Aggregate occupancy by rain, temperature and hour, with all subtotals.

    The cube expands each row eight times, so the input is pre-aggregated to at most 144 groups.
    Distinct station counts are not additive and are computed separately.
    """
    dimensions = [*_WEATHER_LABEL_COLUMNS, "hour"]
    labelled = history.withColumns({**label_columns(), "hour": utc_hour("event_time")})
    measures = {
        "samples": count("*"),
        "low_samples": count_if(is_low()),
        "rated": count("occupancy_rate"),
        "total": F.sum("occupancy_rate"),
    }
    totals = (
        labelled.groupBy(*dimensions)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .cube(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )

    def format_labels(df: DataFrame) -> DataFrame:
        return df.withColumn("hour", lpad(col("hour").cast("string"), 2, "0")).fillna(
            "all"
        )

    cells = format_labels(totals).join(
        format_labels(_count_stations_per_cell(labelled)), dimensions, "left"
    )
    return cells.select(
        *_WEATHER_LABEL_COLUMNS,
        col("hour").alias("hour_label"),
        "samples",
        "low_samples",
        coalesce("stations", lit(0)).alias("stations"),
        try_divide("total", "rated").alias("avg_occupancy"),
    )


def compute_alert_rates(alert_log: DataFrame, history: DataFrame) -> DataFrame:
    """Compute logged alerts per thousand history rows, by temperature bin and rain intensity."""
    temp, rain = col("temp"), col("rain")
    alerts = alert_log.select(temp, rain, lit(True).alias("alert"))
    combined = alerts.unionByName(history.select(temp, rain, lit(False).alias("alert")))
    temp_bin = floor(floor(temp) / TEMP_BIN_WIDTH) * TEMP_BIN_WIDTH
    rain_class = (
        when(rain <= 0, "none").when(rain <= LIGHT_RAIN_MM, "light").otherwise("heavy")
    )
    return (
        combined.filter(
            rain.isNotNull() & temp.between(-MAX_PLAUSIBLE_TEMP, MAX_PLAUSIBLE_TEMP)
        )
        .groupBy(
            temp_bin.cast("int").alias("temp_from"), rain_class.alias("rain_class")
        )
        .agg(
            count_if("alert").alias("alerts"), count_if(~col("alert")).alias("samples")
        )
        .withColumn("alerts_per_1000", try_divide(1000.0 * col("alerts"), "samples"))
    )


def compute_rain_effects(history: DataFrame) -> DataFrame:
    """Compare each station's wet and dry occupancy over the hours of day with data for both."""
    rate = col("occupancy_rate")
    hourly_stats = (
        filter_not_null(history, "station_id", "occupancy_rate", "rain")
        .groupBy("station_id", utc_hour("event_time"))
        .agg(
            avg(when(is_wet(), rate)).alias("wet_occupancy"),
            avg(when(~is_wet(), rate)).alias("dry_occupancy"),
            count_if(is_wet()).alias("wet_rows"),
            count_if(~is_wet()).alias("dry_rows"),
        )
    )
    return (
        filter_not_null(hourly_stats, "wet_occupancy", "dry_occupancy")
        .groupBy("station_id")
        .agg(
            count("*").cast("int").alias("matched_hours"),
            *[avg(name).alias(name) for name in ("wet_occupancy", "dry_occupancy")],
            *[F.sum(name).alias(name) for name in ("wet_rows", "dry_rows")],
        )
    )


def compute_rain_onset_occupancy(history: DataFrame) -> DataFrame:
    """Compute network occupancy in 15-minute intervals around each rain onset after a dry period.

    Each interval's aggregates are exploded to all nearby candidate onset times, so each candidate
    can be evaluated within its own small window partition.
    """
    interval_stats = history.groupBy(
        bucket("event_time", SECONDS_PER_QUARTER_HOUR).alias("quarter")
    ).agg(
        (count_if(is_wet()) > 0).alias("wet"),
        count("*").alias("samples"),
        count_if(is_low()).alias("low_samples"),
        avg("occupancy_rate").alias("avg_occupancy"),
    )
    offset = col("offset")
    onset_window = Window.partitionBy("onset_time")

    def any_wet(condition: Column) -> Column:
        return bool_or(when(condition, col("wet"))).over(onset_window)

    return (
        interval_stats.withColumn(
            "offset",
            explode(sequence(lit(-MIN_DRY_INTERVALS), lit(INTERVALS_AFTER_ONSET))),
        )
        .withColumn(
            "onset_time",
            timestamp_seconds((col("quarter") - offset) * SECONDS_PER_QUARTER_HOUR),
        )
        .withColumn("is_onset", any_wet(offset == 0) & ~any_wet(offset < 0))
        .filter(col("is_onset") & (offset >= -INTERVALS_BEFORE_ONSET))
        .select(
            "onset_time",
            (offset * (SECONDS_PER_QUARTER_HOUR // 60)).alias("offset_minutes"),
            "samples",
            "low_samples",
            "avg_occupancy",
        )
    )


def _count_stations_per_cell(df: DataFrame) -> DataFrame:
    """Compute the exact distinct station count per cube cell; rolled-up dimensions are null.

    The hours of day in which a station appears are stored as a bitmask, so each station needs a
    dozen rows rather than three hundred.
    """
    rain, temp = _WEATHER_LABEL_COLUMNS
    grouping_sets = [
        ["station_id", *dimensions] for dimensions in ([rain, temp], [rain], [temp], [])
    ]
    counts = {hour: F.sum(getbit("hours", lit(hour))) for hour in range(24)}
    counts[None] = count("*")
    cells = [
        struct(lit(hour).alias("hour"), n.alias("stations"))
        for hour, n in counts.items()
    ]
    return (
        filter_not_null(df, "station_id")
        .groupBy("station_id", *_WEATHER_LABEL_COLUMNS)
        .agg(expr("bit_or(shiftleft(1, hour)) AS hours"))
        .groupingSets(grouping_sets, "station_id", *_WEATHER_LABEL_COLUMNS)
        .agg(bit_or("hours").alias("hours"))
        .groupBy(*_WEATHER_LABEL_COLUMNS)
        .agg(array(*cells).alias("cells"))
        .select(*_WEATHER_LABEL_COLUMNS, inline("cells"))
    )


@query
def weather_correlation_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of occupancy with temperature and rain, per station."""
    return compute_weather_correlations(tables.history(spark, data_dir))


@query
def weather_occupancy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's occupancy drill-down by rain, temperature and hour of day."""
    return build_occupancy_cube(tables.history(spark, data_dir))


@query
def alert_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by weather condition, normalized by how often each condition was observed."""
    return compute_alert_rates(
        tables.alert_log(spark, data_dir), tables.history(spark, data_dir)
    )


@query
def rain_effect_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's occupancy in wet and dry weather at the same hours of the day."""
    return compute_rain_effects(tables.history(spark, data_dir))


@query
def rain_onset_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network occupancy from an hour before to two hours after rain begins."""
    return compute_rain_onset_occupancy(tables.history(spark, data_dir))
