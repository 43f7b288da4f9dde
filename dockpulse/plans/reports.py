"""Standard reports on the history table: emptiest stations and occupancy by weather."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, desc_nulls_first

from dockpulse.catalog import query
from dockpulse.functions.text import report_figure
from dockpulse.functions.weather import rain_label, temp_label
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables

# Weather report labels, ordered as (wet, dry) and (cold, mild, warm).
RAIN_CAPTIONS = ("Deszczowo (Opad > 0mm)", "Sucho")
TEMP_CAPTIONS = ("Zimno (< 10°C)", "Umiarkowanie (10-20°C)", "Ciepło (> 20°C)")


def summarize_stations(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate mean occupancy, min and max bikes, and row count per station id and name."""
    return history.groupBy("station_id", "name").agg(
        report_figure(avg("occupancy_rate")).alias("avg_occupancy_pct"),
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
        F.count("*").alias("number_of_records"),
        *extra_aggs,
    )


def emptiest_stations(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the stations with the lowest mean occupancy, breaking ties by id, then name."""
    sort_cols = [
        asc_nulls_last(name) for name in ("avg_occupancy_pct", "station_id", "name")
    ]
    return summarize_stations(history).orderBy(*sort_cols).limit(count)


def weather_vs_occupancy(history: DataFrame) -> DataFrame:
    """Compute mean occupancy and bikes by rain and temperature range, highest occupancy first."""
    return (
        history.groupBy(
            rain_label(RAIN_CAPTIONS).alias("weather_condition"),
            temp_label(TEMP_CAPTIONS).alias("temperature_range"),
        )
        .agg(
            report_figure(avg("occupancy_rate")).alias("avg_occupancy_pct"),
            report_figure(avg("bikes_available")).alias("avg_bikes_available"),
            F.count("*").alias("number_of_samples"),
        )
        .orderBy(
            desc_nulls_first("avg_occupancy_pct"),
            "weather_condition",
            "temperature_range",
        )
    )


def write_reports(history: DataFrame, output: str) -> None:
    """Write the ``emptiest_stations`` and ``weather_vs_occupancy`` tables concurrently."""
    write_tasks = [
        partial(parquet.write_table, report(history), output, report.__name__)
        for report in (emptiest_stations, weather_vs_occupancy)
    ]
    run_concurrently(history.sparkSession, write_tasks)


@query
def report_emptiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten stations with the lowest mean occupancy in the archive."""
    return emptiest_stations(tables.history(spark, data_dir))


@query
def report_weather_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean occupancy and bikes by rain and temperature range."""
    return weather_vs_occupancy(tables.history(spark, data_dir))
