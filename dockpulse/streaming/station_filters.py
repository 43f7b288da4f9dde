"""Streaming jobs that deduplicate station readings or filter for low or below-baseline stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from dockpulse.catalog import query
from dockpulse.functions.clock import utc_hour
from dockpulse.functions.stock import is_low
from dockpulse.operators import joins
from dockpulse.operators.quantiles import with_quantile
from dockpulse.operators.rows import filter_not_null
from dockpulse.plans.messages import filter_on_time_stations, filter_on_time_weather
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, make_struct
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import cached
from dockpulse.sources.topics import Topic
from dockpulse.streaming.pairing import join_weather
from dockpulse.streaming.replay import replay
from dockpulse.streaming.runtime import StreamJob, watermark_delay

CLEAN_READINGS_SCHEMA = make_struct(
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    bike_racks=INT,
    free_racks=INT,
    event_time=TIMESTAMP,
)
LOW_READINGS_SCHEMA = make_struct(
    message_id=LONG,
    weather_message_id=LONG,
    station_id=LONG,
    event_time=TIMESTAMP,
    occupancy_rate=DOUBLE,
    temp=DOUBLE,
    rain=DOUBLE,
)
BELOW_BASELINE_SCHEMA = make_struct(
    message_id=LONG,
    station_id=LONG,
    event_time=TIMESTAMP,
    bikes_available=INT,
    usual_floor=INT,
)

FLOOR_PERCENT = 10
FLOOR_MIN_ROWS = 20


def start_dedupe(
    job: StreamJob, stations: Topic, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append deduplicated readings to ``clean_readings``.

    A reading stays in state only while a duplicate could still arrive within the allowed lateness.
    """
    readings = filter_on_time_stations(job.follow(stations), rules).select(
        *CLEAN_READINGS_SCHEMA.names
    )
    watermarked_df = readings.withWatermark(
        "event_time", watermark_delay(rules.lateness_seconds)
    )
    return job.append_to(
        watermarked_df.dropDuplicates(), "clean_readings", CLEAN_READINGS_SCHEMA
    )


def start_low_readings(
    job: StreamJob, stations: Topic, weather: Topic, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Left join low-stock readings to the weather and append them to ``low_readings``.

    Only the station stream has a watermark. A watermark on the weather stream would stall during
    the outages this job is meant to tolerate, blocking every alert.
    """
    readings = filter_on_time_stations(job.follow(stations), rules).select(
        "message_id", "station_id", "occupancy_rate", "event_time"
    )
    low_readings = job.with_watermark(
        readings, "event_time", rules.lateness_seconds, keep=is_low(rules)
    )
    weather_readings = filter_on_time_weather(job.follow(weather), rules).select(
        col("message_id").alias("weather_message_id"), "temp", "rain", "weather_time"
    )
    joined_df = join_weather(job, low_readings, weather_readings, rules, how="left")
    return job.append_to(joined_df, "low_readings", LOW_READINGS_SCHEMA)


def usual_floors(history: DataFrame) -> DataFrame:
    """Compute the 10th-percentile bike count for each station and UTC hour with enough history."""
    group_keys = ["station_id", "hour_of_day"]
    histogram = (
        filter_not_null(history, "station_id", "bikes_available")
        .groupBy(
            "station_id", utc_hour("event_time").alias("hour_of_day"), "bikes_available"
        )
        .count()
    )
    return (
        with_quantile(
            histogram, group_keys, col("bikes_available"), FLOOR_PERCENT, "usual_floor"
        )
        .filter(col("group_size") >= FLOOR_MIN_ROWS)
        .filter(col("bikes_available") == col("usual_floor"))
        .select(*group_keys, "usual_floor")
    )


def start_below_usual(
    job: StreamJob, stations: Topic, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append readings below their station's baseline (``usual_floor``) to ``below_usual``.

    Baselines are computed and stored at each startup, so batches never scan the history. If there
    are too many to broadcast, each batch counts its readings per join key and salts the hot keys.
    """
    baselines = parquet.write_table(usual_floors(history), job.folder, "usual_floors")
    join_keys = ["station_id", "hour_of_day"]
    can_broadcast = baselines.count() <= joins.BROADCAST_ROWS

    def write_below_baseline(joined_df: DataFrame, batch_id: int) -> None:
        below_baseline_df = joined_df.filter(
            col("bikes_available") < col("usual_floor")
        )
        load_name = job.load_name(batch_id)
        parquet.append_once(
            below_baseline_df.select(*BELOW_BASELINE_SCHEMA.names),
            job.path("below_usual"),
            load_name,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if can_broadcast:
            write_below_baseline(
                batch_df.join(broadcast(baselines), join_keys), batch_id
            )
            return
        key_counts = batch_df.groupBy(*join_keys).agg(count("*").alias("size"))
        with cached(batch_df), cached(
            key_counts.join(baselines, join_keys, "left")
        ) as batch_baselines:
            write_below_baseline(
                joins.join_group_aggregates(
                    batch_df, batch_baselines, join_keys, "message_id"
                ),
                batch_id,
            )

    readings = filter_not_null(
        filter_on_time_stations(job.follow(stations, any_order=True), rules),
        "station_id",
    )
    hour = utc_hour("event_time").alias("hour_of_day")
    return job.for_each_batch(
        readings.select(*BELOW_BASELINE_SCHEMA.names[:-1], hour), process_batch
    )


@query
def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the station stream to remove redelivered messages."""
    job = StreamJob.one_off(spark, "dedupe")
    replay(start_dedupe, job, tables.station_topic(data_dir), drain=False)
    return job.read("clean_readings", CLEAN_READINGS_SCHEMA)


@query
def stream_alerts_despite_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-stock readings with their weather, which is null during weather feed outages."""
    job = StreamJob.one_off(spark, "low-readings")
    replay(
        start_low_readings,
        job,
        tables.station_topic(data_dir),
        tables.weather_topic(data_dir),
    )
    return job.read("low_readings", LOW_READINGS_SCHEMA)


@query
def stream_below_usual_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings with fewer bikes than the baseline for their station and hour."""
    job = StreamJob.one_off(spark, "below-usual")
    history = tables.history(spark, data_dir)
    start_below_usual(job, tables.station_topic(data_dir), history).awaitTermination()
    return job.read("below_usual", BELOW_BASELINE_SCHEMA)
