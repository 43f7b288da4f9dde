"""Health checks for the two input topics: invalid messages, late messages and outages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    greatest,
    lead,
    lit,
    octet_length,
    row_number,
    timestamp_seconds,
    unix_seconds,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions import stock
from dockpulse.functions.clock import bucket, seconds_between
from dockpulse.operators.joins import join_lookup
from dockpulse.operators.rows import union_by_name
from dockpulse.operators.timeline import with_lag_lead, with_running_aggregates
from dockpulse.plans import messages
from dockpulse.rules import DEFAULT_RULES, Rules
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import (
    cached,
    materialize,
    materialize_with_metric,
    new_scratch_path,
)

POLL_SECONDS = {"station": 60, "weather": 300}
MISSED_POLLS_PER_OUTAGE = 3

_ARRIVAL_CELL_SECONDS = 10


def quarantine(
    station_messages: DataFrame, weather_messages: DataFrame, output: str
) -> DataFrame:
    """Validate both topics and write ``clean_stations``, ``clean_weather`` and ``quarantine``.

    Returns:
        The quarantine table: each invalid message with its raw payload and the first matching
        rejection reason.
    """
    counts = array(*stock.COUNT_COLUMNS)
    station_reason = (
        _common_rejection_reason("event_time")
        .when(col("station_id").isNull(), "no_station_id")
        .when(exists(counts, lambda count: count.isNull() | (count < 0)), "bad_count")
        .when(~stock.has_valid_name_length(), "long_name")
    )
    weather_reason = _common_rejection_reason("weather_time").when(
        col("temp").isNull() | col("rain").isNull(), "bad_measure"
    )
    station_columns = [*messages.STATION_FIELDS, "event_time"]
    weather_columns = ["temp", "rain", "weather_time"]
    stations = _with_rejection_reason(
        messages.decode_stations(station_messages), station_reason, station_columns
    )
    weather = _with_rejection_reason(
        messages.decode_weather(weather_messages), weather_reason, weather_columns
    )

    def select_invalid(topic: str, df: DataFrame) -> DataFrame:
        return df.filter(col("reason").isNotNull()).select(
            lit(topic).alias("topic"), "message_id", "received_at", "reason", "value"
        )

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter(col("reason").isNull()).drop("reason", "value")

    output_tables = {
        "quarantine": union_by_name(
            [select_invalid("station", stations), select_invalid("weather", weather)]
        ),
        "clean_stations": select_valid(stations),
        "clean_weather": select_valid(weather),
    }
    writes = [
        partial(parquet.write_table, df, output, name)
        for name, df in output_tables.items()
    ]
    with cached(stations), cached(weather):
        written_tables = run_concurrently(stations.sparkSession, writes)
    written_count = union_by_name(written_tables).count()
    input_count = union_by_name([station_messages, weather_messages]).count()
    if written_count != input_count:
        raise RuntimeError(
            f"{written_count} messages were stored, but {input_count} were read"
        )
    return written_tables[0]


def find_late_messages(
    readings: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the messages that arrive behind the global watermark, set by the slower topic.

    Only the first arrival for each event-time second can advance the watermark, so its steps are
    computed from those few rows. Each message is then joined to the step in effect on arrival.
    """

    def select_arrivals(topic: str, df: DataFrame, time_col: str) -> DataFrame:
        return df.filter(col(time_col) <= col("received_at")).select(
            lit(topic).alias("topic"),
            "message_id",
            "received_at",
            unix_seconds(time_col).alias("second"),
        )

    topic_arrivals = [
        select_arrivals("station", readings, "event_time"),
        select_arrivals("weather", weather, "weather_time"),
    ]
    arrivals = materialize(union_by_name(topic_arrivals), "arrivals").withColumn(
        "cell", bucket("received_at", _ARRIVAL_CELL_SECONDS)
    )
    steps, step_count = materialize_with_metric(
        _compute_watermark_steps(arrivals), "watermark-steps", F.count("*")
    )
    received_at = col("received_at")
    step_at = col("step_at")
    until = col("until")
    in_step_range = (received_at >= step_at) & (until.isNull() | (received_at < until))
    event_time_progress = when(received_at == step_at, col("before")).otherwise(
        col("after")
    )
    watermark = event_time_progress - rules.lateness_seconds
    return (
        join_lookup(arrivals, steps, ["cell"], step_count, in_step_range)
        .filter(col("second") < watermark)
        .select(
            "topic",
            "message_id",
            timestamp_seconds("second").alias("message_time"),
            timestamp_seconds(watermark).alias("limit_time"),
            (watermark - col("second")).alias("seconds_behind"),
        )
    )


def outages(topic: str, topic_messages: DataFrame) -> DataFrame:
    """Find gaps of more than three poll intervals between a topic's messages.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    arrival are needed.
    """
    max_gap_seconds = MISSED_POLLS_PER_OUTAGE * POLL_SECONDS[topic]
    buckets = topic_messages.groupBy(
        bucket("received_at", max_gap_seconds).alias("cell")
    ).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return (
        with_lag_lead(buckets, [], ["first"], following=["first"])
        .select(
            lit(topic).alias("topic"),
            col("last").alias("silent_from"),
            col("next_first").alias("silent_until"),
            seconds_between("last", "next_first").alias("seconds"),
        )
        .filter(col("seconds") > max_gap_seconds)
    )


def _common_rejection_reason(time_col: str) -> Column:
    return (
        when(_value_bytes() == 0, "empty")
        .when(col("body").isNull(), "not_an_object")
        .when(col(time_col).isNull(), "no_time")
        .when(col(time_col) > col("received_at"), "future_time")
    )


def _value_bytes() -> Column:
    return coalesce(octet_length("value"), lit(0))


def _with_rejection_reason(
    decoded: DataFrame, reason: Column, columns: list[str]
) -> DataFrame:
    """Add the ``reason`` column, keeping the raw payload only for invalid messages."""
    rejected_payload = when(col("reason").isNotNull(), col("value")).alias("value")
    return decoded.withColumn("reason", reason).select(
        "message_id", "received_at", *columns, "bucket", "reason", rejected_payload
    )


def _compute_watermark_steps(arrivals: DataFrame) -> DataFrame:
    """Compute both topics' shared event-time progress ``before`` and ``after`` each step, per bucket."""

    def min_if_both_present(station: Column, weather: Column) -> Column:
        return when(station <= weather, station).when(weather < station, weather)

    first_arrivals = (
        arrivals.groupBy("cell", "topic", "second")
        .agg(F.min("received_at").alias("step_at"))
        .groupBy("cell", "step_at")
        .agg(
            *[
                F.max(when(col("topic") == t, col("second"))).alias(t)
                for t in POLL_SECONDS
            ]
        )
    )
    running_max_columns = {f"earlier_{topic}": col(topic) for topic in POLL_SECONDS}
    bucket_window = Window.partitionBy("cell").orderBy("step_at")
    return (
        with_running_aggregates(
            first_arrivals, [], "step_at", "max", running_max_columns
        )
        .select(
            "cell",
            "step_at",
            min_if_both_present(*map(col, running_max_columns)).alias("before"),
            min_if_both_present(
                *[
                    greatest(name, current)
                    for name, current in running_max_columns.items()
                ]
            ).alias("after"),
            (row_number().over(bucket_window) == 1).alias("opens_cell"),
        )
        .filter(col("opens_cell") | ~col("before").eqNullSafe(col("after")))
        .withColumn("until", lead("step_at").over(bucket_window))
        .drop("opens_cell")
    )


@query
def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from both topics and return them with their rejection reasons."""
    quarantined = quarantine(
        tables.station_topic(data_dir).read(spark),
        tables.weather_topic(data_dir).read(spark),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.select(
        "topic", "message_id", "reason", _value_bytes().alias("value_bytes")
    )


@query
def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages a ten-minute watermark over both topics would drop, with their lateness."""
    return find_late_messages(*messages.read_topic_readings(spark, data_dir))


@query
def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a poller published nothing, the usual cause of an empty archive."""
    station_outages = outages("station", tables.station_topic(data_dir).scan(spark))
    return station_outages.unionByName(
        outages("weather", tables.weather_topic(data_dir).scan(spark))
    )
