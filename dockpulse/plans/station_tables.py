"""Station tables for dashboards: current state, versioned dimension and daily rollup."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import SECONDS_PER_DAY, bucket, utc_date
from dockpulse.functions.stock import is_low
from dockpulse.operators.rows import filter_not_null, latest
from dockpulse.operators.timeline import find_consecutive_runs, with_running_aggregates
from dockpulse.plans import messages
from dockpulse.plans.readings import deduplicate_readings
from dockpulse.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, make_struct
from dockpulse.sources import files, parquet, tables
from dockpulse.sources.merged import MergedTable
from dockpulse.sources.scratch import materialize, new_scratch_path

CURRENT_STATIONS_SCHEMA = make_struct(
    station_id=LONG,
    name=STRING,
    bikes_available=INT,
    bike_racks=INT,
    free_racks=INT,
    event_time=TIMESTAMP,
    source=STRING,
    source_id=LONG,
    shard=INT,
)
DAILY_ROLLUP_SCHEMA = make_struct(
    station_id=LONG,
    event_date=DATE,
    row_count=LONG,
    alert_rows=LONG,
    avg_occupancy=DOUBLE,
    min_bikes=INT,
    max_bikes=INT,
    last_processed_at=TIMESTAMP,
    rated_rows=LONG,
    occupancy_sum=DOUBLE,
)

_NUM_SHARDS = 8
_SEED_POSITION = -(2**63)


def update_current_stations(
    history: DataFrame, station_messages: DataFrame, path: str, loads: int = 1
) -> DataFrame:
    """Upsert each station's latest state into the current-state table and return the table.

    A new table is seeded from the history. Messages received since the last load are then merged
    in arrival order, split into ``loads`` incremental loads. A message may show up with a timestamp
    behind the high-water mark, so any day whose message count has changed is reprocessed.
    """
    spark = history.sparkSession
    counts_path = f"{path}/_merge/messages_per_day"
    table = MergedTable(spark, path, CURRENT_STATIONS_SCHEMA, "shard")

    def build_updates(states: DataFrame, source: str, id_col: str) -> DataFrame:
        source_columns = {"source": lit(source), "source_id": col(id_col)}
        return _get_latest_states(
            filter_not_null(states, "station_id").withColumns(source_columns)
        )

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _get_latest_states(existing.unionByName(incoming))

    if table.position() is None:
        table.merge(
            build_updates(history, "archive", "id"), _SEED_POSITION, merge_latest
        )
    readings = messages.decode_stations(station_messages).filter(
        "event_time <= received_at"
    )
    day = bucket("received_at", SECONDS_PER_DAY)
    in_loaded_range = ~_is_after("received_at", table.position())
    counts = (
        station_messages.groupBy(day)
        .agg(F.count("*"), count_if(in_loaded_range))
        .collect()
    )
    applied_counts = dict(files.read_json_file(spark, counts_path, default=[]))
    if stale_days := [
        epoch_day
        for epoch_day, _, count in counts
        if count and count != applied_counts.get(epoch_day)
    ]:
        table.mend(
            build_updates(readings.filter(day.isin(stale_days)), "topic", "message_id"),
            merge_latest,
        )
    for position, in_load in _split_incremental_loads(
        station_messages, "received_at", table.position(), loads
    ):
        table.merge(
            build_updates(readings.filter(in_load), "topic", "message_id"),
            position,
            merge_latest,
        )
    files.write_note(
        spark, counts_path, [[epoch_day, total] for epoch_day, total, _ in counts]
    )
    return table.read().drop("source_id", "shard")


def update_daily_rollup(history: DataFrame, path: str, loads: int = 1) -> DataFrame:
    """Merge the rows archived since the last load into the daily rollup and return it.

    A batch becomes visible one date at a time, so a row may show up with a timestamp behind the
    high-water mark. Any day with more rows up to that mark than its rollup counts is recomputed.
    """
    table = MergedTable(history.sparkSession, path, DAILY_ROLLUP_SCHEMA, "event_date")
    row_metrics = history.withColumns(
        {
            "event_date": utc_date("event_time"),
            "row_count": lit(1),
            "alert_rows": when(is_low(), 1).otherwise(0),
            "min_bikes": col("bikes_available"),
            "max_bikes": col("bikes_available"),
            "last_processed_at": col("processed_at"),
            "rated_rows": col("occupancy_rate").isNotNull().cast("int"),
            "occupancy_sum": col("occupancy_rate"),
        }
    )
    if table.position() is not None:
        prior_rows = row_metrics.filter(~_is_after("processed_at", table.position()))
        rollup_counts = dict(
            table.read().groupBy("event_date").agg(F.sum("row_count")).collect()
        )
        source_counts = prior_rows.groupBy("event_date").count().collect()
        if stale_days := [
            day for day, count in source_counts if count > rollup_counts.get(day, 0)
        ]:
            recomputed = _merge_daily_aggregates(
                prior_rows.filter(col("event_date").isin(stale_days))
            )
            table.mend(recomputed, lambda existing, incoming: incoming)
    for position, in_load in _split_incremental_loads(
        history, "processed_at", table.position(), loads
    ):
        updates = _merge_daily_aggregates(row_metrics.filter(in_load))
        table.merge(
            updates,
            position,
            lambda existing, incoming: _merge_daily_aggregates(
                existing.unionByName(incoming)
            ),
        )
    return table.read().drop("rated_rows", "occupancy_sum")


def write_station_versions(history: DataFrame, output: str) -> DataFrame:
    """Write ``station_versions``, an SCD Type 2 table tracking name and rack count changes."""
    tracked_columns = ["name", "bike_racks"]
    periods = find_consecutive_runs(
        deduplicate_readings(history, tracked_columns),
        ["station_id"],
        "event_time",
        same=tracked_columns,
    )
    numbered = with_running_aggregates(
        materialize(periods, "periods"),
        ["station_id"],
        "first_at",
        "sum",
        {"earlier": lit(1)},
    )
    versions = numbered.select(
        "station_id",
        (col("earlier") + 1).cast("int").alias("version"),
        *tracked_columns,
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("length").alias("readings"),
    )
    return parquet.write_table(versions, output, "station_versions")


def _split_incremental_loads(
    df: DataFrame, time_col: str, position: int | None, loads: int
) -> Iterator[tuple[int, Column]]:
    """Split the rows after ``position``, in epoch microseconds, into equal time ranges.

    Yields:
        Each range's inclusive end in epoch microseconds and the predicate that selects its rows.
    """
    micros = unix_micros(time_col)
    first, last = (
        df.filter(_is_after(time_col, position))
        .agg(F.min(micros), F.max(micros))
        .first()
    )
    if first is None:
        return
    for end in sorted(
        {first + (last - first) * n // loads for n in range(1, loads + 1)}
    ):
        yield end, _is_after(time_col, position) & ~_is_after(time_col, end)
        position = end


def _is_after(time_col: str, position: int | None) -> Column:
    if position in (None, _SEED_POSITION):
        return lit(True)
    return col(time_col) > timestamp_micros(lit(position))


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each station's latest state. On a tie 'topic' wins, as it sorts after 'archive'."""
    columns = [
        name
        for name in CURRENT_STATIONS_SCHEMA.names
        if name not in ("station_id", "shard")
    ]
    latest_states = latest(
        states, ["station_id"], ["event_time", "source", "source_id"], columns
    )
    return latest_states.withColumn(
        "shard", pmod(F.hash("station_id"), lit(_NUM_SHARDS))
    )


def _merge_daily_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    sum_columns = ("row_count", "alert_rows", "rated_rows", "occupancy_sum")
    return (
        partial_aggregates.groupBy("station_id", "event_date")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("min_bikes").alias("min_bikes"),
            F.max("max_bikes").alias("max_bikes"),
            F.max("last_processed_at").alias("last_processed_at"),
        )
        .withColumn("avg_occupancy", try_divide("occupancy_sum", "rated_rows"))
    )


@query
def upsert_current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest state, seeded from the archive and upserted from the topic."""
    history = tables.history(spark, data_dir)
    station_messages = tables.station_topic(data_dir).read(spark)
    return update_current_stations(
        history, station_messages, new_scratch_path(spark, "current"), loads=3
    )


@query
def merge_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily station rollup incrementally, merging in late-arriving rows."""
    history = tables.history(spark, data_dir)
    return update_daily_rollup(history, new_scratch_path(spark, "rollup"), loads=3)


@query
def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension from name and rack count changes."""
    history = tables.history(spark, data_dir)
    return write_station_versions(history, new_scratch_path(spark, "dimension"))
