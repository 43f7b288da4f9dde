"""Tests for idempotency and failure recovery in jobs that maintain tables."""

import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockpulse import schemas
from dockpulse.plans import archiving, readings, station_tables, upkeep
from dockpulse.sources import parquet, tables
from dockpulse.sources.archive import ArchiveTable
from dockpulse.sources.merged import MergedTable
from dockpulse.sources.scratch import Workspace, materialize
from dockpulse.sources.sequence import IdSequence
from tests.support import (
    assert_same_rows,
    inject_failure,
    duckdb_records,
    frame,
    history_row,
    collect_records,
    station_message,
    values,
    weather_message,
    write_tables,
)

DAY = 86_400


@pytest.fixture
def table(spark, tmp_path):
    return ArchiveTable.history(spark, str(tmp_path / "archive"))


@pytest.fixture
def history(spark):
    return lambda *rows: frame(spark, rows, schemas.HISTORY_SCHEMA)


def test_ids_are_unique_across_partitions_and_calls(spark, tmp_path):
    sequence = IdSequence(spark, str(tmp_path / "next"), "id")
    sequence.skip_past(100)
    assigned_ids = []
    for condition in ("n < 5 or n > 39", "n < 0", "n >= 0"):
        with sequence.numbering(
            spark.range(0, 50, 1, 11).toDF("n").filter(condition)
        ) as numbered_df:
            assigned_ids += values(materialize(numbered_df, "numbered"), "id")
    assert assigned_ids == sorted(set(assigned_ids))
    assert (
        len(assigned_ids) == 65
        and assigned_ids[0] == (101,)
        and assigned_ids[-1] < (3_000,)
    )


def test_failed_task_attempts_leave_no_partial_output(table, history):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = history(
        *[history_row(0, i * 3_600, station_id=i) for i in range(60)]
    ).repartition(3)
    assert (
        table.create().append(df.mapInArrow(fail_first_attempt, df.schema), "first")
        == 60
    )
    assert values(table.read(), "station_id") == [(i,) for i in range(60)]
    assert len(set(values(table.read(), "id"))) == 60


def test_reloading_date_overwrites_only_that_partition(spark, table, history, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    df = history(
        history_row(1, 0), history_row(2, DAY), history_row(3, 0, name="x" * 256)
    )
    for _ in range(2):
        archiving.load_table(df, table, rejects_path)
    archiving.load_table(history(history_row(4, DAY)), table, rejects_path)
    first_day = datetime.date(2025, 10, 20)
    second_day = datetime.date(2025, 10, 21)
    assert values(table.read(), "id", "event_date") == [(1, first_day), (4, second_day)]
    assert values(spark.read.parquet(rejects_path), "id") == [(3,)]


def test_rejected_row_loads_after_correction(table, history, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    archiving.load_table(
        history(history_row(1, 0, name="x" * 256)), table, rejects_path
    )
    archiving.load_table(history(history_row(1, 0)), table, rejects_path)
    assert values(table.read(), "id") == [(1,)]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("rain"),
        lambda df: df.withColumn("capacity", lit(1)),
        lambda df: df.withColumn("station_id", col("station_id").cast("int")),
    ],
)
def test_load_rejects_input_schema_mismatch(table, history, tmp_path, spoil):
    with pytest.raises(ValueError, match="wrong schema"):
        archiving.load_table(
            spoil(history(history_row(1, 0))), table, str(tmp_path / "rejects")
        )
    assert not table.exists()


def test_create_rejects_existing_table_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="wrong schema"):
        ArchiveTable(
            spark, table.create().path, schemas.ALERT_LOG_SCHEMA, "sent_at"
        ).create()


def test_interrupted_or_repeated_backfill_creates_no_duplicates(
    spark, table, history, tmp_path
):
    table.create().import_rows(
        history(history_row(7, 0), history_row(9, 0, station_id=None))
    )
    data_dir = write_tables(
        tmp_path,
        station_messages=[
            station_message(1, 0),
            station_message(2, 0, station_id=None),
            station_message(3, 60, delay=9_000),
            station_message(4, 120, name="x" * 256),
            station_message(5, DAY),
        ],
        weather_messages=[
            weather_message(1, 0),
            weather_message(2, 300),
            weather_message(3, DAY),
        ],
    )

    def run_backfill():
        topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
        archiving.backfill(*topics, table, str(tmp_path / "rejects"))
        return values(table.read(), "id", "processed_at")

    with inject_failure("move", "event_date=2025-10-21"), pytest.raises(OSError):
        run_backfill()
    assert table.read().count() == 4
    recovered_rows = run_backfill()
    assert (
        len({row_id for row_id, processed_at in recovered_rows if processed_at})
        == len(recovered_rows)
        == 5
    )
    assert run_backfill() == recovered_rows
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2


def test_second_backfill_of_same_date_preserves_earlier_rejects(spark, table, tmp_path):
    for offset_seconds in (0, 7_200):
        (tmp_path / str(offset_seconds)).mkdir()
        data_dir = write_tables(
            tmp_path / str(offset_seconds),
            station_messages=[station_message(1, offset_seconds, name="x" * 256)],
            weather_messages=[weather_message(1, offset_seconds)],
        )
        topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
        archiving.backfill(*topics, table, str(tmp_path / "rejects"))
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2


def test_partitions_expire_only_after_summary_is_written(
    spark, table, history, tmp_path
):
    offsets = [0, 10, DAY - 1, DAY, 8 * DAY + 5]
    table.create().import_rows(
        history(*[history_row(i, offset) for i, offset in enumerate(offsets)])
    )
    summary_path = str(tmp_path / "hourly")
    with inject_failure("move", "hourly"), pytest.raises(OSError):
        upkeep.expire(table, summary_path)
    assert table.read().count() == 5

    for _ in range(2):
        assert values(upkeep.expire(table, summary_path), "row_count") == [(1,), (2,)]
        assert values(tables.read_history_at(spark, table.path), "id") == [(3,), (4,)]

    table.append(history(history_row(0, 20, bikes=8), history_row(0, 9 * DAY)), "late")
    assert table.read().count() == 4
    aggregates = values(
        upkeep.expire(table, summary_path), "row_count", "avg_occupancy"
    )
    assert aggregates == [(1, 25.0), (1, 25.0), (3, 30.0)] and table.read().count() == 2
    with pytest.raises(Exception, match="has expired"):
        table.import_rows(history(history_row(0, 0)))


def test_expired_rows_are_deleted_from_archive_copy(spark, awkward_dir):
    summary_df = upkeep.expire_old_history(spark, awkward_dir)
    archive_path = summary_df.inputFiles()[0].partition("/hourly_history/")[0]
    retained_count = spark.read.parquet(f"{archive_path}/station_status").count()
    expired_count = summary_df.agg(F.sum("row_count")).first()[0]
    assert (
        retained_count
        and retained_count + expired_count == tables.history(spark, awkward_dir).count()
    )


def test_workspace_rejects_deleting_paths_outside_its_root(spark, tmp_path):
    workspace = Workspace(spark, "own")
    for path in (
        str(tmp_path),
        f"{workspace.path}/../other",
        f"{workspace.path}-other/part",
    ):
        with pytest.raises(ValueError, match="not part of"):
            workspace.remove([path])


def test_file_compaction_recovers_from_failure_and_includes_late_rows(table, history):
    for load_id in ("first", "second"):
        table.create().append(
            history(*[history_row(0, day * DAY) for day in range(3)]), load_id
        )
    rows_before = values(table.read(), *schemas.HISTORY_SCHEMA.names)
    with inject_failure("move", "event_date=2025-10-21"), pytest.raises(OSError):
        upkeep.merge_files(table)
    assert values(table.read(), *schemas.HISTORY_SCHEMA.names) == rows_before

    table.append(history(history_row(0, 5, rain=None)), "late")
    rows_before = values(table.read(), *schemas.HISTORY_SCHEMA.names)
    upkeep.merge_files(table)
    assert values(table.read(), *schemas.HISTORY_SCHEMA.names) == rows_before
    active_files = set(values(table.read(), "_metadata.file_path"))
    assert len(active_files) == 4 and len(table.retired_paths()) == 6
    upkeep.merge_files(table)
    assert set(values(table.read(), "_metadata.file_path")) == active_files


def test_file_compaction_preserves_rows_in_one_file_per_closed_partition(
    spark, awkward_dir
):
    partition_stats = collect_records(upkeep.merge_archive_files(spark, awkward_dir))
    assert all(
        row["files_after"] == (1 if row["closed"] else row["files_before"])
        for row in partition_stats
    )
    reference_sql = """
        SELECT event_time::DATE AS event_date, event_date < max(event_date) OVER () AS closed,
            count(*) AS row_count, count(DISTINCT processed_at) AS batches, min(id) AS min_id,
            max(id) AS max_id, count(DISTINCT date_trunc('hour', processed_at)) AS files_before,
            if(closed, 1, files_before) AS files_after
        FROM station_status GROUP BY event_date
    """
    assert_same_rows(partition_stats, duckdb_records(reference_sql, awkward_dir))


def test_recompacting_readings_overwrites_previous_output(history, tmp_path):
    readings.compact(history(history_row(1, 0)), str(tmp_path))
    compacted_df = readings.compact(
        history(history_row(1, 0), history_row(2, 0, bikes=6)), str(tmp_path)
    )
    assert values(compacted_df, "bikes_available", "source_rows", "conflicting") == [
        (6, 2, True)
    ]


def test_rollup_merges_late_rows_without_double_counting(history, tmp_path):
    initial_rows = [history_row(1, 0, bikes=0), history_row(2, DAY, bikes=4)]
    late_row = history_row(
        3, 60, bikes=8, processed_at=history_row(0, 2 * DAY)["processed_at"]
    )
    for rows in (
        initial_rows,
        initial_rows,
        [*initial_rows, late_row],
        [*initial_rows, late_row],
    ):
        rollup_df = station_tables.update_daily_rollup(
            history(*rows), str(tmp_path / "rollup")
        )
    aggregates = values(rollup_df, "row_count", "alert_rows", "avg_occupancy")
    assert aggregates == [(1, 0, 20.0), (2, 1, 20.0)]


def test_new_rows_at_or_before_high_water_mark_are_merged(spark, history, tmp_path):
    processed_at = history_row(0, DAY)["processed_at"]
    rows = [
        history_row(i, offset, processed_at=processed_at)
        for i, offset in enumerate([DAY, DAY, DAY - 1])
    ]
    messages = [
        station_message(i, offset, station_id=i + 10)
        for i, offset in enumerate([DAY, DAY, 0])
    ]
    for num_rows in (1, 3, 3):
        archive_df = history(*rows[:num_rows])
        topic_df = frame(spark, messages[:num_rows], schemas.TOPIC_SCHEMA)
        rollup_df = station_tables.update_daily_rollup(
            archive_df, str(tmp_path / "rollup")
        )
        current_df = station_tables.update_current_stations(
            archive_df, topic_df, str(tmp_path / "current")
        )
    assert values(rollup_df, "row_count") == [(1,), (2,)]
    assert values(current_df, "station_id") == [(1,), (10,), (11,), (12,)]


def test_late_message_does_not_overwrite_newer_state(spark, history, tmp_path):
    archive_df = history(
        history_row(1, 100, bikes=1), history_row(2, 100, station_id=2, bikes=1)
    )
    initial_rows = [
        station_message(1, 100, bikes=2),
        station_message(2, 50, station_id=3, bikes=3),
    ]
    late_rows = [
        station_message(3, 99, station_id=i, bikes=9, delay=5_000) for i in (1, 2)
    ]
    for rows in (initial_rows, initial_rows + late_rows, initial_rows + late_rows):
        topic_df = frame(spark, rows, schemas.TOPIC_SCHEMA)
        current_df = station_tables.update_current_stations(
            archive_df, topic_df, str(tmp_path / "current")
        )
        expected = [(1, 2, "topic"), (2, 1, "archive"), (3, 3, "topic")]
        assert values(current_df, "station_id", "bikes_available", "source") == expected


@pytest.mark.parametrize(
    "failing_write, visible", [("write_table", 1), ("write_partitions", 11)]
)
def test_interrupted_merge_is_atomic(
    spark, tmp_path, monkeypatch, failing_write, visible
):
    schema = schemas.make_struct(day=schemas.INT, total=schemas.LONG)
    totals_table = MergedTable(spark, str(tmp_path / "totals"), schema, "day")

    def merge_rows(rows, position):
        def sum_totals(existing_df, updates_df):
            return (
                existing_df.union(updates_df)
                .groupBy("day")
                .agg(F.sum("total").alias("total"))
            )

        totals_table.merge(spark.createDataFrame(rows, schema), position, sum_totals)

    def fail_write(*_):
        raise OSError("disk full")

    merge_rows([(1, 1), (2, 2)], position=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(parquet, failing_write, fail_write)
        merge_rows([(1, 10)], position=2)
    assert values(totals_table.read(), "*") == [(1, visible), (2, 2)]
    merge_rows([(1, 10)], position=2)
    assert values(spark.read.parquet(totals_table.path), "day", "total") == [
        (1, 11),
        (2, 2),
    ]
