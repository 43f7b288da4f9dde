"""Tests that every query expressible in plain SQL returns the same rows as its reference SQL."""

import pytest

from dockpulse.catalog import get_all_queries, get_reference_sql
from tests.support import (
    assert_same_rows,
    at,
    duckdb_records,
    collect_records,
    write_tables,
)

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, side_by_side, sample_dir, awkward_dir, name, data
):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    expected = duckdb_records(get_reference_sql(name), data_dirs[data])
    assert expected, "the input gives this query nothing to find"
    actual = side_by_side(
        lambda name, data: collect_records(QUERIES[name](spark, data_dirs[data]))
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory):
    """Create a directory of tables that are empty or have one row with only IDs and timestamps."""
    row = {"id": 1, "event_time": at(0), "processed_at": at(0)}
    return write_tables(
        tmp_path_factory.mktemp("bare"),
        station_polls=[{"poll_id": 1, "feed_id": 1, "fetched_at": at(0)}],
        station_messages=[{"message_id": 1, "received_at": at(0)}],
        station_status=[row],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_null_columns(
    spark, side_by_side, bare_dir, name
):
    actual = side_by_side(lambda name: collect_records(QUERIES[name](spark, bare_dir)))
    if name in QUERIES_WITH_SQL:
        assert_same_rows(actual, duckdb_records(get_reference_sql(name), bare_dir))
    else:
        assert len(actual) == int(
            name in ("sample_history_by_weather", "merge_archive_files")
        )
