"""Tests that corpus queries expressible in plain SQL match their reference SQL run in DuckDB."""

import pytest

from dockpulse.llm import queries
from tests.support import assert_same_rows, duckdb_records, collect_records


@pytest.mark.parametrize(
    "name", ["host_quality_rules", "substring_dedup", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, side_by_side, sample_dir, name):
    actual = side_by_side(
        lambda name: collect_records(getattr(queries, name)(spark, sample_dir))
    )
    assert_same_rows(
        actual, duckdb_records(queries.get_reference_sql(name), sample_dir)
    )
