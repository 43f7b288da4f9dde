"""Row selection helpers: null filtering, latest record per key and top N per key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, max_by, struct


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return df.filter(reduce(and_, (col(column).isNotNull() for column in columns)))


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it, but never
    inlines the output of a generator.
    """
    return df.withColumn(output_col, explode_outer(array(expr)))


def latest(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys and ``columns`` of the latest row per key. ``order`` must have no ties.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    input partition before the shuffle.
    """
    if len(order) == 1:
        return df.groupBy(*keys).agg(*[max_by(c, order[0]).alias(c) for c in columns])
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*columns), struct(*order)).alias("_last")
    )
    return latest_df.select("*", "_last.*").drop("_last")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
