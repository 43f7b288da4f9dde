"""Skew-resistant window operations that avoid processing a key's full history in one task.

A plain ``Window.partitionBy(key)`` sends every row of the busiest station to one task. These
operators work within time slices and then reconcile the slice boundaries, using at most two rows
per key and slice. Results are exact regardless of the gaps between rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from dockpulse.functions.clock import SECONDS_PER_HOUR, bucket, seconds_between

SLICE_SECONDS = 6 * SECONDS_PER_HOUR

# Maps each running aggregate to (aggregate function, function combining two partial results).
_RUNNING_AGGREGATES = {
    "max": (F.max, greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))),
}


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add per-key lag (``previous_<column>``) and lead (``next_<column>``) columns.

    ``order`` must start with a timestamp column and have no ties within a key. All rows are
    shuffled once; only rows at slice boundaries are shuffled again.
    """
    time_slice = bucket(order[0], slice_seconds)
    slice_window = Window.partitionBy(*keys, time_slice).orderBy(*order)
    offset_specs = [(f"previous_{c}", lag(c), "_opens") for c in previous]
    offset_specs += [(f"next_{c}", lead(c), "_closes") for c in following]
    df = df.withColumns(
        {
            "_opens": lag(order[0]).over(slice_window).isNull(),
            "_closes": lead(order[0]).over(slice_window).isNull(),
            **{name: expr.over(slice_window) for name, expr, _ in offset_specs},
        }
    )
    is_boundary = col("_opens") | col("_closes")
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_values = {
        name: when(col(flag_col), expr.over(key_window)).otherwise(col(name))
        for name, expr, flag_col in offset_specs
    }
    boundary_df = df.filter(is_boundary).withColumns(boundary_values)
    return df.filter(~is_boundary).unionByName(boundary_df).drop("_opens", "_closes")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_name: str,
    exprs: Mapping[str, Column],
    ahead: bool = False,
) -> DataFrame:
    """Add a running ``max``, ``min`` or ``sum`` over each key's strictly preceding rows.

    If ``ahead`` is true, aggregate the strictly following rows instead. Keys must be non-null and
    ``time_col`` must be unique within a key.
    """
    agg_func, combine = _RUNNING_AGGREGATES[agg_name]
    direction = desc if ahead else asc
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_slice", bucket(time_col, SLICE_SECONDS))

    key_window = preceding_frame.partitionBy(*keys).orderBy(direction("_slice"))
    prefix_aggs = (
        df.groupBy(*keys, "_slice")
        .agg(*[agg_func(expr).alias(name) for name, expr in exprs.items()])
        .select(
            *keys,
            "_slice",
            *[agg_func(name).over(key_window).alias(name) for name in exprs],
        )
    )
    slice_window = preceding_frame.partitionBy(*keys, "_slice").orderBy(
        direction(time_col)
    )
    running_aggs = {
        name: combine(col(name), agg_func(v).over(slice_window))
        for name, v in exprs.items()
    }
    return (
        df.join(prefix_aggs, [*keys, "_slice"]).withColumns(running_aggs).drop("_slice")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    same: Sequence[str],
    max_gap_seconds: int | None = None,
    least: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``same`` values into runs (gaps and islands).

    A gap longer than ``max_gap_seconds`` also ends a run. ``time_col`` must be unique within a key.
    Runs that fail the ``keep`` predicate are dropped, most of them before the cross-slice merge.

    Returns:
        One row per run with the keys and ``same`` columns, ``first_at``, ``last_at``, ``length``
        in rows, ``next_at`` (the start of the key's next run) and the minimum of each ``least``
        column.
    """

    def merge_runs(
        runs: DataFrame, partition_key: Column, across_slices: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
        continues_run = struct(*same) == lag(struct(*same)).over(window)
        if max_gap_seconds is not None:
            gap = seconds_between(lag("last_at").over(window), "first_at")
            continues_run &= gap <= max_gap_seconds
        if across_slices:
            continues_run &= col("_run") == 1
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            runs.withColumn("_lane", partition_key)
            .withColumns(
                {
                    "_starts": when(continues_run, 0).otherwise(1),
                    "next_at": coalesce("next_at", lead("first_at").over(window)),
                }
            )
            .withColumn("_run", F.sum("_starts").over(cumulative_window))
            .groupBy(*keys, "_lane", "_run", *same)
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("length").alias("length"),
                max_by("next_at", "first_at").alias("next_at"),
                *[F.min(column).alias(column) for column in least],
            )
        )

    single_row_runs = df.select(
        *keys,
        *same,
        *least,
        col(time_col).alias("first_at"),
        col(time_col).alias("last_at"),
        lit(1).alias("length"),
        lit(None).cast("timestamp").alias("next_at"),
    )
    slice_runs = merge_runs(
        single_row_runs, bucket("first_at", SLICE_SECONDS), across_slices=False
    )
    is_boundary = (col("_run") == 1) | col("next_at").isNull()
    keep = lit(True) if keep is None else keep
    candidates = slice_runs.filter(is_boundary | keep)
    merged_runs = merge_runs(
        candidates, when(~is_boundary, col("_lane")), across_slices=True
    )
    return merged_runs.filter(keep).drop("_lane", "_run")
