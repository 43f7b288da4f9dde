"""Exact quantiles computed from value counts, so no task has to hold all rows of a group.

Uses the nearest-rank method: the quantile at ``percent`` is the value at 1-based rank
``ceil(n * percent / 100)`` among the ``n`` values in ascending order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, floor, lit, when


def with_quantile(
    counts: DataFrame, keys: Sequence[str], value: Column, percent: int, output_col: str
) -> DataFrame:
    """Add each group's quantile and ``group_size`` to a DataFrame of values and their ``count``.

    Intended for low-cardinality values, such as bike counts.
    """
    group_window = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "_position": F.sum("count").over(group_window.orderBy(value)),
            "group_size": F.sum("count").over(group_window),
        }
    )
    return ranked.withColumn(
        output_col, _quantile_value(value, percent).over(group_window)
    ).drop("_position")


def banded_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    band_width: int,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return ``group_size`` and the named quantiles per group, given values and their ``count``.

    Intended for high-cardinality values. Values are first counted per band; only bands containing
    a requested rank are then sorted, each independently. ``counts`` is read twice.
    """
    counts = counts.withColumn("_band", floor(col(value) / band_width))
    group_window = Window.partitionBy(*keys)
    bands = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_in_band"))
        .withColumns(
            {
                "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
                - col("_in_band"),
                "group_size": F.sum("_in_band").over(group_window),
            }
        )
    )

    def contains_quantile(percent: Column) -> Column:
        scaled_offset = col("group_size") * percent - col("_below") * 100
        return scaled_offset.between(1, col("_in_band") * 100)

    target_bands = bands.filter(exists(lit(list(percents.values())), contains_quantile))
    band_window = Window.partitionBy(*keys, "_band").orderBy(value)
    return (
        counts.join(target_bands, [*keys, "_band"])
        .withColumn("_position", col("_below") + F.sum("count").over(band_window))
        .groupBy(*keys, "group_size")
        .agg(
            *[
                _quantile_value(col(value), p).alias(name)
                for name, p in percents.items()
            ]
        )
    )


def _quantile_value(value: Column, percent: int) -> Column:
    return F.min(when(col("_position") * 100 >= col("group_size") * percent, value))
