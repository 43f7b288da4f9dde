"""Joins on low-cardinality or skewed keys, such as time buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dockpulse.session import get_task_count

BROADCAST_ROWS = 1_000_000
MIN_SALT_BUCKETS = 16


def salt_count(spark: SparkSession) -> int:
    """Return a salt count that keeps a key with a third of all rows within average task load."""
    return max(MIN_SALT_BUCKETS, get_task_count(spark) // 3)


def salt(identity: Column | str, num_salts: Column | int) -> Column:
    """Hash ``identity`` to a deterministic, evenly distributed salt in ``[0, num_salts)``."""
    return pmod(xxhash64(identity), lit(num_salts)).cast("int")


def explode_salts(num_salts: Column | int) -> Column:
    """Return a Spark generator that replicates a row for each possible :func:`salt` value."""
    return explode(sequence(lit(0), lit(num_salts - 1)))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_rows: int,
    condition: Column | None = None,
    how: str = "inner",
    is_hot_key: Column | None = None,
    identity: Column | str = "message_id",
) -> DataFrame:
    """Join a DataFrame to a lookup table with a few fixed-width columns.

    A small lookup is broadcast to avoid shuffling ``df``. A larger one is joined on a salted key,
    which spreads the rows of a hot key across many tasks.

    Args:
        keys: Equi-join keys present on both sides.
        lookup_rows: An upper bound on the lookup's row count, based on an actual count.
        condition: An additional join condition.
        how: ``inner`` or ``left``.
        is_hot_key: A predicate selecting the keys to salt; defaults to all keys. This avoids
            replicating an entire high-cardinality lookup for each salt.
        identity: A column that distinguishes rows with the same key, hashed to derive the salt.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if lookup_rows <= BROADCAST_ROWS:
        lookup = broadcast(lookup)
    else:
        max_salts = salt_count(df.sparkSession)
        num_salts = (
            max_salts
            if is_hot_key is None
            else when(is_hot_key, max_salts).otherwise(1)
        )
        df = df.withColumn("_salt", salt(identity, num_salts))
        lookup = lookup.withColumn("_salt", explode_salts(num_salts)).hint("merge")
        key_aliases["_salt"] = "_lookup_salt"
    lookup = lookup.withColumnsRenamed(key_aliases)
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup, join_conditions, how).drop("_salt", *key_aliases.values())


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], identity: Column | str
) -> DataFrame:
    """Join per-group aggregates back to their rows, salting skewed groups.

    A group larger than the average number of rows per task is salted in proportion to its size.
    Only the list of skewed groups is broadcast, and it has fewer rows than there are tasks.

    Args:
        agg_df: A materialized table with one row per key and the group's row count in ``size``.
            That column is dropped from the result.
        keys: Non-null join keys present on both sides.
        identity: A column that distinguishes rows within a group, hashed to derive the salt.
    """
    num_tasks = get_task_count(df.sparkSession)
    rows_per_task = max(1.0, (agg_df.agg(F.sum("size")).first()[0] or 0) / num_tasks)
    salts_per_group = ceil(col("size") / rows_per_task).cast("int").alias("_salts")
    skewed = broadcast(
        agg_df.filter(col("size") > rows_per_task).select(*keys, salts_per_group)
    )
    num_salts = coalesce("_salts", lit(1))
    df = df.join(skewed, list(keys), "left").withColumn(
        "_salt", salt(identity, num_salts)
    )
    agg_df = agg_df.join(skewed, list(keys), "left").withColumn(
        "_salt", explode_salts(num_salts)
    )
    return df.join(agg_df.drop("size", "_salts"), [*keys, "_salt"]).drop(
        "_salt", "_salts"
    )
