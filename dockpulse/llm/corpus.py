"""Corpus table readers and helpers for joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from dockpulse.operators import joins
from dockpulse.schemas import LONG, make_struct
from dockpulse.sources import tables
from dockpulse.sources.parquet import repartition_if_small
from dockpulse.sources.scratch import materialize_with_metric


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_and_repartition(spark, tables.path(data_dir, "documents"), "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return _read_and_repartition(spark, tables.path(data_dir, "pages"), "page_id")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(tables.path(data_dir, "labels"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(tables.path(data_dir, "benchmark"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(tables.path(data_dir, "conversations"))


def string_or_empty(value: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(
        (col(value) if isinstance(value, str) else value).cast("string"), lit("")
    )


def row_key() -> Column:
    """Return a document's composite key: its ``doc_id`` and a hash of its text.

    The key is never null, so rows with a null ID and different texts with the same ID get their
    own results, while duplicate rows share one.
    """
    return struct("doc_id", xxhash64(string_or_empty("text")).alias("text_hash"))


def select_with_key(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``key``, ``doc_id``, ``text`` (empty if null) and the given extra columns."""
    aliased_cols = [value.alias(name) for name, value in extra_cols.items()]
    return docs.select(
        row_key().alias("key"),
        "doc_id",
        string_or_empty("text").alias("text"),
        *aliased_cols
    )


def drop_rejected(
    docs: DataFrame, rejected_df: DataFrame, keep_repeats: bool = True
) -> DataFrame:
    """Drop rows whose key appears in ``rejected_df``."""
    return unnest_rows(
        join_results(
            nest_rows(docs, keep_repeats), rejected_df.select("key"), "left_anti"
        )
    )


def join_results(df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join ``df`` on ``key`` to ``results_df``, which should have only a few narrow columns.

    The results are materialized and counted. If small, they are broadcast to avoid shuffling text.
    """
    materialized_df, count = materialize_with_metric(
        results_df, "verdicts", F.count("*")
    )
    return df.join(
        (
            broadcast(materialized_df)
            if count <= joins.BROADCAST_ROWS
            else materialized_df
        ),
        "key",
        how,
    )


def nest_rows(docs: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``key`` to avoid column name collisions.

    If ``keep_repeats`` is false, deduplicate by key, keeping the first row when ordered by the
    non-text columns.
    """
    # Match the nullable fields of materialized keys; a cast in the join would add a shuffle.
    key = row_key().cast(
        make_struct(doc_id=docs.schema["doc_id"].dataType, text_hash=LONG)
    )
    nested_df = docs.select(key.alias("key"), struct("*").alias("row"))
    if keep_repeats:
        return nested_df
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    ranked_df = nested_df.withColumn("repeat", row_number().over(dedup_window))
    return ranked_df.filter(col("repeat") == 1).drop("repeat")


def unnest_rows(nested_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the columns given in ``updates``."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return nested_df.select(row.alias("row")).select("row.*")


def _read_and_repartition(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(path), path, id_column)
