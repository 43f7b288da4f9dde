"""Parquet readers and idempotent writers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from dockpulse.session import overridden
from dockpulse.sources import files
from dockpulse.sources.sequence import IdSequence

BATCH_BYTES_PER_CORE = 32 * 1024 * 1024

_MIN_REPARTITION_BYTES = 64 * 1024
_MAX_REPARTITION_BYTES_PER_CORE = 2 * 1024 * 1024
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 256 * 1024,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def create_single_row_df(
    spark: SparkSession, schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame, with nulls for columns missing from ``values``."""
    literals = [lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    return spark.range(1, numPartitions=1).select(*literals)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output with the given schema; return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partition: str, values: Iterable
) -> DataFrame:
    """Read the given partitions, if they exist, without listing files in other partitions."""
    folders = [f"{path}/{partition}={value}" for value in values]
    return read_subfolders(
        spark, path, schema, [f for f in folders if files.exists(spark, f)]
    )


def read_subfolders(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given subfolders of the table at ``path``."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*folders).select(*schema.names)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input bytes per micro-batch for a streaming job that is processing a backlog."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def repartition_if_small(rows: DataFrame, path: str, unique_column: str) -> DataFrame:
    """Repartition an input across all cores if it has too few file splits.

    JSON compresses so well that a few megabytes take one core seconds to parse. Inputs that are
    already large enough to use all cores are never shuffled.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        < files.size_in_bytes(spark, path)
        < cores * _MAX_REPARTITION_BYTES_PER_CORE
    ):
        return rows.repartition(cores, unique_column)
    return rows


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the split size so larger inputs create more tasks rather than larger ones.

    A history row is about 30 times larger in memory than in Parquet, so a default-sized split
    spills to disk. With the cap, each task reads about a million such rows, whether from one large
    file or many small ones. Session settings that are already below the cap are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: str(min(parse_bytes(spark.conf.get(key)), max_bytes))
        for key, max_bytes in _SMALL_SPLIT_SETTINGS.items()
    }
    return overridden(spark, settings)


@contextmanager
def small_shuffles(*inputs: DataFrame) -> Iterator[None]:
    """Apply :func:`use_small_splits` with at least one shuffle partition per input partition."""
    spark = inputs[0].sparkSession
    key = "spark.sql.shuffle.partitions"
    with use_small_splits(spark):
        num_splits = sum(df.rdd.getNumPartitions() for df in inputs)
        with overridden(
            spark,
            {key: str(num_splits)} if num_splits > int(spark.conf.get(key)) else {},
        ):
            yield


def write_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in a job's output folder with ``rows`` and read it back."""
    path = f"{output}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return read_folder(rows.sparkSession, path, rows.schema)


def cluster_by_partition(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance rows into a few evenly sized files per partition, splitting large partitions."""
    return rows.hint("rebalance", partition)


def write_partitions(rows: DataFrame, path: str, *partition: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition).parquet(path)


def append_once(
    rows: DataFrame,
    path: str,
    load: str,
    partition: str | None = None,
    ids: IdSequence | None = None,
) -> int:
    """Idempotently append rows in ``load=<name>`` folders, skipping folders that already exist.

    Files are staged first and each folder is published with an atomic rename, so even a streaming
    reader never sees a partial folder or a duplicate load. An empty load publishes nothing.

    Args:
        partition: Partition column. Each of its values gets its own load folder.
        ids: Sequence that assigns row IDs. It is advanced before any row becomes visible.

    Returns:
        The number of rows in the load.
    """
    spark = rows.sparkSession
    observation = Observation()
    with files.draft_folder(spark, path) as staging_dir:
        with ids.numbering(rows) if ids else nullcontext(rows) as output_df:
            observed_df = output_df.observe(observation, count("*").alias("rows"))
            observed_df.write.parquet(staging_dir, partitionBy=partition)
        row_count = observation.get["rows"]
        subdirs = (
            [f"/{name}" for name in files.list_subfolders(spark, staging_dir)]
            if partition
            else [""]
        )
        for subdir in subdirs:
            target_dir = f"{path}{subdir}/load={load}"
            if row_count and not files.exists(spark, target_dir):
                files.move(spark, staging_dir + subdir, target_dir)
    return row_count
