"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dockpulse.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used, inside the shared folder that ``spark.checkpoint.dir`` names."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/dockpulse/{label}-{uuid.uuid4().hex}"
    )


class Workspace:
    """A new scratch folder owned by the current run, which can safely delete its contents."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_scratch_path(spark, label)

    def remove(self, folders: Iterable[str]) -> None:
        """Delete folders inside the workspace; raise ``ValueError`` for any other path."""
        for folder in folders:
            if not folder.startswith(f"{self.path}/") or ".." in folder.removeprefix(
                self.path
            ):
                raise ValueError(f"{folder} is not part of this run's workspace")
            files.remove_owned_folder(self.spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates its lineage, lets multiple consumers share one computation, and gives the
    optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and also return an aggregate metric, without an extra Spark job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("figure")), label),
        observation.get["figure"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="dockpulse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()
