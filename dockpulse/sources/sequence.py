"""Unique row ID generation without a shuffle or a counting pass."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from dockpulse.sources import files

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1


@dataclass(frozen=True)
class IdSequence:
    """A file-backed ID sequence. IDs increase across writes but are not consecutive.

    Attributes:
        column: Name of the generated ID column.
    """

    spark: SparkSession
    path: str
    column: str

    def skip_past(self, max_used_id: int | None) -> None:
        """Advance the sequence so that all future IDs are greater than ``max_used_id``."""
        if max_used_id is not None and max_used_id >= self._next():
            files.write_note(self.spark, self.path, max_used_id + 1)

    @contextmanager
    def numbering(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the DataFrame with new unique IDs. The block must write it exactly once.

        IDs are interleaved across partitions, so no task needs the row counts of the others. The
        first 8 partitions share every second ID, the first 64 share every second remaining ID, and
        so on, which keeps the gaps small for small writes.
        """
        partition_id = spark_partition_id()
        tier = coalesce(
            *[when(partition_id < 8 ** (tier + 1), tier) for tier in range(10)]
        )
        stride = F.pow(8, tier + 1).cast("long")
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        offset = ((row_index * stride + partition_id) * 2 + 1) * F.pow(2, tier).cast(
            "long"
        ) - 1
        with_ids_df = df.withColumn(self.column, offset + self._next())
        observation = Observation()
        yield with_ids_df.observe(observation, F.max(self.column).alias("greatest"))
        self.skip_past(observation.get["greatest"])

    def _next(self) -> int:
        return files.read_json_file(self.spark, self.path, default=1)
