"""A Parquet table maintained by incremental merges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from dockpulse.sources import files, parquet


@dataclass(frozen=True)
class MergedTable:
    """A plain partitioned Parquet table where each load rewrites only the affected partitions.

    The new partition contents are staged, committed to a progress file, and only then copied into
    the table. A failure before the commit leaves the previous state intact. After the commit,
    :meth:`read` returns the new state and the next load completes any interrupted copy.

    Attributes:
        partition: A low-cardinality partition column, such as a date, that never changes for a key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def position(self) -> int | None:
        """Return the position of the last merged load."""
        return self._progress()["position"]

    def read(self) -> DataFrame:
        """Read the table as of the last merged load."""
        progress = self._progress()
        if progress["position"] is None:
            return parquet.create_empty_df(self.spark, self.schema)
        existing_df = parquet.read_folder(self.spark, self.path, self.schema)
        if progress["copied"]:
            return existing_df
        pending_df = self._pending()
        replaced = [
            value for (value,) in pending_df.select(self.partition).distinct().collect()
        ]
        return existing_df.filter(~col(self.partition).isin(replaced)).unionByName(
            pending_df
        )

    def merge(
        self,
        changes_df: DataFrame,
        position: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Args:
            changes_df: Rows as they would be stored if this were the table's only load.
            position: Increasing load sequence number. A load at or before the committed position
                is skipped.
        """
        self._complete_copy()
        last_position = self.position()
        if last_position is None:
            parquet.write_partitions(
                self._arranged(changes_df), self.path, self.partition
            )
            self._record(position, copied=True)
            return
        self._apply(changes_df, merge_fn, position, skip=position <= last_position)

    def mend(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge changes without advancing the position, so ``merge_fn`` must be idempotent."""
        self._complete_copy()
        self._apply(changes_df, merge_fn, self.position(), skip=False)

    def upsert(self, changes_df: DataFrame, position: int, keys: list[str]) -> None:
        """Merge a load, replacing existing rows that have the same keys."""
        self.merge(
            changes_df,
            position,
            lambda old, new: old.join(new, keys, "anti").unionByName(new),
        )

    @property
    def _side(self) -> str:
        return f"{self.path}/_merge"

    def _apply(
        self, changes_df: DataFrame, merge_fn: Callable, position: int, skip: bool
    ) -> None:
        with files.draft_folder(self.spark, self.path) as staging_dir:
            # Evaluate skipped loads too, or a stateful stream would not commit its state.
            staged_df, affected_partitions = self._stage(changes_df, staging_dir)
            if skip or not affected_partitions:
                return
            existing_df = parquet.read_partitions(
                self.spark, self.path, self.schema, self.partition, affected_partitions
            )
            parquet.write_table(
                self._arranged(merge_fn(existing_df, staged_df)), self._side, "pending"
            )
        self._record(position, copied=False)
        self._complete_copy()

    def _arranged(self, df: DataFrame) -> DataFrame:
        return parquet.cluster_by_partition(
            df.select(*self.schema.names), self.partition
        )

    def _stage(self, df: DataFrame, path: str) -> tuple[DataFrame, list]:
        """Materialize a load once and return its rows and the affected partition values."""
        observation = Observation()
        df.observe(
            observation, collect_set(self.partition).alias("touched")
        ).write.parquet(path)
        return (
            parquet.read_folder(self.spark, path, self.schema),
            observation.get["touched"],
        )

    def _pending(self) -> DataFrame:
        return parquet.read_folder(self.spark, f"{self._side}/pending", self.schema)

    def _complete_copy(self) -> None:
        progress = self._progress()
        if not progress["copied"]:
            parquet.write_partitions(self._pending(), self.path, self.partition)
            self._record(progress["position"], copied=True)

    def _progress(self) -> dict:
        initial_progress = {"position": None, "copied": True}
        return files.read_json_file(
            self.spark, f"{self._side}/progress", default=initial_progress
        )

    def _record(self, position: int, copied: bool) -> None:
        progress = {"position": position, "copied": copied}
        files.write_note(self.spark, f"{self._side}/progress", progress)
