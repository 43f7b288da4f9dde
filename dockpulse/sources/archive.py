"""Archive tables for station history and alerts."""

import datetime
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    assert_true,
    col,
    concat,
    current_timestamp,
    lit,
    split,
)
from pyspark.sql.types import StructType

from dockpulse import schemas
from dockpulse.functions.clock import utc_date
from dockpulse.sources import files, parquet
from dockpulse.sources.sequence import IdSequence

IMPORT_LOAD_NAME = "import"


class Folder(NamedTuple):
    """A partition folder holding one load's rows for one event date."""

    day: datetime.date
    load: str

    @classmethod
    def at(cls, path: str) -> "Folder":
        """Parse the partition values from the path of a folder or of a file inside it."""
        day, load = re.findall(r"event_date=([\d-]+)/load=([^/]+)", path)[-1]
        return cls(datetime.date.fromisoformat(day), load)

    def __str__(self) -> str:
        return f"event_date={self.day}/load={self.load}"


@dataclass(frozen=True)
class ArchiveTable:
    """A plain Parquet table partitioned as ``event_date=<UTC date>/load=<name>``.

    Partitioning by date lets each day be read or replaced independently. The load identifies the
    write that produced the rows, so retrying an interrupted write adds only the missing
    partitions. Only one job may write to a table at a time.

    Attributes:
        stamp: Name of the ingestion timestamp column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    stamp: str

    @classmethod
    def history(cls, spark: SparkSession, archive_dir: str) -> "ArchiveTable":
        """Return the history table in an archive directory."""
        return cls(
            spark,
            f"{archive_dir}/station_status",
            schemas.HISTORY_SCHEMA,
            "processed_at",
        )

    @classmethod
    def alerts(cls, spark: SparkSession, archive_dir: str) -> "ArchiveTable":
        """Return the alert table in an archive directory."""
        return cls(
            spark, f"{archive_dir}/alert_log", schemas.ALERT_LOG_SCHEMA, "sent_at"
        )

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.path.rpartition("/")[2]

    def create(self) -> "ArchiveTable":
        """Create the table if it does not exist; raise if it exists with a different schema."""
        stored_schema = files.read_json_file(self.spark, self._note("schema"))
        if stored_schema is None:
            files.write_note(self.spark, self._note("schema"), self.schema.jsonValue())
        else:
            schemas.require_schema(
                StructType.fromJson(stored_schema), self.schema, self.path
            )
        return self

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self._note("schema"))

    def read(self) -> DataFrame:
        """Read all active partitions, including the ``event_date`` and ``load`` columns."""
        df = self.spark.read.schema(self._layout).parquet(self.path)
        state = self._replacements()
        if state["pending"]:
            df = df.filter(col("load") != state["pending"]["load"])
        if state["retired"]:
            folder = concat(lit("event_date="), "event_date", lit("/load="), "load")
            retired = split(lit(" ".join(state["retired"])), " ")
            df = df.filter(~array_contains(retired, folder))
        return df

    def read_folders(self, folders: Sequence[Folder | str]) -> DataFrame:
        """Read the given partitions, even if retired, with the same columns as :meth:`read`."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        return parquet.read_subfolders(self.spark, self.path, self._layout, paths)

    def read_load(self, load: str) -> DataFrame:
        """Read one completed load without listing the other loads."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/event_date=*/load={load}"
        )

    def append(self, df: DataFrame, load: str) -> int:
        """Append rows with new IDs and an ingestion timestamp; return the row count.

        The write is idempotent per ``load`` name.
        """
        cols = [name for name in self.schema.names if name not in ("id", self.stamp)]
        timestamped_df = df.select(
            lit(None).alias("id"),
            *cols,
            current_timestamp().alias(self.stamp),
            _event_date(),
        )
        return parquet.append_once(
            timestamped_df, self.path, load, "event_date", self._ids()
        )

    def import_rows(self, df: DataFrame, load: Column | str = IMPORT_LOAD_NAME) -> None:
        """Import rows with existing IDs, overwriting any earlier import of the same dates.

        There is no shuffle: each task writes one file per partition it has rows for. An import that
        has been compacted or summarized cannot be overwritten, so rows for its date fail the write.
        """
        observation = Observation()
        import_df = df.select(
            *self.schema.names, _event_date(), lit(load).alias("load")
        )
        retired = map(Folder.at, self._replacements()["retired"])
        if closed_dates := [
            folder.day for folder in retired if folder.load == IMPORT_LOAD_NAME
        ]:
            is_open = ~col("event_date").isin(closed_dates)
            import_df = import_df.filter(
                assert_true(is_open, "a date was merged or has expired").isNull()
            )
        observed_df = import_df.observe(observation, F.max("id").alias("greatest_id"))
        with parquet.use_small_splits(df.sparkSession):
            parquet.write_partitions(observed_df, self.path, "event_date", "load")
        self._ids().skip_past(observation.get["greatest_id"])

    def first_day(self) -> datetime.date | None:
        """Return the retention cutoff, if any. Earlier rows have been replaced by summaries."""
        day = files.read_json_file(self.spark, self._note("first_day"))
        return day and datetime.date.fromisoformat(day)

    def close_days_before(self, day: datetime.date) -> None:
        """Set the retention cutoff returned by :meth:`first_day`."""
        files.write_note(self.spark, self._note("first_day"), day.isoformat())

    def replace_folders(
        self,
        operation: str,
        select_fn: Callable[[list[Folder]], list[Folder]],
        write_fn: Callable[[DataFrame, str], None],
    ) -> None:
        """Replace selected partitions with a new load in this table or another one.

        The plan is persisted first, and an interrupted plan is completed before a new one starts.
        Readers see the old partitions until an atomic metadata update retires them and publishes
        the new load.

        Args:
            select_fn: Selects which active partitions to replace. Not called if there are none.
            write_fn: Receives the selected rows and the new load name. Must be idempotent.
        """
        state = self._replacements()
        if state["pending"] and not state["pending"]["load"].startswith(operation):
            raise RuntimeError(
                f"the interrupted {state['pending']['load']} must be finished first"
            )
        if state["pending"]:
            state = self._carry_out(state, write_fn)
        retired = set(state["retired"])
        active = [folder for folder in self._folders() if str(folder) not in retired]
        if selected := active and select_fn(active):
            load = f"{operation}-{uuid.uuid4().hex[:12]}"
            state["pending"] = {"load": load, "folders": list(map(str, selected))}
            files.write_note(self.spark, self._note("replacements"), state)
            self._carry_out(state, write_fn)

    def retired_paths(self) -> list[str]:
        """List retired partitions, which :meth:`read` skips and the storage owner can delete."""
        retired = set(self._replacements()["retired"])
        return [
            f"{self.path}/{folder}"
            for folder in self._folders()
            if str(folder) in retired
        ]

    def _carry_out(
        self, state: dict, write_fn: Callable[[DataFrame, str], None]
    ) -> dict:
        plan = state["pending"]
        write_fn(self.read_folders(plan["folders"]), plan["load"])
        existing = set(self._folders())
        retired = map(Folder.at, state["retired"])
        tombstones = [
            str(f) for f in retired if f in existing or f.load == IMPORT_LOAD_NAME
        ]
        state = {"pending": None, "retired": tombstones + plan["folders"]}
        files.write_note(self.spark, self._note("replacements"), state)
        return state

    def _replacements(self) -> dict:
        initial_state = {"pending": None, "retired": []}
        return files.read_json_file(
            self.spark, self._note("replacements"), default=initial_state
        )

    def _folders(self) -> list[Folder]:
        return [
            Folder.at(f"{date_dir}/{load_dir}")
            for date_dir in files.list_subfolders(self.spark, self.path)
            if date_dir.startswith("event_date=")
            for load_dir in files.list_subfolders(self.spark, f"{self.path}/{date_dir}")
        ]

    @property
    def _layout(self) -> StructType:
        partition_schema = schemas.make_struct(
            event_date=schemas.DATE, load=schemas.STRING
        )
        return StructType([*self.schema, *partition_schema])

    def _ids(self) -> IdSequence:
        return IdSequence(self.spark, self._note("next_id"), "id")

    def _note(self, name: str) -> str:
        return f"{self.path}/_table/{name}"


def _event_date() -> Column:
    return utc_date("event_time").alias("event_date")
