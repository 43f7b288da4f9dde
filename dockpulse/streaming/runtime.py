"""Shared runtime for streaming jobs: checkpoints, triggers, state store settings and shutdown."""

import logging
import signal
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockpulse.schemas import LONG, make_struct
from dockpulse.session import overridden, get_task_count
from dockpulse.sources import files, parquet
from dockpulse.sources.scratch import cached, new_scratch_path
from dockpulse.sources.topics import Topic

log = logging.getLogger(__name__)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Keep state on executor disks instead of the heap, checkpoint only each batch's changes,
# and use one state store per task for joins instead of four.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Start of the year 9000, in epoch seconds. Used to advance the watermark when draining a job.
FAR_FUTURE_EPOCH_SECONDS = 221_845_392_000

# Allowed arrival-time skew between a topic's partitions or files during rate-limited reads.
ARRIVAL_SKEW_SECONDS = 60

REFUSALS_TABLE = "batch_refusals"
REFUSALS_SCHEMA = make_struct(
    batch_number=LONG, message_count=LONG, refused_count=LONG, dropped_count=LONG
)

Step = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class StreamJob:
    """Storage and settings for a streaming job. Restarting with the same folder resumes the job.

    Attributes:
        folder: Root directory for the job's checkpoint and tables.
        interval: Trigger interval; ``None`` processes all available data and then stops.
        idle_batches: Whether to run a no-data micro-batch when the watermark advances. Otherwise
            the next batch with input emits finalized rows and evicts expired state.
    """

    spark: SparkSession
    folder: str
    interval: str | None = "10 seconds"
    idle_batches: bool = True

    @classmethod
    def one_off(cls, spark: SparkSession, label: str) -> "StreamJob":
        """Create a job in scratch space that processes all available data and then stops."""
        return cls(spark, new_scratch_path(spark, label), interval=None)

    def path(self, table: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table}"

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        return parquet.read_folder(self.spark, self.path(table), schema)

    def follow(self, topic: Topic, any_order: bool = False) -> DataFrame:
        """Read a topic as a stream. A job with a trigger interval catches up in bounded batches.

        An ``availableNow`` job may receive files out of order, so it reads them in a single batch
        unless ``any_order`` indicates that message order does not matter.
        """
        return topic.stream(
            self.spark, in_portions=any_order or self.interval is not None
        )

    def append_to(
        self, df: DataFrame, table: str, schema: StructType
    ) -> StreamingQuery:
        """Start appending a stream to a Parquet table with exactly-once semantics."""
        writer = df.select(*schema.names).writeStream.format("parquet")
        return self._start(writer.option("path", self.path(table)))

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start calling ``process_batch`` with each batch and its ID; failed batches are rerun."""
        return self._start(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def append_with_carry_over(
        self, df: DataFrame, table: str, step: Step
    ) -> StreamingQuery:
        """Start appending the output of ``step``, carrying rows over from one batch to the next.

        ``step`` receives the new and carried-over rows, distinguished by a ``carried`` flag, and
        returns the rows to append and the rows to carry over. The latter are stored by batch ID, so
        a retried batch can still read the previous batch's state. Each run deletes only the state
        it wrote itself, once no batch can need it again.
        """
        owned_batch_ids = set()

        def get_state_path(batch_id: int) -> str:
            return self.path(f"carried/load={batch_id}")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not files.exists(self.spark, get_state_path(batch_id)):
                owned_batch_ids.add(batch_id)
            previous_state = parquet.read_folder(
                self.spark, get_state_path(batch_id - 1), batch_df.schema
            )
            with cached(batch_df):
                new_df = batch_df.withColumn("carried", lit(False))
                output_df, next_state = step(
                    new_df.unionByName(previous_state.withColumn("carried", lit(True)))
                )
                parquet.append_once(
                    next_state.select(*batch_df.columns),
                    self.path("carried"),
                    str(batch_id),
                )
                parquet.append_once(
                    output_df, self.path(table), self.load_name(batch_id)
                )
            if batch_id - 2 in owned_batch_ids:
                owned_batch_ids.remove(batch_id - 2)
                files.remove_owned_folder(self.spark, get_state_path(batch_id - 2))

        return self.for_each_batch(df, process_batch)

    def load_name(self, batch_id: int) -> str:
        """Return a batch's idempotency key, stable across retries and unique across jobs."""
        return f"{self.fixed('name', uuid.uuid4().hex[:12])}-{batch_id:09d}"

    def fixed(self, name: str, initial_value: Any) -> Any:
        """Return a value the job's state depends on, persisted on first use for all restarts."""
        path = self.path(f"checkpoint/fixed/{name}")
        if not files.exists(self.spark, path):
            files.write_note(self.spark, path, initial_value)
        return files.read_json_file(self.spark, path)

    def with_watermark(
        self,
        df: DataFrame,
        time_col: str,
        lateness_seconds: int,
        keep: Column | None = None,
    ) -> DataFrame:
        """Add a watermark that :meth:`drain` can advance to the far future.

        All rows advance the watermark, but only those that satisfy ``keep`` are returned.
        """
        files.make_folder(self.spark, self._drain_folder)
        far_future = timestamp_seconds(lit(FAR_FUTURE_EPOCH_SECONDS))
        drain_markers = self.spark.readStream.text(
            self._drain_folder, pathGlobFilter="order"
        )
        combined_df = df.unionByName(
            drain_markers.select(far_future.alias(time_col)), allowMissingColumns=True
        )
        # A predicate that references the event-time column is never pushed below the watermark.
        predicate = col(time_col) < (
            far_future if keep is None else when(keep, far_future)
        )
        return combined_df.withWatermark(
            time_col, watermark_delay(lateness_seconds)
        ).filter(predicate)

    def drain(self) -> None:
        """Signal the end of input so that the job flushes all buffered rows.

        This is irreversible: any subsequent message is treated as late.
        """
        files.write_note(self.spark, f"{self._drain_folder}/order", "drain")

    def catch_up(self, query: StreamingQuery, drain: bool) -> None:
        """Process all available data, optionally drain the job, and stop the query."""
        try:
            query.processAllAvailable()
            if drain:
                self.drain()
                query.processAllAvailable()
        finally:
            query.stop()

    @property
    def _drain_folder(self) -> str:
        return self.path("checkpoint/drain")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.path("checkpoint")).trigger(
            **trigger
        )
        # A query copies its settings from the session when it starts.
        with overridden(self.spark, self._preferences() | self._requirements()):
            return writer.start()

    def _requirements(self) -> dict[str, str]:
        """Return the settings required for correct results, which override the session's."""
        return {
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.idle_batches
            ).lower(),
        }

    def _preferences(self) -> dict[str, str]:
        """Return performance defaults for settings that the session leaves unset."""

        def is_unset(key: str) -> bool:
            return self.spark.conf.get(key, None) is None

        settings = {
            "spark.sql.shuffle.partitions": str(get_task_count(self.spark)),
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        if is_unset(_STATE_STORE_SETTING):
            settings |= _ROCKSDB_SETTINGS
        if files.is_mounted(self.spark, self.folder):
            settings |= _MOUNTED_DISK_SETTINGS
        return {key: value for key, value in settings.items() if is_unset(key)}


def watermark_delay(lateness_seconds: int) -> str:
    """Return a delay that accepts rows exactly this late; Spark drops rows at the watermark."""
    return f"{lateness_seconds + ARRIVAL_SKEW_SECONDS + 1} seconds"


def run_until_stopped(job: StreamJob, query: StreamingQuery) -> None:
    """Wait for a query to terminate, stopping it on SIGINT or SIGTERM. Query failures propagate.

    The state size is logged for each batch: if one of two input topics goes idle, the watermark
    stalls and the state keeps growing.

    Batches that rejected untimely messages or dropped out-of-order rows are recorded in the job's
    :data:`REFUSALS_TABLE`, which shows when a backfill is needed. Spark reports these counts only
    after a batch is committed, so the last ones may be missing if the process is killed.
    """
    stop_requested = threading.Event()
    last_batch_id = -1
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in stop_signals
    }
    try:
        while not query.awaitTermination(1) and not stop_requested.is_set():
            last_batch_id = _report_progress(job, query, last_batch_id)
        _report_progress(job, query, last_batch_id)
    finally:
        query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def alongside(query: StreamingQuery) -> Iterator[None]:
    """Run the block concurrently with a query, then await the query. Stop it if the block fails."""
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


def _report_progress(job: StreamJob, query: StreamingQuery, last_batch_id: int) -> int:
    """Report non-empty batches after ``last_batch_id`` and return the last reported batch ID."""
    if not query.lastProgress or query.lastProgress.batchId <= last_batch_id:
        return last_batch_id
    for progress in query.recentProgress:
        if progress.batchId <= last_batch_id or not progress.numInputRows:
            continue
        last_batch_id = progress.batchId
        refused_count = sum(
            metrics["refused"] for metrics in progress.observedMetrics.values()
        )
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        log.info(
            "batch %d: %d rows read in %.1f s, %d rows of state, %d refused as untimely",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration / 1_000,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            refused_count,
        )
        if dropped_count:
            log.warning(
                "%d rows were read out of arrival order and dropped", dropped_count
            )
        if refused_count or dropped_count:
            counts = dict(
                zip(
                    REFUSALS_SCHEMA.names,
                    (
                        last_batch_id,
                        progress.numInputRows,
                        refused_count,
                        dropped_count,
                    ),
                )
            )
            counts_df = parquet.create_single_row_df(job.spark, REFUSALS_SCHEMA, counts)
            parquet.append_once(counts_df, job.path(REFUSALS_TABLE), str(last_batch_id))
    return last_batch_id
