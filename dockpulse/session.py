"""Spark session creation, configuration and concurrency helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs build and run the same plans every few seconds. These settings avoid capturing
    # a stack trace for each expression and let all micro-batches share one codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "dockpulse",
    local_cores: int | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session.

    The library works in any session, regardless of time zone. Without ``local_cores``, the master
    and all resource sizing are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", str(local_cores))
            .config("spark.sql.files.openCostInBytes", "256k")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.config(map=settings or {}).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that Spark cannot resize.

    Uses the session's shuffle partition count if explicitly set, otherwise one task per core.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to keep all cores busy; return their results.

    The first failure is raised after all actions finish. Cancelling the caller's jobs also
    cancels these actions.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a per-session lock until they are restored."""
    with vars(spark).setdefault("_settings_lock", threading.RLock()):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
