"""Replay retained topics through a streaming job, from the earliest message to the latest."""

import dataclasses
import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, unix_micros
from pyspark.sql.streaming import StreamingQuery

from dockpulse.sources import files, parquet
from dockpulse.sources.topics import FolderTopic
from dockpulse.streaming.runtime import StreamJob

StartJob = Callable[..., StreamingQuery]


def replay(
    start_job: StartJob,
    job: StreamJob,
    *topics: FolderTopic,
    drain: bool = True,
    stops: Sequence[int] = (),
) -> None:
    """Run ``start_job(job, *topics)`` over all retained messages. Pass the largest topic first.

    A retained topic's files may not be in arrival order, so reading them incrementally could drop
    rows behind the watermark. The topics are therefore range-partitioned once by arrival time, and
    a single query reads the result with one file per core in each micro-batch.

    Args:
        drain: Flush rows that are still waiting for the watermark. Jobs that emit every row
            immediately can skip the extra batches.
        stops: Arrival times, in epoch microseconds, just before which the job stops and restarts.
    """
    job = dataclasses.replace(job, interval="0 seconds", idle_batches=drain)
    num_cores = job.spark.sparkContext.defaultParallelism
    ordered_topics = [
        FolderTopic(
            job.path(f"ordered/topic-{index}"),
            files_per_batch=1 if index else num_cores,
        )
        for index in range(len(topics))
    ]
    for segment, (start, end) in enumerate(
        pairwise([-(2**63), *sorted(stops), 2**63 - 1])
    ):
        _copy_in_arrival_order(
            job.spark,
            topics,
            ordered_topics,
            segment,
            _arrival_micros().between(start, end - 1),
        )
        job.catch_up(
            start_job(job, *ordered_topics), drain=drain and segment == len(stops)
        )


def _copy_in_arrival_order(
    spark: SparkSession,
    topics: Sequence[FolderTopic],
    ordered_topics: Sequence[FolderTopic],
    segment: int,
    predicate: Column,
) -> None:
    """Copy messages in arrival order, aligning batches so smaller topics never lag the largest."""
    files_per_batch = ordered_topics[0].files_per_batch
    size_bytes = files.size_in_bytes(spark, topics[0].path)
    num_batches = max(1, math.ceil(size_bytes / parquet.get_batch_bytes(spark)))
    largest_df = topics[0].scan(spark).filter(predicate)
    partitioned_df = largest_df.repartitionByRange(
        num_batches * files_per_batch, _arrival_micros()
    )
    paths = _write_ordered_files(partitioned_df, f"{ordered_topics[0].path}/{segment}")
    for topic, target in zip(topics[1:], ordered_topics[1:]):
        batch_ends = _get_max_arrival_per_file(
            spark, paths[files_per_batch - 1 : -1 : files_per_batch]
        )
        batch_index = size(
            F.filter(
                lit(batch_ends).cast("array<long>"), lambda end: end < _arrival_micros()
            )
        )
        aligned_df = (
            topic.scan(spark)
            .filter(predicate)
            .repartitionByRange(len(batch_ends) + 1, batch_index)
        )
        _write_ordered_files(aligned_df, f"{target.path}/{segment}")


def _write_ordered_files(messages: DataFrame, output_dir: str) -> list[str]:
    """Write one file per partition, set mtimes so they stream in order, and return the paths."""
    messages.write.parquet(output_dir)
    paths = files.list_data_files(messages.sparkSession, output_dir)
    files.set_increasing_mtimes(messages.sparkSession, paths)
    return paths


def _get_max_arrival_per_file(spark: SparkSession, paths: list[str]) -> list[int]:
    """Return the latest arrival time in each file, in epoch microseconds."""
    if not paths:
        return []
    by_file = spark.read.parquet(*paths).groupBy("_metadata.file_path")
    return [
        max_arrival
        for _, max_arrival in by_file.agg(F.max(_arrival_micros())).collect()
    ]


def _arrival_micros() -> Column:
    return unix_micros("received_at")
