"""Deduplicate passages across documents using Rabin-Karp rolling hashes.

Each fixed-length window of words gets two independent 64-bit rolling hashes. One selects the
partition and only the other is shuffled. Two different windows collide only if both the partition
and the shuffled hash match, so the collision rate depends on the windows per partition rather than
the corpus size: about one in four trillion per window, at four million windows per partition.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, collect_set, inline

from dockpulse.llm import corpus
from dockpulse.llm.batches import apply_text_udf, pack_by_group
from dockpulse.llm.words import RAW_WORD_PATTERN
from dockpulse.session import overridden, get_task_count
from dockpulse.sources.scratch import materialize

# Number of windows per chunk for map-side deduplication before the shuffle.
SLAB_WINDOWS = 500_000

# Delete the window shuffle files from executor disks after counting, before the texts are shuffled.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The rolling hash base is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_WORD_PATTERN = re.compile(RAW_WORD_PATTERN.encode())
_PACKED_WINDOWS_SCHEMA = (
    "bucket int, settled boolean, hash array<long>, doc_id array<long>"
)
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, rest binary"


def remove_repeats(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a lower id.

    Words are delimited by ASCII whitespace. Duplicates are detected on the original input, so the
    first document containing a passage keeps it, including any repeats within that document.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Texts are never truncated, extra columns are ignored, and empty input gives empty output.

    Args:
        docs: Rows with an integer ``doc_id`` and ``text``.

    Returns:
        ``key``, ``doc_id``, ``n_words``, ``n_removed``, the merged intervals ``removed`` (zero-based
        word positions, end exclusive) and the remaining ``text`` with its whitespace preserved.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicates = materialize(
            _find_repeated_windows(docs, window_words), "repeated-windows"
        )
    dedup_result = apply_text_udf(
        partial(_remove_repeated_windows, window_words),
        _REMOVAL_SCHEMA,
        col("text"),
        col("repeated"),
    )
    remaining_text = coalesce(col("cut.rest").cast("string"), "text").alias("text")
    deduped_docs = (
        corpus.select_with_key(docs)
        .join(duplicates, "doc_id", "left")
        .withColumn("cut", dedup_result)
    )
    return deduped_docs.select(
        "key", "doc_id", "cut.n_words", "cut.n_removed", "cut.removed", remaining_text
    )


def rolling_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Compute two polynomial hashes modulo 2**64 per window, using differences of prefix sums."""
    n_windows = len(words) - length + 1
    if n_windows < 1:
        return np.empty((0, 2), np.int64)
    word_hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words)), "<u8"
    ).reshape(-1, 2)
    prefix_sums = np.zeros((len(words) + 1, 2), np.uint64)
    np.cumsum(
        word_hashes * _powers(_HASH_BASE, len(words)), axis=0, out=prefix_sums[1:]
    )
    window_sums = prefix_sums[length:] - prefix_sums[:n_windows]
    return (window_sums * _powers(_INVERSE_HASH_BASE, n_windows)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()[:, np.newaxis]


def _find_repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Collect each document's window hashes that also occur under a lower ``doc_id``."""
    buckets = get_task_count(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).dropna()
    # A window's bucket depends on its chunk, so sort to keep chunks deterministic on task retries.
    windows = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_partition_windows, length, buckets, SLAB_WINDOWS),
            _PACKED_WINDOWS_SCHEMA,
        )
        .repartitionById(buckets, "bucket")
        .select("bucket", "settled", inline(arrays_zip("hash", "doc_id")))
    )
    by_hash = Window.partitionBy("hash", "bucket")
    window_stats = windows.withColumns(
        {
            "holders": F.count("*").over(by_hash),
            "first_holder": F.min("doc_id").over(by_hash),
        }
    )
    in_earlier_doc = (col("holders") > 1) & (col("doc_id") > col("first_holder"))
    duplicates = window_stats.filter(col("settled") | in_earlier_doc)
    return duplicates.groupBy("doc_id").agg(collect_set("hash").alias("repeated"))


def _partition_windows(
    length: int, buckets: int, slab_windows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket each chunk's distinct windows by hash, each paired with its lowest document id.

    Occurrences in the chunk's later documents are flagged ``settled``: they are duplicates
    regardless of other chunks. They are bucketed by document id to avoid skew, so a very common
    passage reaches its hash partition once per chunk instead of once per document.
    """
    for hashes, doc_ids in _iter_window_chunks(length, slab_windows, batches):
        order = np.lexsort((doc_ids, hashes[:, 0]))
        is_new_window = np.append(True, np.diff(hashes[order], axis=0).any(axis=1))
        is_new_doc = np.append(True, np.diff(doc_ids[order]) != 0)
        first_rows = np.sort(order[is_new_window])
        duplicate_rows = np.sort(order[is_new_doc & ~is_new_window])
        routes = (
            (False, first_rows, hashes[first_rows, 1].view(np.uint64)),
            (
                True,
                duplicate_rows,
                doc_ids[duplicate_rows].view(np.uint64) * np.uint64(_HASH_BASE),
            ),
        )
        for is_duplicate, rows, partition_keys in routes:
            bucket_ids, list_arrays = pack_by_group(
                (partition_keys >> 32) % buckets, hashes[rows, 0], doc_ids[rows]
            )
            columns = [
                bucket_ids.astype(np.int32),
                np.full(len(bucket_ids), is_duplicate),
                *list_arrays,
            ]
            yield pa.record_batch(columns, ["bucket", "settled", "hash", "doc_id"])


def _iter_window_chunks(
    length: int, slab_windows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window hashes and document ids in chunks that end on document boundaries."""
    hashes, doc_ids, chunk_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            hashes.append(rolling_hashes(text.as_py().split(), length))
            doc_ids.append(np.full(len(hashes[-1]), doc_id, np.int64))
            chunk_size += len(doc_ids[-1])
            if chunk_size >= slab_windows:
                yield np.concatenate(hashes), np.concatenate(doc_ids)
                hashes, doc_ids, chunk_size = [], [], 0
    if chunk_size:
        yield np.concatenate(hashes), np.concatenate(doc_ids)


def _remove_repeated_windows(
    length: int, text: bytes, repeated: list[int] | None
) -> dict:
    """Merge duplicate windows into intervals and remove them; ``rest`` is null if there are none."""
    words = text.split()
    starts = []
    if repeated:
        starts = np.flatnonzero(np.isin(rolling_hashes(words, length)[:, 0], repeated))
    if not len(starts):
        return {"n_words": len(words), "n_removed": 0, "removed": []}
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
    intervals = [(int(run[0]), int(run[-1]) + length) for run in runs]
    offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    bounds = [
        0,
        *(offsets[position] for interval in intervals for position in interval),
        len(text),
    ]
    return {
        "n_words": len(words),
        "n_removed": sum(end - start for start, end in intervals),
        "removed": intervals,
        "rest": b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ),
    }
