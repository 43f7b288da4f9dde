"""Near-duplicate document clustering using SimHash fingerprints and vantage-point trees.

The top levels of a single tree partition the distinct fingerprints into shards. Each fingerprint is
indexed in one shard and routed as a query to every shard that its search radius overlaps. Each task
builds the remaining levels over its indexed fingerprints and runs an exact search for the queries.
It emits only a spanning forest of the matching pairs, never the full set of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from dockpulse.llm import corpus
from dockpulse.llm.batches import apply_text_udf, pack_by_group
from dockpulse.llm.components import connected_components, local_connected_components
from dockpulse.llm.vantage_tree import VantageTree, bands, find_close_pairs
from dockpulse.operators.joins import explode_salts, join_group_aggregates
from dockpulse.sources.scratch import materialize, materialize_with_metric

SHINGLE_SEED = 42
# Target sample size per shard for building the top of the tree, capped at twice this value.
# Sampling only affects load balancing; every fingerprint is still indexed and queried.
SAMPLES_PER_SHARD = 32
MAX_SHARD_LEVELS = 16

_LEAF_SIZE = 8
_QUERIES_PER_INDEXED_POINT = 4
_ROUTING_BATCH_SIZE = 2048
_SALT_BITS = 32
_ROUTED_SCHEMA = (
    "shard long, piece long, copies long, fingerprints array<long>, slack array<byte>"
)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, shard_size: int = 32_768
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_bits``.

    Null texts and texts without words get fingerprint zero and are clustered like any other. Every
    input row is returned, including rows with a null id; a component with only null ids has a null
    ``component_id``. Texts are never truncated, extra columns are ignored, and empty input produces
    empty output.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        shard_size: Target number of fingerprints indexed per task. Larger shards mean fewer
            cross-shard queries; use about a million for billions of documents.

    Returns:
        ``key``, ``doc_id``, ``fingerprint`` (a signed integer), ``component_id`` (the smallest
        ``doc_id`` in the component), ``component_size``, and ``representative``, which flags the
        single key with the smallest id in each component.
    """
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", col("text")
    )
    fingerprints_df = materialize(
        corpus.select_with_key(docs).select(
            "key", "doc_id", fingerprint_col.alias("fingerprint")
        ),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "key")
    distinct_df, num_fingerprints = materialize_with_metric(
        fingerprints_df.groupBy("fingerprint").agg(
            count("*").alias("size"), F.min(sort_key).alias("first")
        ),
        "distinct-fingerprints",
        count("*"),
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), num_fingerprints, max_bits, shard_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    membership_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        ),
        "rooted-fingerprints",
    )
    totals_df = membership_df.groupBy("root").agg(
        F.sum("size").alias("size"), F.min("first").alias("first")
    )
    components_df = materialize(
        totals_df.withColumn("component_size", col("size")), "components"
    )
    assigned_df = join_group_aggregates(
        fingerprints_df, membership_df.drop("first"), ["fingerprint"], "key"
    )
    return join_group_aggregates(assigned_df, components_df, ["root"], "key").select(
        "key",
        "doc_id",
        "fingerprint",
        col("first.key.doc_id").alias("component_id"),
        "component_size",
        (col("key") == col("first.key")).alias("representative"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash, the bitwise majority of its shingle hashes, as a signed integer.

    ASCII letters are lowercased, repeated shingles count each time, and ties give a zero bit. A
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = [
        xxhash.xxh64_digest(b" ".join(shingle), SHINGLE_SEED) for shingle in shingles
    ]
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_spanning_edges(
    distinct_df: DataFrame, num_fingerprints: int, max_bits: int, shard_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    Large clusters of near-duplicates can skew a shard beyond what one task can handle, so indexed
    fingerprints are salted by ``part`` and queries by ``lane``. Each side is replicated across the
    other side's salts, so no pair is missed.
    """
    shard_levels = min(_levels(num_fingerprints / shard_size), MAX_SHARD_LEVELS)
    masks = bands(max(shard_levels, _levels(num_fingerprints / _LEAF_SIZE)))
    salt_hash = shiftrightunsigned(xxhash64("fingerprint"), 64 - _SALT_BITS)
    hashed_df = distinct_df.withColumn("lot", salt_hash)
    target_samples = SAMPLES_PER_SHARD << shard_levels
    sample_df = hashed_df.filter(
        col("lot") < (target_samples << _SALT_BITS) // max(num_fingerprints, 1)
    )
    sample = (
        sample_df.limit(2 * target_samples)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    routing_tree = VantageTree(sample, masks[:shard_levels])

    def estimate_salt_counts(slack: int, capacity: int) -> np.ndarray:
        shard_counts = np.bincount(
            _find_candidate_shards(routing_tree, sample, slack)[1],
            minlength=routing_tree.leaves,
        )
        return 1 + (
            shard_counts * (num_fingerprints / max(len(sample), 1) / capacity)
        ).astype(np.int64)

    def route_and_group(
        router: _ShardRouter, salt_col: str, replica_col: str
    ) -> GroupedData:
        routed_df = hashed_df.sortWithinPartitions("lot").mapInArrow(
            router.send, _ROUTED_SCHEMA
        )
        replicated_df = routed_df.withColumnRenamed("piece", salt_col).withColumn(
            replica_col, explode_salts(routed_df.copies)
        )
        return replicated_df.groupBy("shard", "part", "lane")

    index_salt_counts = estimate_salt_counts(0, 2 * shard_size)
    query_salt_counts = estimate_salt_counts(
        max_bits, _QUERIES_PER_INDEXED_POINT * shard_size
    )
    index_groups = route_and_group(
        _ShardRouter(routing_tree, 0, index_salt_counts, query_salt_counts),
        "part",
        "lane",
    )
    query_groups = route_and_group(
        _ShardRouter(routing_tree, max_bits, query_salt_counts, index_salt_counts),
        "lane",
        "part",
    )

    def find_group_edges(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _link_near_duplicates(
            index_table, query_table, masks[shard_levels:], max_bits
        )

    return index_groups.cogroup(query_groups).applyInArrow(
        find_group_edges, "a long, b long"
    )


@dataclass(frozen=True)
class _ShardRouter:
    """Routes each fingerprint to one salt bucket in every candidate shard within ``slack``.

    ``pieces`` holds the number of buckets per shard. The hash in the ``lot`` column selects the
    bucket, so input sorted by ``lot`` is packed into fewer, larger arrays for the shuffle.
    """

    top: VantageTree
    slack: int
    pieces: np.ndarray
    copies: np.ndarray

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROUTING_BATCH_SIZE):
                yield self._packed(batch.slice(offset, _ROUTING_BATCH_SIZE))

    def _packed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        points = batch["fingerprint"].to_numpy()
        row_indices, shards, slack = _find_candidate_shards(
            self.top, points.view(np.uint64), self.slack
        )
        salts = batch["lot"].to_numpy()[row_indices] * self.pieces[shards] >> _SALT_BITS
        group_keys, list_columns = pack_by_group(
            salts * self.top.leaves + shards, points[row_indices], slack
        )
        group_salts, group_shards = np.divmod(group_keys, self.top.leaves)
        columns = [group_shards, group_salts, self.copies[group_shards], *list_columns]
        return pa.record_batch(
            columns, ["shard", "piece", "copies", "fingerprints", "slack"]
        )


def _find_candidate_shards(
    routing_tree: VantageTree, points: np.ndarray, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the point index, shard and remaining slack for each candidate shard.

    A pair that spans two shards is searched for only in the higher-numbered one.
    """
    row_indices, shards, remaining_slack = routing_tree.reach(
        points, np.full(len(points), slack, np.int8)
    )
    is_same_or_higher = shards >= routing_tree.homes(points)[row_indices]
    return (
        row_indices[is_same_or_higher],
        shards[is_same_or_higher],
        remaining_slack[is_same_or_higher],
    )


def _link_near_duplicates(
    index_table: pa.Table, query_table: pa.Table, masks: list[int], max_bits: int
) -> pa.Table:
    points, queries = (
        _flatten_column(table, "fingerprints").view(np.uint64)
        for table in (index_table, query_table)
    )
    nodes, node_ids = np.unique(
        np.append(points, queries).view(np.int64), return_inverse=True
    )
    pairs = find_close_pairs(
        points, queries, _flatten_column(query_table, "slack"), masks, max_bits
    )
    edges = (
        (node_ids[len(points) + query_indices], node_ids[point_indices])
        for query_indices, point_indices in pairs
    )
    roots = nodes[local_connected_components(len(nodes), edges)]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _levels(num_leaves: float) -> int:
    return math.ceil(math.log2(max(num_leaves, 1)))
