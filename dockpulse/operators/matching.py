"""Greedy matching of receivers with donors, closest pairs first, without a global sort.

A pair is in the greedy matching once it is the best remaining pair for both its stations, which
can be decided locally. Stations with the same role and position form a site with a queue of ids.
Each site lists its nearest candidate sites, and each task processes a block of neighbouring sites,
accepting only the pairs those lists can confirm. The remaining stations go into another pass with
recomputed candidates, so the size limits on lists, queues and blocks never affect the result.
"""

import heapq
import math
from collections import deque
from collections.abc import Container, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type

from dockpulse.functions import sphere
from dockpulse.operators.proximity import is_sparse, nearest
from dockpulse.operators.rows import top_n_per_key, union_by_name
from dockpulse.schemas import BOOLEAN, INT, LONG, make_struct
from dockpulse.sources.scratch import materialize, materialize_with_metric

LISTED_PARTNERS = 48
QUEUED_STATIONS = 1_000
SITES_PER_BLOCK = 5_000

_BLOCK_ORDER_EDGES_M = (65_536, 4_096, 256, 16)
_PAIRS_SCHEMA = make_struct(
    distance_m=INT, receiver_id=LONG, donor_id=LONG, settled=BOOLEAN
)
_UNBOUNDED_CUTOFF = [math.inf, 0]

# (distance, receiver id, donor id). Sorting these tuples gives the greedy order.
_Pair = tuple[int, int, int]


def match_closest_first(stations: DataFrame, radius_m: int) -> DataFrame:
    """Match stations one-to-one by ascending distance, then receiver id, then donor id.

    Args:
        stations: Rows with a unique ``station_id``, a ``point`` and ``gives`` (true for donors).

    Returns:
        The ``receiver_id``, ``donor_id`` and ``distance_m`` of each matched pair.
    """
    unmatched = stations.select("station_id", "point", "gives")
    sparse = is_sparse(unmatched, radius_m)
    matches = []
    while True:
        sites = _find_sites_with_candidates(unmatched, radius_m, sparse)
        sites, site_count = materialize_with_metric(sites, "sites", count("*"))
        pairs = _partition_into_blocks(sites, site_count).mapInArrow(
            _match_block, _PAIRS_SCHEMA
        )
        pairs, num_pending = materialize_with_metric(
            pairs, "pairs", count_if(~col("settled"))
        )
        matches.append(pairs.where("settled").drop("settled"))
        if not num_pending:
            return union_by_name(matches)
        pair_ids = explode(array("receiver_id", "donor_id"))
        matched_ids = matches[-1].select(pair_ids.alias("station_id"))
        matchable = unmatched.join(sites, ["point", "gives"], "semi")
        unmatched = materialize(
            matchable.join(matched_ids, "station_id", "anti"), "unmatched"
        )


def _find_sites_with_candidates(
    stations: DataFrame, radius_m: int, sparse: bool
) -> DataFrame:
    """Return the queue, candidates and completeness flags of sites with a candidate in range."""
    sites = materialize(
        top_n_per_key(
            stations, ["point", "gives"], ["station_id"], QUEUED_STATIONS, "_n"
        )
        .groupBy("point", "gives")
        .agg(
            F.min("station_id").alias("site"),
            sort_array(collect_list("station_id")).alias("queue"),
        ),
        "queues",
    )

    def find_candidates(is_donor: bool) -> DataFrame:
        query_points = sites.where(col("gives") == is_donor).select("site", "point")
        targets = sites.where(col("gives") != is_donor).select("site", "point")
        query_points = query_points.toDF("seeker_id", "point")
        targets = targets.toDF("target_id", "point")
        return nearest(query_points, targets, radius_m, LISTED_PARTNERS, sparse=sparse)

    candidate_lists = (
        union_by_name([find_candidates(False), find_candidates(True)])
        .groupBy(col("seeker_id").alias("site"))
        .agg(sort_array(collect_list(array("cost", "target_id"))).alias("partners"))
    )
    site_points = sites.select(
        col("site").alias("choice"), col("point").alias("choice_at")
    )
    return (
        sites.join(candidate_lists, "site")
        .withColumn("choice", col("partners")[0][1])
        .join(site_points, "choice")
        .withColumns(
            {
                "whole_queue": size("queue") < QUEUED_STATIONS,
                "whole_list": size("partners") < LISTED_PARTNERS,
            }
        )
    )


def _partition_into_blocks(sites: DataFrame, site_count: int) -> DataFrame:
    """Range-partition sites spatially, co-locating mutual nearest neighbours to ensure progress."""
    midpoint = sphere.midpoint(col("point"), col("choice_at"))
    sort_keys = [sphere.cell(midpoint, cell_size) for cell_size in _BLOCK_ORDER_EDGES_M]
    sort_keys += [least("site", "choice"), greatest("site", "choice")]
    num_blocks = max(1, math.ceil(site_count / SITES_PER_BLOCK))
    return sites.repartitionByRange(num_blocks, *sort_keys).drop(
        "point", "choice", "choice_at"
    )


@dataclass
class _Site:
    """The matching state of a site within its block.

    Attributes:
        queue: Sorted ids of its unmatched stations; complete if ``whole_queue`` is true.
        horizon: The ``[distance, candidate id]`` cutoff up to which the task has every candidate.
        in_doubt: Whether its next match depends on data that the task does not have.
    """

    queue: deque[int]
    whole_queue: bool
    horizon: list[float]
    in_doubt: bool = False

    @classmethod
    def from_row(cls, row: dict, block_sites: Container[int]) -> "_Site":
        external = [
            candidate
            for candidate in row["partners"]
            if candidate[1] not in block_sites
        ]
        list_cutoff = _UNBOUNDED_CUTOFF if row["whole_list"] else row["partners"][-1]
        return cls(
            deque(row["queue"]), row["whole_queue"], min([*external, list_cutoff])
        )

    def is_spent(self) -> bool:
        return self.whole_queue and not self.queue

    def is_sure_of(self, distance: int, candidate_id: int) -> bool:
        return (
            bool(self.queue)
            and not self.in_doubt
            and [distance, candidate_id] <= self.horizon
        )

    def may_still_match(self) -> bool:
        return not self.is_spent() and (
            self.in_doubt or self.horizon != _UNBOUNDED_CUTOFF
        )


def _match_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a block's confirmed pairs, plus a sentinel row if it needs another pass."""
    rows = {row["site"]: row for batch in batches for row in batch.to_pylist()}
    sites = {site_id: _Site.from_row(row, rows) for site_id, row in rows.items()}
    edges = {
        (
            (distance, candidate_id, site_id)
            if row["gives"]
            else (distance, site_id, candidate_id)
        )
        for site_id, row in rows.items()
        for distance, candidate_id in row["partners"]
        if candidate_id in rows
    }
    pairs = [(*pair, True) for pair in _iter_confirmed_pairs(edges, sites)]
    if any(site.may_still_match() for site in sites.values()):
        pairs.append((None, None, None, False))
    yield pa.RecordBatch.from_struct_array(
        pa.array(pairs, to_arrow_type(_PAIRS_SCHEMA))
    )


def _iter_confirmed_pairs(
    edges: Iterable[_Pair], sites: Mapping[int, _Site]
) -> Iterator[_Pair]:
    """Process edges between sites in greedy order, yielding pairs that can be confirmed locally.

    An edge's priority uses the station ids at the heads of its two queues. A site is marked
    ``in_doubt`` when a candidate beyond its cutoff might rank first, or when its truncated queue
    is exhausted. The flag propagates along edges.
    """
    heap = sorted((edge, edge) for edge in edges)
    while heap:
        priority, edge = heapq.heappop(heap)
        distance, receiver, donor = priority
        receiver_site, donor_site = sites[edge[1]], sites[edge[2]]
        if receiver_site.is_spent() or donor_site.is_spent():
            continue
        heads = [site.queue[0] for site in (receiver_site, donor_site) if site.queue]
        if len(heads) == 2 and heads != [receiver, donor]:
            heapq.heappush(heap, ((distance, *heads), edge))
        elif receiver_site.is_sure_of(distance, donor) and donor_site.is_sure_of(
            distance, receiver
        ):
            yield distance, receiver_site.queue.popleft(), donor_site.queue.popleft()
            heapq.heappush(heap, (priority, edge))
        else:
            receiver_site.in_doubt = donor_site.in_doubt = True
