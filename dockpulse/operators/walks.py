"""Multi-source shortest paths over a graph that connects nearby points.

The search expands backwards from the targets, tracks the best known path for each point, and uses
the points whose path improved as the next frontier. Outside dense cells the edges are materialized,
and each iteration traverses multiple hops. In and around dense cells there are too many edges to
enumerate, so each iteration advances one hop by nearest-neighbour search. Dense regions that no
path reaches add no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from dockpulse.operators.proximity import nearest, find_pairs_within, with_density_flags
from dockpulse.operators.rows import union_by_name
from dockpulse.sources.scratch import materialize, materialize_with_metric

# The number of hops over the materialized edges doubles with each iteration, up to this limit.
HOPS_PER_PASS = 12

# Cost per hop. It exceeds any walking distance, so hop count takes priority.
_HOP_METRES = 2**36


def find_shortest_paths(
    sources: DataFrame, targets: DataFrame, max_edge_m: int
) -> DataFrame:
    """Find each source's best path to a target, ranked by hops, then distance, then target id.

    Args:
        sources: A unique ``station_id`` and a ``point``. Paths may pass through other sources.
        targets: The same columns as ``sources``.
        max_edge_m: Maximum distance in metres between two connected points.

    Returns:
        ``station_id``, plus ``hops``, ``walk_m`` and ``target_id``, which are null if no path exists.
    """
    sources = sources.select("station_id", "point")
    frontier = targets.select(
        "station_id", "point", _path_struct(lit(0), lit(0), col("station_id"))
    )
    has_path = col("path").isNotNull()
    # The first hop often resolves all sources, and the targets' edges are never needed after it.
    points, needs_relaxation = materialize_with_metric(
        sources.join(
            _expand_one_hop(frontier, sources, max_edge_m), "station_id", "left"
        ),
        "walks",
        bool_or(has_path) & bool_or(~has_path),
    )
    if needs_relaxation:
        points = _relax_until_converged(
            with_density_flags(points, max_edge_m).withColumn("fresh", has_path),
            max_edge_m,
        )
    return points.select("station_id", "path.*")


def _relax_until_converged(points: DataFrame, max_edge_m: int) -> DataFrame:
    """Relax paths until none is ``fresh``, meaning not yet propagated to its neighbours."""
    dense_frontier_metric = bool_or(when(col("fresh"), col("near_crowd")))
    points, has_dense_frontier = materialize_with_metric(
        points, "walks", dense_frontier_metric
    )
    edges = materialize(
        _build_edges(points.filter(~col("crowded")), max_edge_m), "links"
    )
    hops = HOPS_PER_PASS // 4
    while has_dense_frontier is not None:
        frontier = points.filter("fresh")
        candidates = [_expand_hops(frontier, edges, hops)]
        if has_dense_frontier:
            dense_paths = _expand_one_hop(
                frontier.filter("near_crowd"), points.filter("near_crowd"), max_edge_m
            )
            candidates.append(dense_paths.withColumn("steps", lit(hops)))
        best_candidates = (
            union_by_name(candidates).groupBy("station_id").agg(_best_candidate_path())
        )
        is_improved = coalesce(col("offer.path") < col("path"), isnotnull("offer"))
        updates = {
            "path": least("path", "offer.path"),
            "fresh": is_improved & (col("near_crowd") | (col("offer.steps") == hops)),
        }
        relaxed = (
            points.join(best_candidates, "station_id", "left")
            .withColumns(updates)
            .drop("offer")
        )
        points, has_dense_frontier = materialize_with_metric(
            relaxed, "walks", dense_frontier_metric
        )
        hops = min(2 * hops, HOPS_PER_PASS)
    return points


def _expand_one_hop(
    frontier: DataFrame, points: DataFrame, max_edge_m: int
) -> DataFrame:
    targets = frontier.select(
        col("station_id").alias("target_id"),
        "point",
        "path.hops",
        (col("path.hops") * _HOP_METRES + col("path.walk_m")).alias("head_start"),
        col("path.target_id").alias("tie"),
    )
    query_points = points.select(col("station_id").alias("seeker_id"), "point")
    path = _path_struct(col("hops") + 1, col("cost") % _HOP_METRES, col("tie"))
    matches = nearest(query_points, targets, max_edge_m, count=1)
    return matches.select(col("seeker_id").alias("station_id"), path)


def _expand_hops(frontier: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Return each point's best ``path`` within ``hops`` of the frontier and the ``steps`` taken."""
    hop_increment = (col("station_id") != col("neighbour")).cast("int")
    walk_m = col("path.walk_m") + col("distance_m")
    paths = frontier.select("station_id", "path", lit(0).alias("steps"))
    for _ in range(hops):
        extended = paths.join(edges, "station_id").select(
            col("neighbour").alias("station_id"),
            _path_struct(
                col("path.hops") + hop_increment, walk_m, col("path.target_id")
            ),
            (col("steps") + hop_increment).alias("steps"),
        )
        paths = (
            extended.groupBy("station_id")
            .agg(_best_candidate_path())
            .select("station_id", "offer.*")
        )
    return paths


def _best_candidate_path() -> Column:
    return F.min(struct("path", "steps")).alias("offer")


def _build_edges(points: DataFrame, max_edge_m: int) -> DataFrame:
    """Build bidirectional edges, plus a self-loop per point to preserve its current path."""

    def build_edge(source: str, destination: str) -> Column:
        return struct(
            f"{source}.station_id", col(destination)["station_id"].alias("neighbour")
        )

    bidirectional_edges = inline(array(build_edge("a", "b"), build_edge("b", "a")))
    self_loops = points.selectExpr(
        "station_id", "station_id AS neighbour", "0 AS distance_m"
    )
    pairs = find_pairs_within(points.select("station_id", "point"), max_edge_m)
    return pairs.select(bidirectional_edges, "distance_m").unionByName(self_loops)


def _path_struct(hops: Column, walk_m: Column, target_id: Column) -> Column:
    """Build the ``path`` struct, with fields ordered so that better paths sort first."""
    fields = (
        hops.alias("hops"),
        walk_m.cast("long").alias("walk_m"),
        target_id.alias("target_id"),
    )
    return struct(*fields).alias("path")
