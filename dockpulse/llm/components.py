"""Connected components for arbitrarily large graphs with numeric node IDs."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from dockpulse.operators.joins import join_group_aggregates
from dockpulse.sources.scratch import materialize, materialize_with_metric


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to ``root``, the smallest node in its component.

    Each iteration sets a node's parent to the minimum of itself and its neighbours. The edge to its
    parent is then redirected to its grandparent, and each edge between nodes with different parents
    is replaced by an edge between those parents. This halves path lengths and converges when
    adjacent nodes share a parent. Each iteration is materialized, so losing an executor only
    requires recomputing part of one iteration.
    """
    edges = materialize(
        pairs_df.select(_canonical_edge("a", "b").alias("edge")).select("edge.*"),
        "edges",
    )
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"), count("*").alias("size")
            ),
            "parents",
        )
        for join_key, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.withColumnsRenamed(
                {"node": join_key, "root": f"{join_key}_parent"}
            )
            edges = join_group_aggregates(edges, parents, [join_key], other_endpoint)
        parents_differ = col("high_parent") != col("low_parent")
        new_edges = array(
            when(
                col("low") == col("high_parent"), _canonical_edge("high", "low_parent")
            ),
            when(parents_differ, _canonical_edge("high_parent", "low_parent")),
        )
        edges, unconverged_count = materialize_with_metric(
            edges.select(
                inline(array_compact(new_edges)), parents_differ.alias("unsettled")
            )
            .groupBy("high", "low")
            .agg(F.max("unsettled").alias("unsettled")),
            "edges",
            count_if("unsettled"),
        )
        if not unconverged_count:
            return nodes.drop("size")


def local_connected_components(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's component, using union-find within a task."""
    parents = np.arange(num_nodes)
    for a, b in edges:
        while len(a):
            a = _find_roots(parents, a)
            b = _find_roots(parents, b)
            roots_differ = a != b
            a, b = np.minimum(a, b)[roots_differ], np.maximum(a, b)[roots_differ]
            np.minimum.at(parents, b, a)
    return _find_roots(parents, np.arange(num_nodes))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(grandparents := parents[roots], roots):
        parents[roots] = parents[grandparents]
        parents[nodes] = roots = parents[roots]
    return roots


def _canonical_edge(src: str, dst: str) -> Column:
    return struct(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
