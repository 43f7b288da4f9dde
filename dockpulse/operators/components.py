"""Connected components of points, where points within a distance threshold are linked.

Points are first grouped into cubes small enough that all points in a cube are linked. Linked cubes
are then merged within progressively larger tiles, up to one covering the whole Earth. This takes
at most four passes, and the links per tile are bounded by geometry rather than by point count.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, floor, shiftleft, when

from dockpulse.functions.sphere import AXES, EARTH_RADIUS_M
from dockpulse.operators.proximity import nearest
from dockpulse.schemas import LONG, make_struct
from dockpulse.sources.scratch import materialize, materialize_with_metric

# A cube id packs three coordinates. A tile id is a cube id with the low bits of each masked out.
_AXIS_BITS = 21
_TILE_BITS = (7, 10, 13, _AXIS_BITS)
_TARGETS_PER_CUBE = 16
_NODE_ROOT_SCHEMA = make_struct(node=LONG, root=LONG)


def with_component(points: DataFrame, radius_m: int) -> DataFrame:
    """Add a connected ``component`` id to rows with a ``station_id`` and a ``point``."""
    points = points.withColumn(
        "component", _cube_id(col("point"), radius_m / math.sqrt(3))
    )
    query_points = points.select(
        col("station_id").alias("seeker_id"), "point", "component"
    )
    targets = query_points.toDF("target_id", "point", "group")
    same_tile = [
        when(_tile_id("a", bits) == _tile_id("b", bits), bits) for bits in _TILE_BITS
    ]
    links = (
        nearest(query_points, targets, radius_m, count=1, per_cell=_TARGETS_PER_CUBE)
        .join(query_points, "seeker_id")
        .select(col("component").alias("a"), col("group").alias("b"))
        .filter(col("a") < col("b"))
        .distinct()
        .withColumn("bits", coalesce(*same_tile))
    )
    links, tile_sizes = materialize_with_metric(
        links, "cube-links", collect_set("bits")
    )

    mappings: list[DataFrame] = []
    for bits in sorted(tile_sizes):
        level_links = _relabel(
            _relabel(links.filter(col("bits") == bits), "a", mappings), "b", mappings
        )
        tiles = (
            level_links.select("a", "b", _tile_id("a", bits).alias("tile"))
            .distinct()
            .groupBy("tile")
        )
        mappings.append(
            materialize(
                tiles.applyInArrow(_find_tile_components, _NODE_ROOT_SCHEMA), "merges"
            )
        )
    return _relabel(points, "component", mappings)


def _cube_id(point: Column, cube_size_m: float) -> Column:
    x, y, z = (floor((point[axis] + EARTH_RADIUS_M) / cube_size_m) for axis in AXES)
    return shiftleft(x, 2 * _AXIS_BITS) + shiftleft(y, _AXIS_BITS) + z


def _tile_id(cube_col: str, bits: int) -> Column:
    axis_mask = 2**_AXIS_BITS - 2**bits
    return col(cube_col).bitwiseAND(
        sum(axis_mask << (n * _AXIS_BITS) for n in range(len(AXES)))
    )


def _relabel(df: DataFrame, column: str, mappings: list[DataFrame]) -> DataFrame:
    for mapping in mappings:
        df = df.join(mapping.toDF(column, "root"), column, "left")
        df = df.withColumn(column, coalesce("root", column)).drop("root")
    return df


def _find_tile_components(links: pa.Table) -> pa.Table:
    """Map each linked node in a tile to the smallest node in its component using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return pa.table(
        {"node": list(parent), "root": [find_root(node) for node in parent]}
    )
