"""Distance joins over a 3D grid, with bounded work even in dense areas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dockpulse.functions import sphere
from dockpulse.operators.joins import join_lookup
from dockpulse.operators.rows import top_n_per_key
from dockpulse.session import get_task_count
from dockpulse.sources.scratch import materialize, materialize_with_metric

TARGETS_PER_CELL = 128
POINTS_PER_PARTITION = 256

# Subdivisions per axis for a dense cell; the Earth's surface intersects about 100 of the subcells.
_SPLIT_FACTOR = 8


def nearest(
    query_points: DataFrame,
    targets: DataFrame,
    radius_m: int,
    count: int,
    per_cell: int = TARGETS_PER_CELL,
    sparse: bool = False,
) -> DataFrame:
    """Return the exact ``count`` lowest-cost targets within the radius of each query point.

    Each query point is compared with at most ``per_cell`` targets per neighbouring cell. The
    remaining targets of a dense cell are split into subcells, which are searched only if their
    bounding box could improve the current results. Sparse data needs one join; dense data needs
    a few more, but avoids an all-pairs comparison.

    Args:
        query_points: Rows with a unique ``seeker_id`` and a ``point``.
        targets: Rows with a unique ``target_id``, a ``point`` and any pass-through columns. Three
            optional columns affect the search: ``head_start`` is added to the distance, ``tie``
            replaces ``target_id`` as the tiebreaker, and each ``group`` is searched separately.
        sparse: Skip the density check. The targets must come from points that passed
            :func:`is_sparse`.

    Returns:
        ``seeker_id``, all target columns except ``point``, ``cost`` (``head_start`` plus distance
        in metres) and a 1-based ``rank``.
    """
    defaults = {"head_start": lit(0), "tie": col("target_id"), "group": lit(0)}
    target_cols = [name for name in targets.columns if name != "point"]
    pending = targets.withColumns(
        {n: v for n, v in defaults.items() if n not in target_cols}
    )
    match_cols = [
        "seeker_id",
        *[name for name in pending.columns if name != "point"],
        "cost",
    ]
    per_cell = max(per_cell, count)

    cell_size = _cell_size_for_radius(radius_m)
    probes = query_points.select(
        "seeker_id",
        col("point").alias("origin"),
        explode(sphere.neighbour_cells(col("point"), cell_size)).alias("cell"),
    )
    join_keys, top_k = ["cell"], None
    while True:
        pending = pending.withColumn("cell", sphere.cell(col("point"), cell_size))
        has_dense_cells = not sparse and _any_group_exceeds(
            pending, ["cell", "group"], per_cell
        )
        candidates = pending
        if has_dense_cells:
            best = top_n_per_key(
                pending, ["cell", "group"], ["head_start", "tie"], per_cell, "_n"
            )
            candidates = materialize(best, "offered")

        distance = sphere.distance_m(col("origin"), col("point"))
        matches = (
            probes.join(candidates, join_keys)
            .filter(distance <= radius_m)
            .withColumn("cost", col("head_start") + distance)
            .select(*match_cols)
        )
        matches = (
            matches if top_k is None else matches.unionByName(top_k.select(*match_cols))
        )
        top_k = top_n_per_key(
            matches, ["seeker_id", "group"], ["cost", "tie"], count, "rank"
        )
        if not has_dense_cells:
            break

        cell_size /= _SPLIT_FACTOR
        top_k = materialize(top_k, "nearest")
        overflow = pending.join(candidates.select("target_id"), "target_id", "anti")
        pending = materialize(overflow, "rest")
        probes = _search_subcells(
            probes, pending, top_k, join_keys, cell_size, radius_m, count
        )
        probes, num_probes = materialize_with_metric(probes, "visits", F.count("*"))
        if not num_probes:
            break
        join_keys = ["cell", "group"]
    return top_k.select("seeker_id", *target_cols, "cost", "rank")


def is_sparse(points: DataFrame, radius_m: int) -> bool:
    """Return whether :func:`nearest` finds no dense cell for any subset of these points."""
    cell = sphere.cell(col("point"), _cell_size_for_radius(radius_m))
    return not _any_group_exceeds(points, [cell], TARGETS_PER_CELL)


def with_density_flags(points: DataFrame, radius_m: int) -> DataFrame:
    """Flag points in a dense cell (``crowded``) or possibly in range of one (``near_crowd``)."""
    cell_size = _cell_size_for_radius(radius_m)
    point_cell = sphere.cell(col("point"), cell_size)
    cell_counts = points.groupBy(point_cell.alias("cell")).count()
    dense_cells, num_dense_cells = materialize_with_metric(
        cell_counts.filter(col("count") > TARGETS_PER_CELL).select("cell"),
        "crowds",
        F.count("*"),
    )
    probes = points.withColumn(
        "cell", explode(sphere.neighbour_cells(col("point"), cell_size))
    )
    near_dense = (
        join_lookup(
            probes, dense_cells, ["cell"], num_dense_cells, identity="station_id"
        )
        .groupBy("station_id")
        .agg(bool_or(col("cell") == point_cell).alias("crowded"))
    )
    flags = {
        "near_crowd": isnotnull("crowded"),
        "crowded": col("crowded").eqNullSafe(True),
    }
    return points.join(near_dense, "station_id", "left").withColumns(flags)


def find_pairs_within(points: DataFrame, radius_m: int) -> DataFrame:
    """Return all pairs of rows within the radius. Rows need a ``station_id`` and a ``point``.

    The result has the rows as structs ``a`` and ``b``, smaller id first, and ``distance_m``.
    Dense cells are salted to spread their work across tasks.
    """
    cell_size = _cell_size_for_radius(radius_m)
    row = struct(*points.columns)
    indexed = points.select(
        row.alias("a"), sphere.cell(col("point"), cell_size).alias("cell")
    )
    cells = indexed.groupBy("cell").agg(
        ceil(F.count("*") / POINTS_PER_PARTITION).alias("parts")
    )
    salted_points = (
        indexed.join(cells, "cell")
        .select("a", "cell", pmod(xxhash64("a.station_id"), col("parts")).alias("part"))
        .repartition(get_task_count(points.sparkSession), "cell", "part")
    )
    neighbour_cells = explode(sphere.neighbour_cells(col("point"), cell_size))
    probes = (
        points.select(row.alias("b"), neighbour_cells.alias("cell"))
        .join(cells, "cell")
        .select("b", "cell", explode(sequence(lit(0), col("parts") - 1)).alias("part"))
    )
    distance = sphere.distance_m(col("a.point"), col("b.point"))
    return (
        salted_points.join(probes, ["cell", "part"])
        .filter((col("a.station_id") < col("b.station_id")) & (distance <= radius_m))
        .select("a", "b", distance.alias("distance_m"))
    )


def _cell_size_for_radius(radius_m: int) -> float:
    """Return a cell size such that eight cells cover the search radius, allowing for rounding."""
    return 2.0 * (radius_m + 1)


def _any_group_exceeds(df: DataFrame, keys: list[Column | str], max_rows: int) -> bool:
    return not df.groupBy(*keys).count().filter(col("count") > max_rows).isEmpty()


def _search_subcells(
    probes: DataFrame,
    pending: DataFrame,
    top_k: DataFrame,
    join_keys: list[str],
    cell_size: float,
    radius_m: int,
    count: int,
) -> DataFrame:
    """Return probes for the subcells that could still improve a query point's results."""

    def box_corner(agg_func: Callable[[Column], Column]) -> Column:
        return struct(
            *[agg_func(col("point")[axis]).alias(axis) for axis in sphere.AXES]
        )

    boxes = pending.groupBy(
        "cell", "group", sphere.cell(col("point"), cell_size).alias("child")
    ).agg(
        box_corner(F.min).alias("low"),
        box_corner(F.max).alias("high"),
        F.min(struct("head_start", "tie")).alias("best"),
    )
    thresholds = top_k.filter(col("rank") == count).select(
        "seeker_id", "group", struct("cost", "tie").alias("bar")
    )
    distance = sphere.distance_to_box_m(col("origin"), col("low"), col("high"))
    lower_bound = struct(
        (col("best.head_start") + distance).alias("cost"), col("best.tie")
    )
    return (
        probes.join(boxes, join_keys)
        .filter(distance <= radius_m)
        .withColumns({"cell": col("child"), "promise": lower_bound})
        .select("seeker_id", "origin", "group", "cell", "promise")
        .join(thresholds, ["seeker_id", "group"], "left")
        .filter(col("bar").isNull() | (col("promise") < col("bar")))
        .drop("promise", "bar")
    )
