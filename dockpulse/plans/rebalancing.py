"""Plan bike rebalancing from well-stocked stations to low-stock stations."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from dockpulse.catalog import query
from dockpulse.functions import sphere
from dockpulse.operators.joins import join_group_aggregates
from dockpulse.operators.matching import match_closest_first
from dockpulse.operators.rows import union_by_name
from dockpulse.plans.station_map import (
    NEIGHBOURHOOD_M,
    get_located_stations,
    station_map_layer,
)
from dockpulse.schemas import DOUBLE, INT, LONG, make_struct
from dockpulse.session import get_task_count
from dockpulse.sources.scratch import materialize

DONOR_PERCENT = 50
DONOR_MIN_BIKES = 5

OVERFULL_PERCENT = 70
REFILL_PERCENT = 30
VAN_CAPACITY = 20
MAX_TOUR_STOPS = 24
MAX_DISTRICT_STOPS = 500

# (cell size, offset) in metres of each 3D grid used to partition tour planning. The coarsest grid
# has four offsets, so any two stations within a quarter of the cell size share at least one cell.
_GRIDS = [(4_000, 0), (32_000, 2_000), *((256_000, 64_000 * step) for step in range(4))]

_STOP_SCHEMA = make_struct(
    route_id=LONG, stop_no=INT, change=INT, van_bikes=INT, leg_m=INT
)
_PLAN_SCHEMA = make_struct(
    station_id=LONG,
    point=make_struct(**dict.fromkeys(sphere.AXES, DOUBLE)),
    balance=LONG,
    stops=ArrayType(_STOP_SCHEMA),
)


def donors_for_low_stations(layer: DataFrame) -> DataFrame:
    """Match low-stock stations one-to-one with nearby donors; unmatched stations get nulls."""
    rate = col("occupancy_rate")
    bikes = col("bikes_available")
    is_donor = (rate > DONOR_PERCENT) & (bikes >= DONOR_MIN_BIKES)
    stations = (
        get_located_stations(layer)
        .withColumn("gives", is_donor)
        .where(col("low_stock") | col("gives"))
    )
    donor_stock = stations.where("gives").select("station_id", "bikes_available")
    pairs = match_closest_first(stations, NEIGHBOURHOOD_M).join(
        donor_stock.toDF("donor_id", "donor_bikes"), "donor_id"
    )
    return (
        stations.where("low_stock")
        .join(
            pairs.withColumnRenamed("receiver_id", "station_id"), "station_id", "left"
        )
        .select("station_id", "donor_id", "distance_m", "donor_bikes")
    )


def van_routes(layer: DataFrame) -> DataFrame:
    """Plan van tours that reduce overfull stations toward half capacity and refill low-stock ones.

    A van starts and ends empty and never exceeds its capacity. Demand is capped at one van load
    per station, while an overfull station may supply many tours. Each task plans one district: a
    grid cell, or a hash bucket of a dense cell's stations. Remaining supply and demand carry over
    to the next pass, which uses the finest grid with both in one cell. Demand therefore goes unmet
    only if no station within 64 km has a surplus.

    Returns:
        One row per stop: ``route_id``, ``stop_no``, ``station_id``, ``action`` (``pickup`` or
        ``dropoff``), ``bikes``, ``van_bikes`` after the stop and ``leg_m``, the straight-line
        distance from the previous stop. A station with unmet demand gets a row with no route, the
        action ``unserved`` and its remaining deficit in ``bikes``.
    """
    bikes = col("bikes_available")
    capacity = col("capacity")
    demand = least(ceil(capacity * REFILL_PERCENT / 100) - bikes, lit(VAN_CAPACITY))
    balance = when(col("low_stock"), -demand).when(
        col("occupancy_rate") > OVERFULL_PERCENT, bikes - ceil(capacity / 2)
    )
    empty_stops = array().cast(_PLAN_SCHEMA["stops"].dataType).alias("stops")
    stations = get_located_stations(layer).select(
        "station_id", "point", balance.alias("balance"), empty_stops
    )
    pass_results = [materialize(stations, "balances")]
    while True:
        unbalanced = pass_results[-1].where(col("balance") != 0)
        grid = _find_finest_matching_grid(unbalanced)
        if grid is None:
            break
        pass_results.append(
            materialize(_plan_pass(unbalanced, grid, len(pass_results)), "van-tours")
        )

    stops = union_by_name(pass_results).select("station_id", inline("stops"))
    action = when(col("change") > 0, "pickup").otherwise("dropoff")
    unserved_cols = {"action": lit("unserved"), "bikes": -col("balance").cast("int")}
    outputs = [
        stops.withColumns({"action": action, "bikes": F.abs("change")}),
        unbalanced.where(col("balance") < 0).withColumns(unserved_cols),
    ]
    return union_by_name(outputs).select(
        "route_id", "stop_no", "station_id", "action", "bikes", "van_bikes", "leg_m"
    )


def _grid_cell(grid: int) -> Column:
    cell_size, offset = _GRIDS[grid]
    shifted_point = struct(
        *[(col("point")[axis] + offset).alias(axis) for axis in sphere.AXES]
    )
    return sphere.cell(shifted_point, cell_size)


def _find_finest_matching_grid(stations: DataFrame) -> int | None:
    """Return the index of the finest grid with both supply and demand in one cell, or None."""
    cells = posexplode(array(*map(_grid_cell, range(len(_GRIDS))))).alias(
        "grid", "cube"
    )
    has_supply_and_demand = ((F.min("balance") < 0) & (F.max("balance") > 0)).alias(
        "has_both"
    )
    cell_flags = (
        stations.select("balance", cells)
        .groupBy("grid", "cube")
        .agg(has_supply_and_demand)
    )
    return cell_flags.where("has_both").agg(F.min("grid")).first()[0]


def _plan_pass(stations: DataFrame, grid: int, pass_no: int) -> DataFrame:
    """Run one planning pass and return each station's ``stops`` and remaining ``balance``."""
    station_cells = stations.select(
        "station_id", "point", "balance", _grid_cell(grid).alias("cube")
    )
    cell_counts = station_cells.groupBy("cube").agg(count("*").alias("size"))
    cells = materialize(
        cell_counts.withColumn("parts", ceil(col("size") / MAX_DISTRICT_STOPS)), "cubes"
    )
    station_hash = xxhash64(lit(pass_no), "station_id")
    return (
        join_group_aggregates(station_cells, cells, ["cube"], "station_id")
        .withColumns(
            {
                "lot": station_hash,
                "district": xxhash64("cube", pmod(station_hash, col("parts"))),
            }
        )
        .repartition(get_task_count(stations.sparkSession), "district")
        .groupBy("district")
        .applyInArrow(_plan_district, _PLAN_SCHEMA)
    )


def _plan_district(stations: pa.Table) -> pa.Table:
    stations = stations.sort_by("station_id")
    points = np.column_stack([axis.to_numpy() for axis in stations["point"].flatten()])
    distance_matrix = np.linalg.norm(points[:, None] - points[None, :], axis=2)
    balance = stations["balance"].to_numpy().copy()
    stops = [[] for _ in balance]
    for tour_no, tour in enumerate(_build_greedy_tours(distance_matrix, balance)):
        tour = _apply_two_opt(tour, distance_matrix)
        route_id = stations["lot"][0].as_py() ^ tour_no
        previous_stop = tour[0][0]
        van_load = 0
        for stop_no, (stop, change) in enumerate(tour, start=1):
            van_load += change
            stops[stop].append(
                (
                    route_id,
                    stop_no,
                    change,
                    van_load,
                    round(distance_matrix[previous_stop, stop]),
                )
            )
            previous_stop = stop
    columns = [stations["station_id"], stations["point"], balance, stops]
    return pa.table(columns, schema=to_arrow_schema(_PLAN_SCHEMA))


def _build_greedy_tours(
    distance_matrix: np.ndarray, balance: np.ndarray
) -> Iterator[list[tuple[int, int]]]:
    """Yield tours of (station index, load change) pairs using a nearest-neighbour heuristic.

    Stops that can be served in full are preferred. A stop is served partially only to empty the
    van or to move a full van load. Updates ``balance`` in place as bikes are moved.
    """
    while (balance > 0).any() and (balance < 0).any():
        nearest_deficit_distances = distance_matrix[:, balance < 0].min(axis=1)
        tour = []
        van_load = 0
        distances = nearest_deficit_distances
        while True:
            unmet_demand = -balance[balance < 0].sum() - van_load
            can_load = len(tour) < MAX_TOUR_STOPS and unmet_demand > 0
            free_capacity = VAN_CAPACITY - van_load
            is_candidate = (
                (balance > 0)
                & (np.minimum(balance, VAN_CAPACITY) <= free_capacity)
                & can_load
            )
            is_candidate |= (balance < 0) & (-balance <= van_load)
            if not is_candidate.any():
                is_candidate = (balance < 0) & (van_load > 0)
            if not is_candidate.any():
                break
            stop = int(np.where(is_candidate, distances, np.inf).argmin())
            change = int(
                np.clip(balance[stop], -van_load, min(unmet_demand, free_capacity))
            )
            tour.append((stop, change))
            balance[stop] -= change
            van_load = van_load + change
            distances = distance_matrix[stop]
        yield tour


def _apply_two_opt(
    tour: list[tuple[int, int]], distance_matrix: np.ndarray
) -> list[tuple[int, int]]:
    """Shorten a tour with 2-opt segment reversals, keeping the load between 0 and van capacity."""

    def leg_distance(a: int, b: int) -> float:
        return (
            distance_matrix[tour[a][0], tour[b][0]] if a >= 0 and b < len(tour) else 0.0
        )

    improved = True
    while improved:
        improved = False
        for start, end in combinations(range(len(tour)), 2):
            current_distance = leg_distance(start - 1, start) + leg_distance(
                end, end + 1
            )
            if (
                leg_distance(start - 1, end) + leg_distance(start, end + 1)
                < current_distance - 1
            ):
                candidate = [
                    *tour[:start],
                    *reversed(tour[start : end + 1]),
                    *tour[end + 1 :],
                ]
                loads = np.cumsum([change for _, change in candidate])
                if 0 <= loads.min() and loads.max() <= VAN_CAPACITY:
                    tour, improved = candidate, True
    return tour


@query
def pair_for_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match low-stock stations one-to-one with well-stocked neighbours, closest pairs first."""
    return donors_for_low_stations(station_map_layer(spark, data_dir))


@query
def plan_van_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short van tours that move bikes from overfull to low-stock stations."""
    return van_routes(station_map_layer(spark, data_dir))
