"""Tests for the spatial operators against brute-force references on adversarial station layouts."""

import math
import random
from collections import defaultdict
from itertools import permutations

import pytest

from dockpulse.catalog import get_reference_sql
from dockpulse.operators import matching, proximity
from dockpulse.plans import rebalancing, station_map
from dockpulse.schemas import BOOLEAN, DOUBLE, INT, LONG, make_struct
from tests.support import duckdb_records, frame, collect_records, values

LAYER_SCHEMA = make_struct(
    station_id=LONG,
    lat=DOUBLE,
    lng=DOUBLE,
    bikes_available=INT,
    capacity=LONG,
    occupancy_rate=DOUBLE,
    low_stock=BOOLEAN,
)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def haversine_metres(a, b):
    lat_a = math.radians(a["lat"])
    lat_b = math.radians(b["lat"])
    lng_term = math.sin(math.radians(b["lng"] - a["lng"]) / 2) ** 2
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * lng_term
    )
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def make_stations(places, seed=0):
    """Build 20-rack stations with random 64-bit ids from ``(lat, lng, bikes)`` tuples."""
    ids = random.Random(seed).sample(
        range(2**62, 2**62 + 10 * len(places)), len(places)
    )
    return [
        dict(
            zip(
                LAYER_SCHEMA.names,
                (station_id, lat, lng, bikes, 20, bikes * 5.0, bikes < 2),
            )
        )
        for station_id, (lat, lng, bikes) in zip(ids, places)
    ]


def generate_random_places(rng, count, lat, lng, max_offset_m, bikes=(0, 0, 0, 5, 18)):
    def sample_offset():
        return rng.uniform(-max_offset_m, max_offset_m) / METRES_PER_DEGREE

    return [
        (
            lat + sample_offset(),
            (lng + sample_offset() + 180) % 360 - 180,
            rng.choice(bikes),
        )
        for _ in range(count)
    ]


def seams():
    """Build station clusters on the antimeridian, at (0, 0) and around the North Pole."""
    rng = random.Random(1)
    polar_places = [
        (90 - rng.uniform(0, 0.012), rng.uniform(-180, 180), rng.choice([0, 0, 18]))
        for _ in range(40)
    ]
    return make_stations(
        generate_random_places(rng, 90, 10, 180, 1_800)
        + generate_random_places(rng, 90, 0, 0, 1_800)
        + polar_places
    )


def crowds():
    """Build a skewed layout: a third of stations co-located, and two dense clusters just in range."""
    rng = random.Random(2)
    return make_stations(
        [(52.0, 21.0, rng.choice([0, 0, 18])) for _ in range(250)]
        + generate_random_places(rng, 200, 52.01, 21.0, 12, bikes=[0])
        + generate_random_places(
            rng, 200, 52.01 + 505 / METRES_PER_DEGREE, 21.0, 12, bikes=[18] * 9 + [0]
        )
        + generate_random_places(rng, 100, 52.0, 21.0, 2_000)
    )


@pytest.fixture(scope="module")
def maps(sample_dir):
    layer = duckdb_records(get_reference_sql("station_map_layer"), sample_dir)
    located_stations = [station for station in layer if station["lat"] is not None]
    return {"crowds": crowds(), "seams": seams(), "sample": located_stations}


parametrize_maps = pytest.mark.parametrize("map_name", ["crowds", "seams", "sample"])


def get_low_stock_stations(stations):
    return sorted(
        (s for s in stations if s["low_stock"]), key=lambda s: s["station_id"]
    )


def brute_force_areas(stations):
    unvisited, rows = get_low_stock_stations(stations), []
    while unvisited:
        component = [unvisited.pop(0)]
        for member in component:
            component += [s for s in unvisited if haversine_metres(member, s) <= 500]
            unvisited = [s for s in unvisited if haversine_metres(member, s) > 500]
        summary = (
            component[0]["station_id"],
            len(component),
            sum(s["capacity"] for s in component),
        )
        rows += [(s["station_id"], *summary) for s in component]
    return sorted(rows)


def brute_force_walks(stations):
    shortest_paths = {
        s["station_id"]: (0, 0, s["station_id"]) for s in stations if not s["low_stock"]
    }
    edges = [
        (a, b, d)
        for a in get_low_stock_stations(stations)
        for b in stations
        if (d := haversine_metres(a, b)) <= 500
    ]
    previous_paths = None
    while shortest_paths != previous_paths:
        previous_paths = dict(shortest_paths)
        for a, b, distance in edges:
            if b["station_id"] in shortest_paths:
                hops, walk_m, target_id = shortest_paths[b["station_id"]]
                path = (hops + 1, walk_m + distance, target_id)
                shortest_paths[a["station_id"]] = min(
                    shortest_paths.get(a["station_id"], path), path
                )
    return [
        (s["station_id"], *shortest_paths.get(s["station_id"], [None] * 3))
        for s in get_low_stock_stations(stations)
    ]


def brute_force_matching(stations):
    donors = [
        s for s in stations if s["occupancy_rate"] > 50 and s["bikes_available"] >= 5
    ]
    candidates = sorted(
        (haversine_metres(r, d), r["station_id"], d["station_id"], d["bikes_available"])
        for r in get_low_stock_stations(stations)
        for d in donors
    )
    matches, matched_donors = {}, set()
    for distance, receiver_id, donor_id, bikes in candidates:
        if (
            distance <= 1_000
            and receiver_id not in matches
            and donor_id not in matched_donors
        ):
            matches[receiver_id] = (donor_id, distance, bikes)
            matched_donors.add(donor_id)
    return [
        (s["station_id"], *matches.get(s["station_id"], [None] * 3))
        for s in get_low_stock_stations(stations)
    ]


def brute_force_alternatives(stations):
    stocked_stations = [s for s in stations if not s["low_stock"]]
    rows = []
    for station in get_low_stock_stations(stations):
        nearest = sorted(
            (haversine_metres(station, s), s["station_id"], s["bikes_available"])
            for s in stocked_stations
        )[:3]
        alternatives = [
            (rank, station_id, d, bikes)
            for rank, (d, station_id, bikes) in enumerate(nearest, 1)
            if d <= 1_000
        ]
        rows += [
            (station["station_id"], *alternative)
            for alternative in alternatives or [(0, None, None, None)]
        ]
    return rows


BRUTE_FORCE = {
    rebalancing.donors_for_low_stations: brute_force_matching,
    station_map.shortage_areas: brute_force_areas,
    station_map.walks_to_bikes: brute_force_walks,
    station_map.stocked_alternatives: brute_force_alternatives,
}


@parametrize_maps
@pytest.mark.parametrize("analysis", BRUTE_FORCE)
def test_analysis_matches_brute_force(spark, side_by_side, maps, analysis, map_name):
    def run_on_spark(analysis, map_name):
        return values(analysis(frame(spark, maps[map_name], LAYER_SCHEMA)), "*")

    assert side_by_side(run_on_spark) == BRUTE_FORCE[analysis](maps[map_name])


@parametrize_maps
def test_pairs_within_radius_match_brute_force(spark, maps, map_name):
    stations = maps[map_name]
    points_df = station_map.get_located_stations(
        frame(spark, stations, LAYER_SCHEMA)
    ).select("station_id", "point")
    pairs_df = proximity.find_pairs_within(points_df, 1_000)
    flattened_df = pairs_df.select("a.station_id", "b.station_id", "distance_m").toDF(
        "a", "b", "distance_m"
    )
    assert values(flattened_df, "*") == sorted(
        (a["station_id"], b["station_id"], distance)
        for a, b in permutations(stations, 2)
        if a["station_id"] < b["station_id"]
        and (distance := haversine_metres(a, b)) <= 1_000
    )


def test_long_station_chain_forms_one_shortage_area(spark):
    chain = make_stations(
        [(-10 + n * 500.4 / METRES_PER_DEGREE, 33.0, 0) for n in range(6_000)]
    )
    isolated_station = {
        **chain[-1],
        "station_id": 1,
        "lat": chain[-1]["lat"] + 500.6 / METRES_PER_DEGREE,
    }
    areas_df = station_map.shortage_areas(
        frame(spark, [*chain, isolated_station], LAYER_SCHEMA)
    )
    min_station_id = min(station["station_id"] for station in chain)
    assert set(values(areas_df, "cluster_id", "cluster_size")) == {
        (min_station_id, 6_000),
        (1, 1),
    }


def test_walks_support_many_hops(spark):
    chain = make_stations(
        [(n * 450 / METRES_PER_DEGREE, 5.0, 0 if n else 9) for n in range(27)]
    )
    walks = values(station_map.walks_to_bikes(frame(spark, chain, LAYER_SCHEMA)), "*")
    assert walks == brute_force_walks(chain)
    assert max(hops for _, hops, _, _ in walks) == 26


def test_walks_traverse_dense_and_sparse_low_stock_clusters(spark):
    rng = random.Random(6)
    stocked_places = [(52.0, 21.0, 9), (52.0, 21.0005, 9)]
    dense_cluster = generate_random_places(
        rng, 300, 52.0 + 800 / METRES_PER_DEGREE, 21.0, 30, bikes=[0]
    )
    stations = make_stations(
        stocked_places
        + dense_cluster
        + generate_random_places(rng, 500, 52.03, 21.0, 4_000, bikes=[0])
    )
    walks = values(
        station_map.walks_to_bikes(frame(spark, stations, LAYER_SCHEMA)), "*"
    )
    assert walks == brute_force_walks(stations)
    assert max(hops or 0 for _, hops, _, _ in walks) > 15


def test_matching_is_unchanged_by_small_list_queue_and_block_limits(spark, monkeypatch):
    monkeypatch.setattr(matching, "LISTED_PARTNERS", 3)
    monkeypatch.setattr(matching, "QUEUED_STATIONS", 3)
    monkeypatch.setattr(matching, "SITES_PER_BLOCK", 12)
    rng = random.Random(4)
    grid_coords = [n * 300 / METRES_PER_DEGREE for n in range(5)]
    stations = make_stations(
        [(*rng.choices(grid_coords, k=2), rng.choice([0, 18])) for _ in range(110)]
    )
    pairs_df = rebalancing.donors_for_low_stations(frame(spark, stations, LAYER_SCHEMA))
    assert values(pairs_df, "*") == brute_force_matching(stations)


def collect_tours(spark, stations):
    tours = defaultdict(list)
    for stop in collect_records(
        rebalancing.van_routes(frame(spark, stations, LAYER_SCHEMA)).orderBy("stop_no")
    ):
        tours[stop["route_id"]].append(stop)
    return [tour for route_id, tour in tours.items() if route_id is not None]


@parametrize_maps
def test_van_tours_are_feasible(spark, maps, map_name):
    stations = maps[map_name]
    stations_by_id = {station["station_id"]: station for station in stations}
    tours = collect_tours(spark, stations)
    bikes_moved = defaultdict(int)
    assert tours
    for tour in tours:
        van_load = 0
        previous_station = stations_by_id[tour[0]["station_id"]]
        for stop_no, stop in enumerate(tour, 1):
            station = stations_by_id[stop["station_id"]]
            bikes_moved[stop["station_id"]] += stop["bikes"]
            initial_bikes = station["bikes_available"]
            total_moved = bikes_moved[stop["station_id"]]
            if stop["action"] == "pickup":
                assert initial_bikes - total_moved >= station["capacity"] / 2
                van_load += stop["bikes"]
            else:
                assert station["low_stock"]
                assert initial_bikes + total_moved < station["capacity"] * 0.3 + 1
                van_load -= stop["bikes"]
            assert stop["bikes"] > 0 and 0 <= van_load <= rebalancing.VAN_CAPACITY
            assert (stop["stop_no"], stop["van_bikes"]) == (stop_no, van_load)
            assert stop["leg_m"] == pytest.approx(
                haversine_metres(previous_station, station), abs=1
            )
            previous_station = station
        assert van_load == 0


def test_van_visits_collinear_stations_in_order(spark):
    stations = make_stations(
        [
            (50.0 + n * 100 / METRES_PER_DEGREE, 5.0, 0 if n % 2 else 16)
            for n in range(10)
        ]
    )
    (tour,) = collect_tours(spark, stations)
    assert [stop["station_id"] for stop in tour] == [
        station["station_id"] for station in stations
    ]


def test_partitioned_routing_meets_all_demand_in_dense_network(spark):
    stations = make_stations(
        generate_random_places(
            random.Random(5), 3_000, 52.0, 21.0, 6_000, bikes=(0, 18, 18)
        )
    )
    dropoffs = [
        s
        for tour in collect_tours(spark, stations)
        for s in tour
        if s["action"] == "dropoff"
    ]
    assert sum(stop["bikes"] for stop in dropoffs) == 6 * len(
        get_low_stock_stations(stations)
    )
    assert sum(stop["leg_m"] for stop in dropoffs) / len(dropoffs) < 400


def test_routes_cross_partition_boundaries_and_report_unserved_demand(spark):
    rng = random.Random(8)
    separate_clusters = generate_random_places(
        rng, 251, 52.0, 21.0, 50, [0]
    ) + generate_random_places(rng, 250, 52.0063, 21.0, 50, [18])
    boundary_places = [
        (0.0, 179.99994, 0),
        (0.0, -179.99994, 18),
        (10.0, 0.2, 0),
        (10.0, -0.2, 18),
    ]
    depot_neighbours = [(30.0 + n * 1e-4, 5.0, 0) for n in range(10)]
    *stations, isolated_station = make_stations(
        [*separate_clusters, *boundary_places, *depot_neighbours, (-40.0, 5.0, 0)]
    )
    depot = dict(zip(LAYER_SCHEMA.names, (1, 30.0, 5.0, 200, 200, 100.0, False)))
    routes_df = rebalancing.van_routes(
        frame(spark, [*stations, isolated_station, depot], LAYER_SCHEMA)
    )
    delivered_df = (
        routes_df.filter("action = 'dropoff'").groupBy("station_id").sum("bikes")
    )
    assert values(delivered_df, "*") == sorted(
        (s["station_id"], 6) for s in get_low_stock_stations(stations)
    )
    unserved_df = routes_df.filter("action = 'unserved'")
    assert values(unserved_df, "station_id", "bikes") == [
        (isolated_station["station_id"], 6)
    ]
