"""Tests for SimHash, the vantage-point tree and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from dockpulse.llm import corpus, queries, simhash, vantage_tree
from dockpulse.llm.components import connected_components, local_connected_components
from tests.llm.texts import documents, sort_rows, make_edge_case_rows, generate_prose
from tests.support import collect_records, values


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def all_close_pairs(points, max_distance):
    is_close = np.bitwise_count(points[:, np.newaxis] ^ points) <= max_distance
    return set(zip(*(indices.tolist() for indices in np.nonzero(is_close))))


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components |= dict.fromkeys(component_b, component_a)
    return {node: min(component) for node, component in components.items()}


def expected_groups(rows):
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    roots = find_connected_components(
        all_close_pairs(np.array(fingerprints, np.uint64), 4)
    )
    doc_ids_by_root = {root: [] for root in roots.values()}
    for index, row in enumerate(rows):
        doc_ids_by_root[roots[index]] += [] if row[0] is None else [row[0]]
    return sort_rows(
        (row[0], fingerprints[index], min(doc_ids_by_root[roots[index]], default=None))
        for index, row in enumerate(rows)
    )


def generate_random_walk_fingerprints(seed, num_walks, num_steps):
    """Generate distinct fingerprints from random walks that flip up to six bits per step."""
    rng, points = random.Random(seed), set()
    for _ in range(num_walks):
        point = rng.getrandbits(64)
        for _ in range(num_steps):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            points.add(point)
    return np.array(sorted(points), np.uint64)


def generate_fingerprint_cluster(seed, size):
    """Generate distinct fingerprints at Hamming distance 3 from a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    masks = [sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(size)]
    return np.array([centre ^ mask for mask in set(masks)], np.uint64)


@pytest.mark.parametrize("depth", [0, 1, 5, 12])
@pytest.mark.parametrize("bits", [0, 4, 7])
def test_vantage_tree_pairs_match_brute_force(depth, bits):
    points = np.append(
        generate_random_walk_fingerprints(depth, 100, 10),
        generate_fingerprint_cluster(bits, 200),
    )
    distance_budgets = np.full(len(points), bits, np.int8)
    batches = vantage_tree.find_close_pairs(
        points, points, distance_budgets, vantage_tree.bands(depth), bits
    )
    actual = [pair for a, b in batches for pair in zip(a.tolist(), b.tolist())]
    assert sorted(actual) == sorted(all_close_pairs(points, bits))


def test_distance_bounds_prune_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    tree = vantage_tree.VantageTree(points, vantage_tree.bands(15))
    visited_leaves = tree.reach(points[:100], np.full(100, 4, np.int8))[1]
    assert len(visited_leaves) / 100 < 0.04 * tree.leaves


@pytest.mark.parametrize("shard_size", [100, 100_000])
def test_sharded_spanning_edges_preserve_connected_components(spark, shard_size):
    points = np.append(
        generate_random_walk_fingerprints(1, 120, 10),
        generate_fingerprint_cluster(2, 600),
    )
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in signed_points], "fingerprint long"
    )
    edges = values(
        simhash.find_spanning_edges(fingerprints_df, len(signed_points), 4, shard_size),
        "a",
        "b",
    )
    pairs = [
        (signed_points[a], signed_points[b])
        for a, b in all_close_pairs(points, 4)
        if a < b
    ]
    assert find_connected_components(edges) == find_connected_components(pairs)
    assert len(edges) < len(pairs) / 2


def test_connected_components_on_long_paths_stars_and_self_loops(spark):
    rng = random.Random(3)
    path = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((1_000, n) for n in range(500, 600)),
        (2_000, 2_000),
    ]
    edges += [
        (rng.randrange(3_000, 3_200), rng.randrange(3_000, 3_200)) for _ in range(120)
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert values(result, "node", "root") == sorted(
        find_connected_components(edges).items()
    )


def test_local_union_find_matches_reference():
    endpoints = np.random.default_rng(4).integers(0, 2_000, (2, 1_500))
    roots = local_connected_components(2_000, np.split(endpoints, 5, axis=1))
    expected = find_connected_components(endpoints.T.tolist())
    assert roots.tolist() == [expected.get(node, node) for node in range(2_000)]


def test_edge_case_and_near_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (n, generate_prose("original", 1_500) + f" ending {n}") for n in range(10, 20)
    ]
    rows += [(20, "One Two"), (21, "one\ntwo"), (22, "É"), (23, "é"), (None, "one two")]
    result = collect_records(simhash.near_duplicates(documents(spark, rows)))
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in result
    ]
    assert sort_rows(actual) == expected_groups(rows)
    assert all(
        row["representative"] == (row["doc_id"] == row["component_id"])
        for row in result
    )
    assert {row["component_size"] for row in result if row["component_id"] == 10} == {
        10
    }


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        values(corpus.documents(spark, sample_dir), "doc_id", "text")
    )
    result = queries.simhash_groups(spark, sample_dir)
    assert values(result, *result.columns) == [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]
