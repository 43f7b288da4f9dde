"""A vantage-point tree over 64-bit fingerprints, built and searched one level at a time.

Each node has a vantage point and a radius, and partitions its fingerprints into an inner and an
outer half by Hamming distance from that point. By the triangle inequality, a query that lies ``g``
outside a half differs from every fingerprint in it by at least ``g`` bits.

Over all 64 bits, nearly every distance is close to 32, so this bound prunes poorly. Each level
therefore measures distance on its own band of bits. Distances over disjoint bands are additive, and
so are the lower bounds along a path. A query starts with a distance budget (``slack``) equal to the
search radius, each boundary crossing subtracts ``g``, and a branch is pruned if the slack would
become negative.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Maximum number of pairs compared per batch, regardless of skew in leaf sizes.
_PAIRS_PER_BATCH = 1 << 22


def bands(depth: int) -> list[int]:
    """Return one bit mask per level. Widths are odd so that a radius can split a node evenly.

    Wider bands prune more, so spare bits go to the top levels, where crossing a boundary costs a
    shuffle.
    """
    base_width = (64 // max(depth, 1) - 1) | 1
    widths = [
        base_width + 2 * (2 * level + 2 <= 64 - base_width * depth)
        for level in range(depth)
    ]
    return [
        ((1 << width) - 1) << sum(widths[:level]) for level, width in enumerate(widths)
    ]


class VantageTree:
    """A complete binary tree in which node ``n`` of a level has children ``2n`` and ``2n + 1``.

    A node's vantage point is its largest fingerprint, and its radius is the median distance to that
    point. Every fingerprint maps to exactly one leaf, even if it was not used to build the tree.
    """

    def __init__(self, points: np.ndarray, masks: Sequence[int]):
        self.leaves = 1 << len(masks)
        self._levels = []
        nodes = np.zeros(len(points), np.int64)
        for level, mask in enumerate(masks):
            band = np.uint64(mask)
            num_bins = mask.bit_count() + 1
            vantage_points = np.zeros(1 << level, np.uint64)
            np.maximum.at(vantage_points, nodes, points)
            distances = np.bitwise_count((points ^ vantage_points[nodes]) & band)
            histogram = np.bincount(
                nodes * num_bins + distances, minlength=num_bins << level
            )
            cumulative_counts = histogram.reshape(-1, num_bins).cumsum(axis=1)
            medians = (
                np.abs(2 * cumulative_counts - cumulative_counts[:, -1:])
                .argmin(axis=1)
                .astype(np.int8)
            )
            self._levels.append((band, vantage_points, medians))
            nodes = 2 * nodes + (distances > medians[nodes])

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each fingerprint belongs to."""
        return self.reach(points, np.zeros(len(points), np.int8))[1]

    def reach(self, queries: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query index, leaf and remaining slack for every leaf that is not pruned."""
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        for band, vantage_points, radii in self._levels:
            distances = np.bitwise_count(
                (queries[query_indices] ^ vantage_points[nodes]) & band
            ).view(np.int8)
            margins = distances - radii[nodes]
            near_children = 2 * nodes + (margins > 0)
            remaining_slack = slack - np.maximum(margins, 1 - margins)
            crossing_indices = np.flatnonzero(remaining_slack >= 0)
            query_indices = np.concatenate(
                [query_indices, query_indices[crossing_indices]]
            )
            nodes = np.concatenate([near_children, near_children[crossing_indices] ^ 1])
            slack = np.concatenate([slack, remaining_slack[crossing_indices]])
        return query_indices, nodes, slack


def find_close_pairs(
    points: np.ndarray,
    queries: np.ndarray,
    slack: np.ndarray,
    masks: Sequence[int],
    max_bits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all (query, point) pairs at most ``max_bits`` apart, in bounded batches.

    Args:
        slack: Each query's maximum Hamming distance from a point over the bits in ``masks``.
    """
    tree = VantageTree(points, masks)
    point_leaves = tree.homes(points)
    sort_order = np.argsort(point_leaves)
    leaf_sizes = np.bincount(point_leaves, minlength=tree.leaves)
    leaf_ends = leaf_sizes.cumsum()
    sorted_points = points[sort_order]
    batch_size = max(1, _PAIRS_PER_BATCH // max(len(points), tree.leaves))
    for offset in range(0, len(queries), batch_size):
        batch = queries[offset : offset + batch_size]
        query_indices, leaves, _ = tree.reach(
            batch, slack[offset : offset + batch_size]
        )
        counts = leaf_sizes[leaves]
        candidate_indices = np.arange(counts.sum()) + np.repeat(
            leaf_ends[leaves] - counts.cumsum(), counts
        )
        query_indices = np.repeat(query_indices, counts)
        matches = np.flatnonzero(
            np.bitwise_count(batch[query_indices] ^ sorted_points[candidate_indices])
            <= max_bits
        )
        yield offset + query_indices[matches], sort_order[candidate_indices[matches]]
