"""A tree-structured conditional random field with exact inference by sum-product message passing.

Every node takes one of a few states. Each of a node's features adds a weight matrix to the log
potential of the (parent state, node state) pair. Trees from many pages are batched into one forest,
so that each step is vectorised over all nodes at the same depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Each root is treated as the child of a virtual node in this state.
ROOT_PARENT_STATE = 0

_LEARNING_RATE = 0.5
_DECAY = 1e-3
_DROPOUT = 0.15


@dataclass(frozen=True)
class Forest:
    """A batch of trees whose nodes share one index space.

    Attributes:
        parents: Each node's parent index. Roots use the node count as a sentinel.
        levels: Node indices grouped by depth, starting with the roots.
        owners, features: Parallel arrays of node indices and their feature ids.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, trees: Sequence[tuple[Sequence[int], Sequence[Sequence[int]]]]
    ) -> "Forest":
        """Build a forest from one (parent indices, per-node features) pair per tree.

        Parents must precede their children, and the root's parent index is -1.
        """
        parents = []
        depths = []
        feature_counts = []
        features = []
        for tree_parents, tree_features in trees:
            offset = len(parents)
            for parent, node_features in zip(tree_parents, tree_features):
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
                feature_counts.append(len(node_features))
                features += node_features
        nodes_by_depth = np.argsort(depths, kind="stable")
        return cls(
            np.array(parents, np.int64) % (len(parents) + 1),
            np.split(nodes_by_depth, np.bincount(depths).cumsum()[:-1]),
            np.repeat(np.arange(len(parents)), feature_counts),
            np.array(features, np.int64),
        )


def pair_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return each node's marginal distribution over (parent state, node state) pairs.

    Args:
        weights: An array of shape (features, states, states).
    """
    num_nodes = len(forest.parents)
    num_states = weights.shape[-1]
    scores = _sum_by(forest.owners, weights[forest.features], num_nodes)

    # Upward pass: each node sends its parent the log weight of its subtree for each parent state.
    child_messages = np.zeros((num_nodes + 1, num_states))
    for level in reversed(forest.levels):
        joint = scores[level] + child_messages[level, np.newaxis, :]
        message = np.logaddexp.reduce(joint, axis=2)
        scores[level] = joint - message[:, :, np.newaxis]
        np.add.at(child_messages, forest.parents[level], message)

    # Downward pass: the scores are now conditional on the parent, whose marginal is already known.
    pair_probs = np.exp(scores)
    marginals = np.zeros((num_nodes + 1, num_states))
    marginals[num_nodes, ROOT_PARENT_STATE] = 1
    for level in forest.levels:
        pair_probs[level] *= marginals[forest.parents[level], :, np.newaxis]
        marginals[level] = pair_probs[level].sum(axis=1)
    return pair_probs


def fit(
    batches: Sequence[tuple[Forest, np.ndarray]],
    num_features: int,
    num_states: int,
    num_epochs: int,
) -> np.ndarray:
    """Fit weights with AdaGrad to maximise the likelihood of the node labels.

    Each step applies feature dropout to prevent co-adaptation, so that a single tag or name can
    determine the label in an unseen page layout.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros((num_features, num_states, num_states))
    squared_gradient_sum = np.ones_like(weights)
    for _ in range(num_epochs):
        for full_forest, labels in batches:
            keep_mask = rng.random(len(full_forest.features)) >= _DROPOUT
            forest = replace(
                full_forest,
                owners=full_forest.owners[keep_mask],
                features=full_forest.features[keep_mask],
            )
            residuals = pair_marginals(forest, weights)
            parent_labels = np.append(labels, ROOT_PARENT_STATE)[forest.parents]
            residuals[np.arange(len(labels)), parent_labels, labels] -= 1
            gradient = (
                _sum_by(forest.features, residuals[forest.owners], num_features)
                + _DECAY * weights
            )
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights * (1 - _DROPOUT)


def _sum_by(group_ids: np.ndarray, matrices: np.ndarray, num_groups: int) -> np.ndarray:
    sums = np.zeros((num_groups, *matrices.shape[1:]))
    for row, column in np.ndindex(matrices.shape[1:]):
        sums[:, row, column] = np.bincount(
            group_ids, matrices[:, row, column], num_groups
        )
    return sums
