"""A conditional random field on trees, with exact sum-product inference.

Every node has one of a few states. The log-potential between a parent's state and its child's is a
matrix: the sum of one learned weight matrix per feature of the child. Each root has a virtual
parent in state 0. Trees are processed in batches, level by level.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from hemicycle.llm.batches import sizes_to_offsets

TOLERANCE = 0.05

_TREES_PER_STEP = 16
_STEP_SIZE = 0.15
_DECAY = 1e-3


class Tree(NamedTuple):
    """Each node's parent index (-1 for the root), depth and feature names, parents first."""

    parents: Sequence[int]
    depths: Sequence[int]
    features: Sequence[Sequence[str]]


class Forest:
    """Trees concatenated into flat arrays. Feature 0 is the bias term, present on every node."""

    def __init__(self, trees: Sequence[Tree], feature_ids: dict[str, int]):
        sizes = [len(tree.parents) for tree in trees]
        self.offsets = sizes_to_offsets(sizes)
        parents = np.concatenate([tree.parents for tree in trees])
        self.parents = np.where(
            parents < 0, -1, parents + np.repeat(self.offsets[:-1], sizes)
        )
        depths = np.concatenate([tree.depths for tree in trees])
        self.levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths))[:-1])
        node_features = chain.from_iterable(tree.features for tree in trees)
        ids = [
            [0, *filter(None, map(feature_ids.get, names))] for names in node_features
        ]
        self.feature_counts = np.fromiter(map(len, ids), np.int64)
        self.features = np.fromiter(chain.from_iterable(ids), np.int32)

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-potentials, indexed by node, parent state and node state."""
        starts = sizes_to_offsets(self.feature_counts)[:-1]
        flat_weights = weights.reshape(len(weights), -1).T
        sums = [np.add.reduceat(row[self.features], starts) for row in flat_weights]
        return np.column_stack(sums).reshape(-1, *weights.shape[1:])

    def sum_product(self, potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each node's joint marginal with its parent, and the log partition function."""
        num_nodes, num_states, _ = potentials.shape
        # The last row represents the virtual parent of all roots.
        child_messages = np.zeros((num_nodes + 1, num_states))
        conditionals = np.empty_like(potentials)
        for level in reversed(self.levels):
            joint = potentials[level] + child_messages[level, None, :]
            message = np.logaddexp.reduce(joint, axis=2)
            conditionals[level] = np.exp(joint - message[:, :, None])
            np.add.at(child_messages, self.parents[level], message)
        beliefs = np.zeros((num_nodes + 1, num_states))
        beliefs[-1, 0] = 1
        for level in self.levels:
            parent_beliefs = beliefs[self.parents[level]]
            beliefs[level] = np.einsum(
                "np,npc->nc", parent_beliefs, conditionals[level]
            )
        return beliefs[self.parents, :, None] * conditionals, child_messages[-1, 0]


class TreeModel(NamedTuple):
    """A matrix of ``weights`` for each known feature. Unknown features are ignored."""

    feature_ids: dict[str, int]
    weights: np.ndarray

    def marginals(self, trees: Sequence[Tree]) -> list[np.ndarray]:
        """Return each node's marginal state probabilities, as one array per tree."""
        forest = Forest(trees, self.feature_ids)
        pair_marginals, _ = forest.sum_product(forest.potentials(self.weights))
        return np.split(pair_marginals.sum(axis=1), forest.offsets[1:-1])


def fit_trees(
    trees: Sequence[Tree],
    labels: Sequence[Sequence[int]],
    num_states: int,
    tolerance: float = TOLERANCE,
) -> TreeModel:
    """Maximise the likelihood of the nodes' ``labels`` with mini-batch AdaGrad.

    Training stops when an epoch improves the log-likelihood by at most ``tolerance`` per tree.
    """
    feature_names = {
        name for tree in trees for names in tree.features for name in names
    }
    feature_ids = {name: index for index, name in enumerate(sorted(feature_names), 1)}
    batches = []
    for start in range(0, len(trees), _TREES_PER_STEP):
        forest = Forest(trees[start : start + _TREES_PER_STEP], feature_ids)
        one_hot = np.eye(num_states)[
            np.concatenate([*labels[start : start + _TREES_PER_STEP], [0]])
        ]
        batches.append(
            (forest, one_hot[forest.parents, :, None] * one_hot[:-1, None, :])
        )

    weights = np.zeros((len(feature_ids) + 1, num_states, num_states))
    squared_gradient_sum = np.ones_like(weights)
    previous_loss = np.inf
    while True:
        loss = 0.0
        for forest, observed in batches:
            potentials = forest.potentials(weights)
            expected, log_partition = forest.sum_product(potentials)
            loss += log_partition - (potentials * observed).sum()
            errors = (expected - observed).reshape(len(observed), -1).T
            errors = np.repeat(errors, forest.feature_counts, axis=1)
            gradient = [
                np.bincount(forest.features, row, len(weights)) for row in errors
            ]
            gradient = (
                np.column_stack(gradient).reshape(weights.shape) + _DECAY * weights
            )
            squared_gradient_sum += gradient**2
            weights -= _STEP_SIZE * gradient / np.sqrt(squared_gradient_sum)
        if previous_loss - loss <= tolerance * len(trees):
            return TreeModel(feature_ids, weights)
        previous_loss = loss
