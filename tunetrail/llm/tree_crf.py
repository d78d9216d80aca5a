"""A tree-structured conditional random field, with exact marginals from sum-product message passing.

A node's unary potential comes from its row of feature ids, and the pairwise potential with its parent from a
table selected by the node's kind. Trees are processed in batches, one depth level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tunetrail.llm.learning import Weights, minimize_adam


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as per-node arrays of parent index (arbitrary for roots), depth and kind."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def sums_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sums_above(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its ancestors."""
        sums = values.astype(np.int64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


def compute_marginals(
    weights: Weights, forest: Forest, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the edge marginals over (parent state, node state), which are 0 for roots."""
    log_beliefs = weights["features"][features].sum(axis=1)
    edge_probs = np.zeros((len(log_beliefs), *weights["edges"].shape[1:]))
    for level in reversed(forest.levels):
        scores = weights["edges"][forest.kinds[level]] + log_beliefs[level, None, :]
        message = np.logaddexp.reduce(scores, axis=2)
        edge_probs[level] = np.exp(scores - message[:, :, None])
        np.add.at(log_beliefs, forest.parents[level], message)

    # At this point ``edge_probs`` is conditional on the parent's state, and ``log_beliefs`` is complete only for roots.
    node_probs = np.exp(
        log_beliefs - np.logaddexp.reduce(log_beliefs, axis=1, keepdims=True)
    )
    for level in forest.levels:
        edge_probs[level] *= node_probs[forest.parents[level], :, None]
        node_probs[level] = edge_probs[level].sum(axis=1)
    return node_probs, edge_probs


def fit_weights(
    initial: Weights,
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    penalty: float = 0.3,
    steps: int = 80,
) -> Weights:
    """Fit the weights by maximising the L2-regularized likelihood of the observed node ``states``."""
    one_hot_states = np.eye(initial["features"].shape[1])[states]
    has_parent = forest.depths > 0
    edge_counts = np.zeros_like(initial["edges"])
    np.add.at(
        edge_counts,
        (
            forest.kinds[has_parent],
            states[forest.parents[has_parent]],
            states[has_parent],
        ),
        1,
    )
    one_hot_kinds = np.eye(len(initial["edges"]))[forest.kinds]

    def compute_gradient(weights: Weights) -> Weights:
        node_probs, edge_probs = compute_marginals(weights, forest, features)
        errors = np.repeat((node_probs - one_hot_states).T, features.shape[1], axis=1)
        feature_grads = [
            np.bincount(features.ravel(), error, len(weights["features"]))
            for error in errors
        ]
        grads = {
            "features": np.transpose(feature_grads),
            "edges": np.tensordot(one_hot_kinds, edge_probs, (0, 0)) - edge_counts,
        }
        return {name: grad + penalty * weights[name] for name, grad in grads.items()}

    return minimize_adam(initial, compute_gradient, steps, rate=0.25)
