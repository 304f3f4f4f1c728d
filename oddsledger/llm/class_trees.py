"""Hierarchical softmax for words that share one symbol of a network's output softmax.

Each shared symbol is the root of a binary tree whose leaves are words. At each internal node, the
count-based prior odds of the two branches are adjusted by the network's hidden state. This makes
word probabilities context-dependent at the cost of one small dot product per level, while the leaf
probabilities of each tree still sum to one.

Nodes use heap indexing: with ``T`` trees the roots are ``T`` to ``2T - 1``, and the children of
node ``n`` are ``2n`` and ``2n + 1``.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

_MAX_TILT = 60


@cache
def _index_grid(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


def add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into the given ``rows`` of ``table``. Indices may repeat."""
    if table.shape[1] % 2 == 0:
        # View adjacent floats as one complex number to halve the number of scatter operations.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        values = values.view(complex_dtype)
    np.add.at(
        table.reshape(-1),
        _index_grid(*table.shape).take(rows, axis=0).ravel(),
        values.ravel(),
    )


def add_to_distinct_rows(
    table: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> None:
    """Compute ``table[rows] += values``, copying each row as a single block of bytes."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    sums = table.take(rows, axis=0)
    sums += values
    table.view(row_dtype).put(rows, sums.view(row_dtype))


def _assign_weight_rows(importance: np.ndarray, rows: int) -> np.ndarray:
    """Dedicate half of the weight rows to the most important nodes. Other nodes share the rest."""
    rank = np.empty(len(importance), np.int64)
    rank[np.argsort(-importance, kind="stable")] = np.arange(len(rank))
    num_dedicated = rows // 2
    return np.where(
        rank < num_dedicated, rank, num_dedicated + rank % (rows - num_dedicated)
    ).astype(np.min_scalar_type(rows))


@dataclass(frozen=True)
class ClassTrees:
    """Binary trees for hierarchical softmax.

    A token's *code* is its symbol if that is below ``first``, otherwise ``first`` plus its leaf
    index. ``share`` is each node's prior probability given its parent. ``rows`` maps each node to
    a weight row: the branch weights for an internal node, or the word's input embedding for a leaf.
    """

    first: int
    depth: int
    share: np.ndarray
    rows: np.ndarray

    @classmethod
    def grow(
        cls, first: int, depth: int, leaf_mass: np.ndarray, rows: int
    ) -> "ClassTrees":
        num_leaves = len(leaf_mass)
        mass = np.concatenate([np.zeros(num_leaves), leaf_mass])
        children = mass.reshape(num_leaves, 2)
        for level in range(depth):
            parents = slice(num_leaves >> level + 1, num_leaves >> level)
            mass[parents] = children[parents].sum(1)
        # A prior of one disables the adjustment, so it is also used for zero-count branches.
        priors = np.where(
            mass > 0, mass / np.maximum(mass[:num_leaves], 1).repeat(2), 1
        )
        weight_rows = [
            _assign_weight_rows(children.min(1), rows),
            _assign_weight_rows(mass[num_leaves:], rows),
        ]
        return cls(first, depth, priors.astype(np.float32), np.concatenate(weight_rows))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        base = np.minimum(codes, self.first)
        return (base + (codes - base >> self.depth)).astype(np.uint16)

    def leaves(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat positions and node indices of the codes that are leaves."""
        positions = np.flatnonzero(codes >= self.first)
        return (
            positions,
            codes.ravel()[positions].astype(np.intp)
            - self.first
            + len(self.share) // 2,
        )

    def tilts(
        self,
        weights: np.ndarray,
        nodes: np.ndarray,
        states: np.ndarray,
        grads: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log ratio of each leaf's state-conditioned probability to its prior.

        If ``grads`` is given, accumulate the loss gradient for ``weights`` into it and return the
        gradient for ``states`` as the second value, which is otherwise zero.
        """
        log_ratios = np.zeros(len(nodes), states.dtype)
        d_states = np.zeros_like(states)
        signs = np.array([1, -1], states.dtype)
        for _ in range(self.depth):
            prior = self.share.take(nodes)
            sign = signs.take(nodes & 1)
            nodes = nodes >> 1
            rows = self.rows.take(nodes).astype(np.intp)
            vectors = weights.take(rows, axis=0)
            sibling_logit = np.minimum(
                sign * np.einsum("nh,nh->n", vectors, states), _MAX_TILT
            )
            sibling_mass = (1 - prior) * np.exp(sibling_logit)
            normalizer = prior + sibling_mass
            log_ratios -= np.log(normalizer)
            if grads is not None:
                d_logits = (
                    (sign * sibling_mass / normalizer)
                    .repeat(states.shape[1])
                    .reshape(states.shape)
                )
                d_states += np.multiply(d_logits, vectors, out=vectors)
                add_to_rows(grads, rows, np.multiply(d_logits, states, out=d_logits))
        return log_ratios, d_states
