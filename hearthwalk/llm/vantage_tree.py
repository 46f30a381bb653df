"""A NumPy vantage-point tree (Yianilos, 1993) for maximum inner product search.

Inner products do not satisfy the triangle inequality, so each vector is augmented with an extra
component that maps it onto a common sphere (Bachrach et al., 2014). Queries are padded with 0.
The closer a point on the sphere is to a query, the larger their original inner product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hearthwalk.llm.texts import positions_in_runs
from hearthwalk.llm.vectors import normalize_with_norms

LEAF_SIZE = 128

# Tolerances keep rounding from affecting pruning. A square root amplifies a 1e-16 error to 1e-8.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6
_COMPONENTS_PER_STEP = 2**20


class _Branch(NamedTuple):
    """A subtree or a leaf's row indices, with its distance range from the vantage point.

    ``diameter`` is the diameter of a bounding ball around its points.
    """

    nearest: float
    farthest: float
    diameter: float
    content: _SplitNode | np.ndarray


class _SplitNode(NamedTuple):
    vantage: np.ndarray
    inner: _Branch
    outer: _Branch


class VantageTree:
    """An index over one or more finite, non-zero ``vectors``, identified by ``ids``.

    ``layout`` holds the row indices in leaf order and a serialized array for each split node. Pass
    it back in to restore the tree without rebuilding it. ``comparisons`` counts the query-vector
    pairs scored across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        layout: tuple[np.ndarray, Sequence[np.ndarray]] | None = None,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.comparisons = 0
        self.longest = normalize_with_norms(vectors)[1].max()
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self.points = np.column_stack([scaled, extra_component])
        self.layout = order, splits = layout or self._grow(np.arange(len(ids)))
        self.root = _deserialize_tree(order, iter(splits))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float = 1.0,
        min_scores: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query row, id, inner product) for each query's top ``k``, excluding its own id.

        A subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current
        k-th best distance. The part of the bound that is scaled is capped at the subtree's
        diameter: one high-norm vector clusters all others far from every query, so scaling the
        full distance would outweigh their differences. A relaxation of 1 gives exact results.
        Ties go to the smaller id, and scores below a query's ``min_scores`` entry are skipped.
        """
        search = _BatchSearch(self, query_ids, queries, k, relaxation, min_scores)
        all_query_rows = np.arange(len(queries))
        search.visit_own_leaves(self.root, all_query_rows)
        search.visit_the_rest(self.root, all_query_rows)
        query_rows, vector_rows = search.finalists()
        # Rescore the candidates, since a matrix product may round identical vectors differently.
        n_batches = 1 + len(query_rows) * queries.shape[1] // _COMPONENTS_PER_STEP
        batches = zip(
            np.array_split(query_rows, n_batches),
            np.array_split(vector_rows, n_batches),
        )
        scores = np.concatenate(
            [(queries[q] * self.vectors[v]).sum(axis=1) for q, v in batches]
        )
        top_k = np.lexsort((self.ids[vector_rows], -scores, query_rows))[
            positions_in_runs(np.bincount(query_rows)) < k
        ]
        return query_rows[top_k], self.ids[vector_rows[top_k]], scores[top_k]

    def _grow(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Recursively split ``rows`` at the median distance from the vantage point.

        The vantage point is the last row, which is the farthest from the parent's vantage point.
        """
        if len(rows) <= LEAF_SIZE:
            return rows, []
        vantage = self.points[rows[-1]]
        distances = _chord_distance(self.points[rows] @ vantage)
        ranges, order, splits = [], [], []
        for half in np.array_split(np.argsort(distances, kind="stable"), 2):
            ranges += [
                distances[half[0]],
                distances[half[-1]],
                _diameter(self.points[rows[half]]),
            ]
            child_order, child_splits = self._grow(rows[half])
            order.append(child_order)
            splits += child_splits
        return np.concatenate(order), [np.concatenate([ranges, vantage]), *splits]


def _deserialize_tree(
    rows: np.ndarray, splits: Iterator[np.ndarray]
) -> _SplitNode | np.ndarray:
    if len(rows) <= LEAF_SIZE:
        return rows
    *ranges, vantage = np.split(next(splits), [3, 6])
    halves = zip(ranges, np.array_split(rows, 2))
    return _SplitNode(
        vantage,
        *(_Branch(*bounds, _deserialize_tree(half, splits)) for bounds, half in halves),
    )


class _BatchSearch:
    """Traversal state for a batch of queries. Queries that reach a node are processed together."""

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        min_scores: np.ndarray | float,
    ) -> None:
        unit_queries, norms = normalize_with_norms(queries)
        self._points = np.pad(unit_queries, ((0, 0), (0, 1)))
        self._tree = tree
        self._ids = ids
        self._k = k
        self._relaxation = relaxation
        # Each query's current top-k cosines, smallest first, initialized from its minimum score.
        self._best = np.repeat((min_scores / norms / tree.longest)[:, None], k, axis=1)
        self._own_leaf = np.full(len(ids), -1)
        self._hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def visit_own_leaves(
        self, node: _SplitNode | np.ndarray, query_rows: np.ndarray
    ) -> None:
        """Scan the leaf that each query falls into to get an initial pruning bound."""
        if not isinstance(node, _SplitNode):
            self._own_leaf[query_rows] = node[0]
            self._scan(node, query_rows)
        elif len(query_rows):
            is_inner = (
                _chord_distance(self._points[query_rows] @ node.vantage)
                <= node.inner.farthest
            )
            self.visit_own_leaves(node.inner.content, query_rows[is_inner])
            self.visit_own_leaves(node.outer.content, query_rows[~is_inner])

    def visit_the_rest(
        self, node: _SplitNode | np.ndarray, query_rows: np.ndarray
    ) -> None:
        """Scan the remaining leaves, pruning with the relaxed triangle inequality."""
        if not isinstance(node, _SplitNode):
            self._scan(node, query_rows[self._own_leaf[query_rows] != node[0]])
        elif len(query_rows):
            distances = _chord_distance(self._points[query_rows] @ node.vantage)
            for branch in (node.inner, node.outer):
                lower_bound = np.maximum(
                    branch.nearest - distances, distances - branch.farthest
                )
                lower_bound -= _DISTANCE_SLACK
                margin = (self._relaxation - 1) * np.minimum(
                    lower_bound, branch.diameter
                )
                should_visit = lower_bound + margin <= _chord_distance(
                    self._best[query_rows, 0]
                )
                self.visit_the_rest(branch.content, query_rows[should_visit])

    def finalists(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (query row, vector row) pairs for each query's top k, including ties."""
        query_rows, vector_rows, cosines = map(np.concatenate, zip(*self._hits))
        is_top_k = cosines > self._best[query_rows, 0] - _COSINE_SLACK
        return query_rows[is_top_k], vector_rows[is_top_k]

    def _scan(self, leaf_rows: np.ndarray, query_rows: np.ndarray) -> None:
        cosines = self._points[query_rows] @ self._tree.points[leaf_rows].T
        cosines[self._ids[query_rows, None] == self._tree.ids[leaf_rows]] = -np.inf
        self._tree.comparisons += cosines.size
        merged = np.partition(
            np.hstack([self._best[query_rows], cosines]), -self._k, axis=1
        )
        self._best[query_rows] = merged[:, -self._k :]
        query_idx, leaf_idx = np.nonzero(
            cosines > self._best[query_rows, :1] - _COSINE_SLACK
        )
        self._hits.append(
            (query_rows[query_idx], leaf_rows[leaf_idx], cosines[query_idx, leaf_idx])
        )


def _diameter(points: np.ndarray) -> float:
    return 2 * np.linalg.norm(points - points.mean(axis=0), axis=1).max()


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
