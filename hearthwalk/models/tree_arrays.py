"""Flat-array representation of tree ensembles that are too deep or large to compile into SQL.

Each task traverses all trees at once, so scoring takes a single pass over the rows and no
shuffle, regardless of tree depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from hearthwalk.operators.features import FEATURES
from hearthwalk.operators.joins import fits_broadcast

# The arrays use 40 bytes per node, and each Python worker on an executor holds its own copy.
_BYTES_PER_NODE = 8 * 40
# Approximate number of (row, tree) pairs traversed per batch.
_TRAVERSALS_PER_BATCH = 2**20


class TreeArrays:
    """Array form of a node table (see ``trees``) that is small enough to broadcast."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node_id")
        self._ids, self._depths, self._features, self._values = (
            nodes[name].to_numpy()
            for name in ("node_id", "node_depth", "feature_index", "node_value")
        )
        self._yes = self._ids.searchsorted(nodes["yes_id"].to_numpy())
        self._no = self._ids.searchsorted(nodes["no_id"].to_numpy())
        self._roots = np.flatnonzero(self._depths == 0)

    @classmethod
    def fetch(cls, nodes: DataFrame) -> TreeArrays | None:
        """Collect ``nodes`` into arrays, or return None if there are too many to broadcast."""
        can_broadcast = fits_broadcast(nodes, _BYTES_PER_NODE * nodes.count())
        return cls(nodes.toArrow()) if can_broadcast else None

    def margin(self) -> Column:
        """Return a column that sums the leaf values reached by each row's ``FEATURES``."""

        def compute_margins(*features: pa.Array) -> pa.Array:
            margins = np.zeros(len(features[0]))
            for rows, leaves in self._leaves(features):
                margins[rows] = self._values[leaves].sum(axis=1)
            return pa.array(margins)

        return arrow_udf(compute_margins, "double")(*FEATURES)

    def visits(self, feature_counts: DataFrame) -> DataFrame:
        """Return (node_id, pairs, predicted) per partition and node reached by ``feature_counts``.

        ``predicted`` is the sum of the predictions for those ``pairs``.
        """

        def count_visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = np.zeros(len(self._ids), np.int64)
            predicted = np.zeros(len(self._ids))
            for batch in batches:
                counts = batch["pairs"].to_numpy()[:, None]
                for rows, leaves in self._leaves([batch[name] for name in FEATURES]):
                    margins = self._values[leaves].sum(axis=1, keepdims=True)
                    np.add.at(pairs, leaves, counts[rows])
                    np.add.at(
                        predicted,
                        leaves,
                        counts[rows] * np.exp(-np.logaddexp(0, -margins)),
                    )
            self._add_up_to_the_roots(pairs, predicted)
            sums = pa.record_batch(
                {"node_id": self._ids, "pairs": pairs, "predicted": predicted}
            )
            yield sums.filter(pairs > 0)

        projected = feature_counts.select(*FEATURES, "pairs")
        return projected.mapInArrow(
            count_visits, "node_id bigint, pairs bigint, predicted double"
        )

    def _leaves(
        self, features: Sequence[pa.Array]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and its (rows, trees) matrix of leaf indices."""
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in features]
        )
        num_trees = len(self._roots)
        batch_size = 1 + _TRAVERSALS_PER_BATCH // (1 + num_trees)
        for start in range(0, len(matrix), batch_size):
            rows = matrix[start : start + batch_size]
            node_idx = np.tile(self._roots, len(rows))
            active = np.arange(len(node_idx))
            while len(active := active[self._features[node_idx[active]] >= 0]):
                current = node_idx[active]
                below = (
                    rows[active // num_trees, self._features[current]]
                    < self._values[current]
                )
                node_idx[active] = np.where(
                    below, self._yes[current], self._no[current]
                )
            yield slice(start, start + batch_size), node_idx.reshape(
                len(rows), num_trees
            )

    def _add_up_to_the_roots(self, *totals: np.ndarray) -> None:
        """Set each split node's total to the sum of its children's, bottom-up and in place."""
        splits = np.flatnonzero(self._features >= 0)
        splits = splits[np.argsort(-self._depths[splits])]
        for level in np.split(
            splits, np.flatnonzero(np.diff(self._depths[splits])) + 1
        ):
            for total in totals:
                total[level] = total[self._yes[level]] + total[self._no[level]]
