"""Find 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and
prunes a pair once it exceeds the error budget. Spark processes the top of the trie, one byte per
pass, until both subtrees of a pair are small; a single task then traverses that pair down to the
leaves. A dense cluster of fingerprints therefore adds passes but never increases task size.

If two fingerprints differ in at most k bits, one of their halves differs in at most k / 2. The join
therefore uses two tries, one starting with each half, and halves the budget for their first 32
levels (Mihov and Schulz, 2004). This misses no pairs and reduces the candidates for a node at
depth d from about d^k to d^(k / 2).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
)

from hearthwalk.operators.components import union_roots
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.scratch import stage, stage_and_measure

# Maximum number of fingerprints in a subtree processed by a single task.
SUBTREE_SIZE = 8192

_BITS, _HALF, _STRIDE = 64, 32, 8
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class Trie:
    """One of the two tries. Keys in the ``swapped`` trie have their 32-bit halves exchanged."""

    swapped: bool
    max_distance: int

    def budget(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed between prefixes of length ``depth``."""
        if depth > _HALF:
            return self.max_distance
        return (self.max_distance - self.swapped) // 2

    def reports(self, key_xors: np.ndarray) -> np.ndarray:
        """Return a mask of the matching key pairs, given as XORs, that only this trie reports."""
        distances = np.bitwise_count(key_xors)
        prefix_distances = np.bitwise_count(key_xors >> _HALF)
        is_match = (
            (distances > 0)
            & (distances <= self.max_distance)
            & (prefix_distances <= self.budget(_HALF))
        )
        return (
            is_match & (distances - prefix_distances > self.max_distance // 2)
            if self.swapped
            else is_match
        )

    def fingerprints(self, keys: np.ndarray) -> np.ndarray:
        """Convert trie ``keys`` back to signed fingerprints."""
        return ((keys << _HALF) | (keys >> _HALF) if self.swapped else keys).view(
            np.int64
        )

    def join(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        """Yield (``left``, ``right``) index pairs of matching keys in two subtrees at ``depth``.

        The keys are sorted, so each node is a contiguous range. Each node pair is stored as an
        array column: left start, left end, right start, right end and prefix distance.
        """
        distances = (int(left[0] ^ right[0]) >> (_BITS - depth)).bit_count()
        stack = [(depth, np.array([[0], [len(left)], [0], [len(right)], [distances]]))]
        while stack:
            depth, pairs = stack.pop()
            # When both nodes hold a single key, compare the full keys directly.
            is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            a = pairs[0, is_leaf_pair]
            b = pairs[2, is_leaf_pair]
            is_match = self.reports(left[a] ^ right[b])
            if is_match.any():
                yield np.column_stack([a[is_match], b[is_match]])
            if is_leaf_pair.all():
                continue
            a_lo, a_hi, b_lo, b_hi, distances = pairs[:, ~is_leaf_pair]
            a_mid = _find_split_points(left, a_lo, depth)
            b_mid = _find_split_points(right, b_lo, depth)
            # When a node is paired with itself, prune the mirrored child pair to avoid duplicates.
            mirrored_distances = np.where(distances > 0, distances + 1, _BITS + 1)
            children = np.hstack(
                [
                    np.array([a_lo, a_mid, b_lo, b_mid, distances]),
                    np.array([a_mid, a_hi, b_mid, b_hi, distances]),
                    np.array([a_lo, a_mid, b_mid, b_hi, distances + 1]),
                    np.array([a_mid, a_hi, b_lo, b_mid, mirrored_distances]),
                ]
            )
            non_empty = (children[0] < children[1]) & (children[2] < children[3])
            children = children[:, non_empty & (children[4] <= self.budget(depth + 1))]
            for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
                stack.append((depth + 1, children[:, start : start + _PAIRS_PER_BATCH]))


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return each pair (a, b) of ``fingerprint`` values within ``max_distance`` bits exactly once.

    The values must be distinct and non-null. With ``spanning``, each task reduces its edges to a
    spanning forest with the same connectivity, so the output for a dense cluster scales with its
    size rather than its number of pairs.
    """
    if not 0 <= max_distance < _BITS or subtree_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and subtree_size positive")
    swapped_key_sql = (
        f"shiftleft(fingerprint, {_HALF}) | shiftrightunsigned(fingerprint, {_HALF})"
    )
    keys = fingerprints.selectExpr(
        f"stack(2, false, fingerprint, true, {swapped_key_sql}) AS (swapped, key)"
    )
    pairs = fingerprints.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS swapped", "0L AS a", "0L AS b", "0 AS errors"
    )
    match_subtrees = partial(
        _match_subtrees, max_distance=max_distance, spanning=spanning
    )
    edge_dfs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        keys = keys.withColumn("node", shiftrightunsigned("key", _BITS - depth))
        nodes, metrics = stage_and_measure(
            keys.groupBy("swapped", "node").agg(
                (count("*") > subtree_size).alias("large")
            ),
            large=count_if("large"),
        )
        pairs = _expand_child_pairs(pairs, nodes, depth, max_distance)
        small_node_keys = keys
        if metrics["large"]:
            pairs = stage(pairs)
            small_node_keys = lookup(
                keys, nodes.filter("large"), ["swapped", "node"], "left_anti"
            )
        small_node_pairs = _with_subtree_keys(
            pairs.filter("NOT large"), small_node_keys
        )
        edge_dfs.append(
            small_node_pairs.mapInArrow(
                partial(match_subtrees, depth=depth), "a bigint, b bigint"
            )
        )
        if not metrics["large"]:
            break
        pairs = pairs.filter("large")
        pending_nodes = pairs.selectExpr("swapped", "explode(array(a, b)) AS node")
        keys = stage(lookup(keys, pending_nodes, ["swapped", "node"], "left_semi"))
    return reduce(DataFrame.unionByName, edge_dfs)


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` into pairs of child ``nodes`` at ``depth`` within the error budget."""
    flip_masks = [
        mask for mask in range(2**_STRIDE) if mask.bit_count() <= max_distance
    ]
    unswapped_budget, swapped_budget = (
        Trie(swapped, max_distance).budget(depth) for swapped in (False, True)
    )
    children = nodes.withColumn("a", shiftrightunsigned("node", _STRIDE))
    candidates = (
        children.join(pairs.select("swapped", "a", "b", "errors"), ["swapped", "a"])
        .withColumn("step", expr(f"node & {2**_STRIDE - 1}"))
        .withColumn("flip", explode(lit(flip_masks)))
        .filter(
            f"errors + bit_count(flip) <= if(swapped, {swapped_budget}, {unswapped_budget})"
        )
        .filter("errors > 0 OR step <= (step ^ flip)")
        .selectExpr(
            "swapped",
            "node AS a",
            f"shiftleft(b, {_STRIDE}) | (step ^ flip) AS b",
            "errors + bit_count(flip) AS errors",
            "large",
        )
    )
    right_nodes = nodes.selectExpr("swapped", "node AS b", "large AS large_partner")
    return candidates.join(right_nodes, ["swapped", "b"]).selectExpr(
        "swapped", "a", "b", "errors", "large OR large_partner AS large"
    )


def _with_subtree_keys(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return (swapped, a_keys, b_keys) with the sorted keys of both subtrees in each pair."""
    subtrees = keys.groupBy("swapped", "node").agg(sort_array(collect_list("key")))
    for side in ("a", "b"):
        pairs = pairs.join(
            subtrees.toDF("swapped", side, f"{side}_keys"), ["swapped", side]
        )
    return pairs.select("swapped", "a_keys", "b_keys")


def _match_subtrees(
    batches: Iterable[pa.RecordBatch], depth: int, max_distance: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the matching fingerprints in each pair of small subtrees."""
    for batch in batches:
        for swapped, *sides in zip(*batch.columns):
            trie = Trie(swapped.as_py(), max_distance)
            left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
            keys = left if left[0] == right[0] else np.concatenate([left, right])
            edge_batches = (
                edges + [0, len(keys) - len(right)]
                for edges in trie.join(left, right, depth)
            )
            for edges in (
                _spanning_forest(edge_batches, len(keys)) if spanning else edge_batches
            ):
                a, b = trie.fingerprints(keys[edges]).T
                yield pa.record_batch({"a": a, "b": b})


def _spanning_forest(
    edge_batches: Iterable[np.ndarray], n_nodes: int
) -> Iterator[np.ndarray]:
    """Yield edges from the smallest node of each connected component to its other nodes."""
    roots = nodes = np.arange(n_nodes)
    for edges in edge_batches:
        roots = union_roots(roots, edges)
    if (roots != nodes).any():
        yield np.column_stack([roots, nodes])[roots != nodes]


def _find_split_points(keys: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the right child's start index for each node at ``depth`` beginning at ``starts``."""
    shift = _BITS - 1 - depth
    return np.searchsorted(keys, ((keys[starts] >> shift) | 1) << shift)
