"""Exact Shapley values of a tree model's margin, against an all-zero baseline.

There is no need to enumerate all 1024 feature subsets. A leaf is defined by one interval per
feature. For a given row, the leaf is reached if the subset includes every feature where only the
row's value is in bounds and excludes every feature where only 0 is. This game has a closed-form
Shapley value, and the values are additive across leaves (Lundberg et al., 2020).
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, count, inline, lit

from hearthwalk.models.trees import LEAF, assemble_features
from hearthwalk.models.vectors import to_lists, to_matrix
from hearthwalk.operators.features import FEATURES
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.scratch import stage, stage_and_measure

# Approximate nodes per group of whole trees. A task explains one block of vectors with one group.
GROUP_NODES = 20_000

_BLOCK_VECTORS = 2000
_CELLS_PER_BATCH = 50_000


def feature_contributions(
    df: DataFrame, nodes_df: DataFrame, nodes_per_group: int = GROUP_NODES
) -> DataFrame:
    """Explode each row's ``FEATURES`` into ten rows of (feature, feature_value, contribution).

    Contributions are additive across trees, so a model of any size can be explained in tree groups.
    """
    passthrough_cols = [name for name in df.columns if name not in FEATURES]
    df = stage(df.select(*passthrough_cols, assemble_features().alias("vector")))
    vectors_df, metrics = stage_and_measure(
        df.select("vector").distinct(), vectors=count("*")
    )
    n_blocks = max(1, ceil(metrics["vectors"] / _BLOCK_VECTORS))
    n_groups = max(1, ceil(nodes_df.count() / nodes_per_group))

    def group_by_tile(input_df: DataFrame, block: str, group: str) -> GroupedData:
        # A (block, group) tile is small but compute-heavy, so Spark must not coalesce partitions.
        keyed_df = input_df.selectExpr("*", f"{block} AS block", f"{group} AS group")
        return keyed_df.repartition(n_blocks * n_groups, "block", "group").groupBy(
            "block", "group"
        )

    all_blocks, all_groups = (
        f"explode(sequence(0L, {n - 1}))" for n in (n_blocks, n_groups)
    )
    partials_df = (
        group_by_tile(vectors_df, f"pmod(xxhash64(vector), {n_blocks})", all_groups)
        .cogroup(
            group_by_tile(nodes_df, all_blocks, f"pmod(xxhash64(tree_id), {n_groups})")
        )
        .applyInArrow(_explain_block, "vector array<int>, part array<double>")
    )
    sums = array(*[F.sum(col("part")[index]) for index in range(len(FEATURES))])
    contributions_df = stage(
        partials_df.groupBy("vector").agg(sums.alias("contribution"))
    )
    per_feature = arrays_zip(
        lit(list(FEATURES)).alias("feature"),
        col("vector").alias("feature_value"),
        "contribution",
    )
    return lookup(df, contributions_df, ["vector"]).select(
        *passthrough_cols, inline(per_feature)
    )


def _explain_block(block: pa.Table, group: pa.Table) -> pa.Table:
    """Compute one tree group's feature contributions for each vector in ``block``."""
    lower, upper, values = _compute_leaf_bounds(
        {node["node_id"]: Row(**node) for node in group.to_pylist()}
    )
    zero_in_bounds = (lower <= 0) & (0 < upper)
    weights = _shapley_weights()

    def compute_contributions(vectors: np.ndarray) -> np.ndarray:
        """Return a (rows, features) array. Intermediates have shape (features, rows, leaves)."""
        feature_values = np.ascontiguousarray(vectors.T, dtype=float)[:, :, None]
        in_bounds = (lower <= feature_values) & (feature_values < upper)
        required = in_bounds & ~zero_in_bounds
        excluded = zero_in_bounds & ~in_bounds
        reachable = values * (in_bounds | zero_in_bounds).all(axis=0)
        n_required = required.sum(0, dtype="uint8")
        n_excluded = excluded.sum(0, dtype="uint8")
        gains = np.einsum(
            "rl,frl->rf", reachable * weights[n_required, n_excluded], required
        )
        losses = np.einsum(
            "rl,frl->rf", reachable * weights[n_excluded, n_required], excluded
        )
        return gains - losses

    vectors = to_matrix(block["vector"].combine_chunks())
    batch_size = max(1, _CELLS_PER_BATCH // max(1, len(values)))
    batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
    partials = to_lists(
        np.concatenate([compute_contributions(batch) for batch in batches])
    )
    return pa.table({"vector": block["vector"], "part": partials})


def _compute_leaf_bounds(
    nodes: Mapping[int, Row],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lower and exclusive upper bounds, shaped (features, 1, leaves), and leaf values."""
    n_features = len(FEATURES)
    unbounded = (np.full(n_features, -np.inf), np.full(n_features, np.inf))
    stack = [
        (node, *unbounded) for _, node in sorted(nodes.items()) if node.node_depth == 0
    ]
    lowers, uppers, values = [], [], []
    while stack:
        node, lower, upper = stack.pop()
        if node.feature_index == LEAF:
            lowers.append(lower)
            uppers.append(upper)
            values.append(node.node_value)
            continue
        is_split_feature = np.arange(n_features) == node.feature_index
        yes_upper = np.where(
            is_split_feature, np.minimum(upper, node.node_value), upper
        )
        no_lower = np.where(is_split_feature, np.maximum(lower, node.node_value), lower)
        stack += [
            (nodes[node.yes_id], lower, yes_upper),
            (nodes[node.no_id], no_lower, upper),
        ]
    lower, upper = (
        np.reshape(bounds, (-1, 1, n_features)).T.copy() for bounds in (lowers, uppers)
    )
    return lower, upper, np.array(values)


def _shapley_weights() -> np.ndarray:
    """Return the table of Shapley weights.

    Entry ``[a, b]`` is the probability that, in a random permutation, a feature comes last among
    ``a`` features but before ``b`` others.
    """
    size = len(FEATURES) + 1
    weights = np.zeros((size, size))
    for a in range(1, size):
        for b in range(size):
            weights[a, b] = factorial(a - 1) * factorial(b) / factorial(a + b)
    return weights
