"""Connected components, computed in a number of iterations logarithmic in the graph size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from hearthwalk.operators.graph import CLIENT_SIDE, ITEM_SIDE, to_directed_arcs
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.scratch import stage, stage_and_measure

# Once contraction leaves at most this many edges (under 2 MB), a single task processes the rest.
MAX_LOCAL_EDGES = 100_000


def bipartite_components(
    edges: DataFrame,
    group_keys: Sequence[str] = (),
    max_finishing_links: int = MAX_LOCAL_EDGES,
) -> DataFrame:
    """Find the connected components of (client_id, item_id) ``edges``, grouped by ``group_keys``.

    Returns one row per node: the group keys, ``node_side``, ``node_id``, the component's minimum
    client id as ``component``, and its ``clients`` and ``items`` counts.
    """
    edges = stage(edges.select(*group_keys, "client_id", "item_id").distinct())
    endpoints = to_directed_arcs(edges, *group_keys).selectExpr(
        *group_keys, "src_side AS node_side", "src AS node_id"
    )
    nodes = stage(
        endpoints.distinct().withColumn("node", monotonically_increasing_id())
    )

    indexed_edges = edges
    for side, id_column, endpoint in (
        (CLIENT_SIDE, "client_id", "a"),
        (ITEM_SIDE, "item_id", "b"),
    ):
        id_mapping = nodes.filter(col("node_side") == side)
        id_mapping = id_mapping.selectExpr(
            *group_keys, f"node_id AS {id_column}", f"node AS {endpoint}"
        )
        indexed_edges = lookup(indexed_edges, id_mapping, [*group_keys, id_column])

    labels = connected_components(
        stage(indexed_edges.select("a", "b")), max_finishing_links
    )
    labelled = stage(nodes.join(labels, "node"))
    is_client = col("node_side") == CLIENT_SIDE
    component_stats = labelled.groupBy("level", "label").agg(
        F.min(when(is_client, col("node_id"))).alias("component"),
        count_if(is_client).alias("clients"),
        count_if(~is_client).alias("items"),
    )
    with_stats = lookup(labelled, component_stats, ["level", "label"])
    return with_stats.select(
        *group_keys, "node_side", "node_id", "component", "clients", "items"
    )


def connected_components(
    edges: DataFrame, max_finishing_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return (node, level, label) for integer edges (a, b); connected nodes share (level, label).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration permutes the
    node ids with a hash that is bijective on 64-bit integers, and merges every node into the
    minimum id in its neighbourhood. The graph shrinks by a constant fraction regardless of its
    shape, so a long chain takes no more iterations than a star. High-degree nodes are only used
    as keys of a ``min`` aggregation or a lookup join, which limits skew.
    """
    levels = []
    edge_count = float("inf")
    while edge_count > max_finishing_links:
        seed = lit(len(levels))
        min_hash = least(xxhash64(seed, "a"), xxhash64(seed, "b")).alias("least")
        endpoints = edges.select(explode(array("a", "b")).alias("node"), min_hash)
        leaders = stage(endpoints.groupBy("node").agg(F.min("least").alias("leader")))
        levels.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        contracted = edges.selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        edges, metrics = stage_and_measure(
            contracted.filter("a < b").distinct(), links=count("*")
        )
        edge_count = metrics["links"]

    labels = _label_remaining_components(edges).withColumn("level", lit(len(levels)))
    for level, leaders in reversed(list(enumerate(levels))):
        # A leader missing from the next level had no edges left, so it is a complete component.
        propagated = lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = propagated.selectExpr(
            "node",
            f"coalesce(level, {level}) AS level",
            "coalesce(label, leader) AS label",
        )
    return labels


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` into a copy of the union-find ``roots``; each root is its set's minimum."""
    roots = roots.copy()
    while (roots[edges[:, 0]] != roots[edges[:, 1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    """Compute (node, label) for the remaining edges in one task to avoid slow final iterations."""

    def label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = union_roots(np.arange(len(nodes)), endpoint_indices.reshape(-1, 2))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_nodes, "node bigint, label bigint")
