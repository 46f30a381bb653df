"""The weighted bipartite graph of clients and items.

Each country has its own graph, but all are stored in one table. The country is part of the node
key, so work is partitioned by node and a large country does not cause skew. A node is
(country, src_side, src), where the side is ``u`` for a client and ``i`` for an item. An *edge*
links a client and an item; an *arc* is one direction of an edge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from hearthwalk.operators.joins import lookup, lookup_bytes
from hearthwalk.operators.ordering import collect_in_order, collect_pages, running_sum
from hearthwalk.sources.scratch import stage, stage_and_measure

CLIENT_SIDE = "u"
ITEM_SIDE = "i"
NODE_KEY = ["country", "src_side", "src"]

# The axis is split at no more than twice this many country boundaries, for any country count.
_CUT_SHARES = 32


def other_side(side: Column) -> Column:
    """Return the opposite side of the bipartite graph."""
    return when(side == CLIENT_SIDE, ITEM_SIDE).otherwise(CLIENT_SIDE)


def to_directed_arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each (client_id, item_id) into two arcs (src_side, src, dst) with ``extra_cols``."""

    def make_arc(side: str, src: str, dst: str) -> Column:
        return struct(
            lit(side).alias("src_side"), col(src).alias("src"), col(dst).alias("dst")
        )

    arcs = array(
        make_arc(CLIENT_SIDE, "client_id", "item_id"),
        make_arc(ITEM_SIDE, "item_id", "client_id"),
    )
    return edges.select(*extra_cols, inline(arcs))


def node_totals(edges: DataFrame) -> DataFrame:
    """Return one row per node with its ``degree`` and ``total_score``."""
    arcs = to_directed_arcs(edges, "country", "score")
    return arcs.groupBy(*NODE_KEY).agg(
        count("*").alias("degree"), F.sum("score").alias("total_score")
    )


def fallback_arcs(edges: DataFrame) -> DataFrame:
    """Return each node's last zero-score arc in ``dst`` order, if it has one.

    If all of a node's scores have decayed to 0, this arc is given weight 1 so that a random walk
    never reaches a dead end.
    """
    zero_score_arcs = to_directed_arcs(edges.filter("score = 0"), "country")
    return zero_score_arcs.groupBy(*NODE_KEY).agg(F.max("dst").alias("dst"))


def cumulative_weights(arcs: DataFrame) -> DataFrame:
    """Add each arc's interval [``lo``, ``hi``) from its node's running score in ``dst`` order."""
    cumulative = running_sum(arcs, NODE_KEY, ["dst"], col("score"), "hi")
    return cumulative.withColumn("lo", col("hi") - col("score"))


def build_graph(edges: DataFrame) -> DataFrame:
    """Return every arc with its weight interval: (country, src_side, src, dst, lo, hi, total).

    A node's intervals partition [0, ``total``), so a uniform draw from that range samples a
    neighbour in proportion to its weight. Zero-weight arcs are kept with an empty interval.
    """
    edges = stage(edges.select("country", "client_id", "item_id", "score"))
    fallbacks = fallback_arcs(edges).withColumnRenamed("dst", "last_resort")
    nodes = node_totals(edges).join(fallbacks, NODE_KEY, "left")
    arcs = cumulative_weights(to_directed_arcs(edges, "country", "score"))
    return lookup(arcs, nodes, NODE_KEY).select(
        *NODE_KEY,
        "dst",
        "lo",
        expr("if(total_score = 0 AND dst = last_resort, 1, hi) AS hi"),
        greatest("total_score", lit(1)).alias("total"),
    )


def adjacency_pages(graph: DataFrame, page_size: int) -> DataFrame:
    """Return each node's ``neighbors`` and ``cumulative`` weights in pages of up to ``page_size``.

    Use this format for storage and serving: a high-degree node spans many rows, not one huge row.
    """
    pages = collect_pages(
        graph, NODE_KEY, ["dst"], struct("dst", "hi", "total"), page_size
    )
    return _to_adjacency_arrays(pages, "page")


def adjacency_lists(graph: DataFrame) -> DataFrame:
    """Return each node's full, ordered adjacency list in a single row.

    The largest list must fit in one row. No job depends on this view; use ``adjacency_pages``
    if node degrees are too high for it.
    """
    return _to_adjacency_arrays(
        collect_in_order(graph, NODE_KEY, ["dst"], struct("dst", "hi", "total"))
    )


def _to_adjacency_arrays(collected_arcs: DataFrame, *extra_cols: str) -> DataFrame:
    arcs = col("values")
    return collected_arcs.select(
        *NODE_KEY,
        *extra_cols,
        arcs["dst"].alias("neighbors"),
        arcs["hi"].alias("cumulative"),
        size(arcs).cast("long").alias("degree"),
        arcs[0]["total"].alias("total"),
    )


def country_summary(edges: DataFrame) -> DataFrame:
    """Return one row per country graph with its size, maximum degrees and top-scoring item."""
    nodes = (
        to_directed_arcs(edges, "country", "score", "prediction")
        .groupBy(*NODE_KEY)
        .agg(
            count("*").alias("degree"),
            count_if(col("prediction") > 0).alias("predicted"),
            F.sum("score").alias("score"),
        )
    )
    is_item = col("src_side") == ITEM_SIDE
    score_desc_key = struct((-col("score")).alias("lightness"), "src")
    return nodes.groupBy("country").agg(
        count_if(~is_item).alias("clients"),
        count_if(is_item).alias("items"),
        F.sum(when(is_item, col("degree"))).alias("edges"),
        F.sum(when(is_item, col("predicted"))).alias("predicted_edges"),
        F.sum(when(is_item, col("score"))).alias("total_score"),
        F.max(when(~is_item, col("degree"))).alias("max_client_degree"),
        F.max(when(is_item, col("degree"))).alias("max_item_degree"),
        F.min(when(is_item, score_desc_key))["src"].alias("top_item"),
    )


class AxisRange(NamedTuple):
    """A ``WeightAxis`` range aligned to country boundaries, so every walk stays within it."""

    start: int
    end: int
    arc_count: int


@dataclass(frozen=True)
class WeightAxis:
    """A global cumulative-weight index that maps arcs to consecutive integer intervals.

    An interval's length is the arc's weight. A node covers [``node``, ``node + total``), so its
    start offset also serves as its numeric id, and sampling a neighbour is a point lookup. A
    fallback arc sorts after its node's other arcs, so it falls within the node's range only if
    there are no others.

    Attributes:
        arcs: (country, src_side, src, dst, score, arc_start, arc_end).
        nodes: (country, src_side, src, node, total).
        arc_count: The number of arcs.
        client_count: The number of client nodes.
        length: The sum of all weights.
        item_bytes: The estimated size of the item nodes as a lookup table.
    """

    arcs: DataFrame
    nodes: DataFrame
    arc_count: int
    client_count: int
    length: int
    item_bytes: int

    @classmethod
    def of(cls, edges: DataFrame) -> WeightAxis:
        """Build the axis from scored ``edges``. Pass a staged table, as it is read repeatedly."""
        scored_arcs = to_directed_arcs(edges.filter("score > 0"), "country", "score")
        fallbacks = fallback_arcs(edges).withColumn("score", lit(0))
        order_by = [*NODE_KEY, col("score") == 0, "dst"]
        weight = greatest("score", lit(1))
        cumulative = running_sum(
            scored_arcs.unionByName(fallbacks), [], order_by, weight, "arc_end"
        )
        arcs, arc_stats = stage_and_measure(
            cumulative.withColumn("arc_start", col("arc_end") - weight),
            arcs=count("*"),
            length=F.max("arc_end"),
        )
        total = greatest(F.sum("score"), lit(1))
        nodes, node_stats = stage_and_measure(
            arcs.groupBy(*NODE_KEY).agg(
                F.min("arc_start").alias("node"), total.alias("total")
            ),
            clients=count_if(col("src_side") == CLIENT_SIDE),
            item_bytes=F.sum(when(col("src_side") == ITEM_SIDE, lookup_bytes("src"))),
        )
        length = arc_stats["length"] or 0
        item_bytes = node_stats["item_bytes"] or 0
        return cls(
            arcs, nodes, arc_stats["arcs"], node_stats["clients"], length, item_bytes
        )

    def clients(self) -> DataFrame:
        """Return the client nodes: (country, client_id, node, total)."""
        return self._side(CLIENT_SIDE, "client_id")

    def items(self) -> DataFrame:
        """Return the item nodes: (country, item_id, node, total)."""
        return self._side(ITEM_SIDE, "item_id")

    def origins(self, start_clients: DataFrame) -> DataFrame:
        """Return the client nodes that match ``start_clients`` on (client_id, country)."""
        return self.clients().join(start_clients, ["client_id", "country"], "left_semi")

    def arcs_with_targets(self) -> DataFrame:
        """Return the arcs with the ``dst_node`` and ``dst_total`` of their target nodes."""
        targets = self.nodes.select(
            "country",
            other_side(col("src_side")).alias("src_side"),
            col("src").alias("dst"),
            col("node").alias("dst_node"),
            col("total").alias("dst_total"),
        )
        return lookup(self.arcs, targets, ["country", "src_side", "dst"])

    def transitions(self) -> DataFrame:
        """Return each arc's transition probability: (src_side, node, total, dst_node, chance)."""
        probability = (col("arc_end") - col("arc_start")) / col("total")
        arcs = lookup(self.arcs_with_targets(), self.nodes, NODE_KEY).filter(
            "arc_start < node + total"
        )
        return arcs.select(
            "src_side", "node", "total", "dst_node", probability.alias("chance")
        )

    def stretches(self, fits: Callable[[AxisRange], bool]) -> list[AxisRange]:
        """Split the axis into a few ranges, each satisfying ``fits`` if its countries each do."""
        country_ranges = self.arcs.groupBy("country").agg(
            F.min("arc_start").alias("lo"),
            F.max("arc_end").alias("hi"),
            count("*").alias("arcs"),
        )
        bucket_size = self.arc_count // _CUT_SHARES + 1
        buckets = (
            running_sum(country_ranges, [], ["lo"], col("arcs"), "so_far")
            .groupBy(
                expr(f"(so_far - arcs) div {bucket_size}"),
                expr(f"so_far div {bucket_size}"),
            )
            .agg(F.min("lo"), F.max("hi"), F.sum("arcs"))
        )
        ranges: list[AxisRange] = []
        for bucket in sorted(AxisRange(*row[2:]) for row in buckets.collect()):
            if ranges:
                last = ranges[-1]
                merged = AxisRange(
                    last.start, bucket.end, last.arc_count + bucket.arc_count
                )
                if fits(merged) or not (fits(last) or fits(bucket)):
                    ranges[-1] = merged
                    continue
            ranges.append(bucket)
        return ranges

    def _side(self, side: str, id_col: str) -> DataFrame:
        side_nodes = self.nodes.filter(col("src_side") == side)
        return side_nodes.select("country", col("src").alias(id_col), "node", "total")
