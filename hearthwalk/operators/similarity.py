"""Top-k item-to-item similarity based on two-hop transition probabilities.

Enumerating all item pairs that share a client is quadratic in the maximum client degree. Pairs are
therefore generated from low-degree clients only, and the contributions of high-degree clients are
joined on afterwards. Any other pair is connected only through high-degree clients, so its
similarity is the inner product of two short vectors with one component per such client.

The top inner products are found by branch and bound over blocks of items, ordered by descending
total transition probability. The blocks are the leaves of a tree, and a subtree is pruned when its
upper bound cannot enter the query item's top k. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit

from hearthwalk.operators.graph import CLIENT_SIDE, ITEM_SIDE, WeightAxis
from hearthwalk.operators.joins import SaltedTable, lookup
from hearthwalk.operators.ordering import running_sum, top_k
from hearthwalk.sources.scratch import stage, stage_and_measure

# Clients connected to more items than this are treated as high-degree.
HIGH_DEGREE_THRESHOLD = 64
ITEMS_PER_BLOCK = 1024

# Similarities are compared at this precision so that summation order cannot affect the ranking.
RANKING_DECIMALS = 12

_CLIENT_BATCH_SIZE = 1024
_BRANCHING_FACTOR = 4


def top_k_similar_items(
    axis: WeightAxis,
    k: int,
    busy_degree: int = HIGH_DEGREE_THRESHOLD,
    block_homes: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each item's top ``k`` as (country, item_id, list_rank, other_item, similarity).

    Similarity is the probability of the two-hop transition item -> client -> other item.
    """
    transitions = stage(axis.transitions())
    item_arcs = transitions.filter(col("src_side") == ITEM_SIDE).selectExpr(
        "node AS home", "dst_node AS client", "chance AS reach"
    )
    choices = transitions.filter(col("src_side") == CLIENT_SIDE).selectExpr(
        "node AS client", "dst_node AS other", "chance"
    )
    items = axis.items().selectExpr("node AS home", "country", "item_id")
    high_degree_clients, metrics = stage_and_measure(
        choices.groupBy("client").count().filter(col("count") > busy_degree),
        clients=count("*"),
    )
    low_degree_arcs = lookup(choices, high_degree_clients, ["client"], "left_anti")
    pairs = _sum_path_probabilities(
        lookup(item_arcs, low_degree_arcs, ["client"]).filter("other <> home")
    )
    if metrics["clients"]:
        item_arcs = stage(
            lookup(item_arcs, high_degree_clients, ["client"], "left_semi")
        )
        choices = stage(lookup(choices, high_degree_clients, ["client"], "left_semi"))
        # If a pair is on both sides of the union, the first has its full similarity, so take max.
        pairs = (
            _add_high_degree_paths(stage(pairs), item_arcs, choices)
            .unionByName(
                _top_k_inner_products(item_arcs, choices, items, k, block_homes)
            )
            .groupBy("home", "other")
            .agg(F.max("similarity").alias("similarity"))
        )
    other_items = axis.items().selectExpr("node AS other", "item_id AS other_item")
    decoded = lookup(_top_k_pairs(pairs, k).join(items, "home"), other_items, ["other"])
    return decoded.select("country", "item_id", "list_rank", "other_item", "similarity")


def _add_high_degree_paths(
    pairs: DataFrame, item_arcs: DataFrame, choices: DataFrame
) -> DataFrame:
    """Add paths via high-degree clients to ``pairs``, expanding the endpoint with fewer arcs."""
    degrees = pairs.select("home", "other")
    for end, arcs in (("home", item_arcs), ("other", choices)):
        degrees = lookup(
            degrees, arcs.groupBy(end).agg(count("*").alias(f"at_{end}")), [end]
        )
    forward = lookup(degrees.filter("at_home <= at_other"), item_arcs, ["home"])
    backward = lookup(degrees.filter("at_home > at_other"), choices, ["other"])
    paths = lookup(forward, choices, ["client", "other"]).unionByName(
        lookup(backward, item_arcs, ["client", "home"])
    )
    partial_sums = pairs.unionByName(_sum_path_probabilities(paths))
    return partial_sums.groupBy("home", "other").agg(
        F.sum("similarity").alias("similarity")
    )


def _top_k_inner_products(
    item_arcs: DataFrame, choices: DataFrame, items: DataFrame, k: int, block_homes: int
) -> DataFrame:
    """Return (home, other, similarity) computed from high-degree clients only.

    The result includes each item's top ``k`` and may contain additional pairs.
    """
    strengths = choices.groupBy(col("other").alias("home")).agg(
        F.sum("chance").alias("strength")
    )
    strength_desc = [-coalesce("strength", lit(0.0)), "home"]
    scored = items.drop("item_id").join(strengths, "home", "left")
    ranked = running_sum(scored, ["country"], strength_desc, lit(1), "place")
    blocks = stage(
        ranked.selectExpr("home", "country", f"(place - 1) div {block_homes} AS block")
    )
    candidates = stage(
        lookup(choices, blocks.withColumnRenamed("home", "other"), ["other"])
    )
    bounds, metrics = stage_and_measure(
        candidates.groupBy("client", "country", "block").agg(
            F.max("chance").alias("peak"), F.min("other").alias("least_other")
        ),
        last_block=F.max("block"),
    )
    queries = stage(
        lookup(item_arcs, blocks.selectExpr("home", "block AS own_block"), ["home"])
    )

    # Search block 0 first: each item's k-th result is the pruning threshold for the other blocks.
    initial_requests = lookup(
        queries, bounds.filter("block = 0"), ["client"]
    ).withColumn("floor", lit(0))
    initial_pairs = stage(_search_blocks(initial_requests, candidates, k))
    if not metrics["last_block"]:
        return initial_pairs
    kth_best = _top_k_pairs(initial_pairs, k).filter(col("list_rank") == k)
    kth_best = kth_best.select(
        "home", _quantize_similarity(col("similarity")).alias("floor"), "other"
    )
    thresholds = queries.select("home").distinct().join(kth_best, "home", "left")
    salted = SaltedTable(queries, "home")
    unpruned = _find_candidate_blocks(
        thresholds, salted, bounds.filter("block > 0"), metrics["last_block"]
    )
    requests = lookup(
        salted.join(unpruned.fillna({"floor": 0})), bounds, ["client", "block"]
    )
    return initial_pairs.unionByName(
        _search_blocks(stage(requests.drop("other")), candidates, k)
    )


def _find_candidate_blocks(
    thresholds: DataFrame, queries: SaltedTable, bounds: DataFrame, last_block: int
) -> DataFrame:
    """Traverse the tree top-down to find the blocks that could improve each item's top k.

    ``floor`` is the similarity threshold and ``other`` its tie-breaker. Each tree node covers a
    range of blocks and holds each high-degree client's maximum probability over that range.
    """
    span = _BRANCHING_FACTOR
    while span <= last_block:
        span *= _BRANCHING_FACTOR
    frontier = thresholds.selectExpr("*", "0L AS block")
    children = expr(
        f"explode(sequence({_BRANCHING_FACTOR} * block, {_BRANCHING_FACTOR} * (block + 1) - 1))"
    )
    min_other = F.min("least_other").alias("least_other")
    while span := span // _BRANCHING_FACTOR:
        nodes = bounds.groupBy("client", expr(f"block div {span} AS block"))
        maxima = nodes.agg(F.max("peak").alias("peak"), min_other)
        frontier = stage(
            lookup(
                queries.join(frontier.withColumn("block", children)),
                maxima,
                ["client", "block"],
            )
            .groupBy(*frontier.columns)
            .agg(
                _quantize_similarity(expr("sum(reach * peak)")).alias("bound"),
                min_other,
            )
            .filter(
                "floor IS NULL OR bound > floor OR bound = floor AND least_other < other"
            )
            .select(*frontier.columns)
        )
    return frontier


def _search_blocks(requests: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs scoring at least ``floor`` per item and block in ``requests``."""

    def search_block(query_arcs: pa.Table, candidate_arcs: pa.Table) -> pa.Table:
        items, first_indices = np.unique(query_arcs["home"], return_index=True)
        others = np.unique(candidate_arcs["other"])
        clients = np.unique(candidate_arcs["client"])
        products = sum(
            _to_dense_matrix(query_arcs, "home", items, "reach", batch).T
            @ _to_dense_matrix(candidate_arcs, "other", others, "chance", batch)
            for batch in np.array_split(clients, 1 + len(clients) // _CLIENT_BATCH_SIZE)
        )
        rounded = np.floor(products * 10**RANKING_DECIMALS + 0.5)
        rounded[(items[:, None] == others) | (products == 0)] = -1
        top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
        thresholds = query_arcs["floor"].to_numpy()[first_indices, None]
        rows, ranks = np.nonzero(
            np.take_along_axis(rounded, top_indices, axis=1) >= thresholds
        )
        cols = top_indices[rows, ranks]
        return pa.table(
            {
                "home": items[rows],
                "other": others[cols],
                "similarity": products[rows, cols],
            }
        )

    group_cols = ["country", "own_block", "block"]
    request_keys = requests.select(*group_cols, "client").distinct()
    matched = lookup(request_keys, candidates.drop("country"), ["client", "block"])
    # Both sides derive from requests, so re-alias the columns to avoid ambiguous references.
    cogrouped = requests.groupBy(group_cols).cogroup(
        matched.toDF(*matched.columns).groupBy(group_cols)
    )
    return cogrouped.applyInArrow(
        search_block, "home bigint, other bigint, similarity double"
    )


def _to_dense_matrix(
    arcs: pa.Table, end: str, ends: np.ndarray, value: str, clients: np.ndarray
) -> np.ndarray:
    """Pivot the ``value`` column of ``arcs`` into a dense ``clients`` x ``ends`` matrix.

    Both arrays must be sorted. ``clients`` may be a subset, but ``ends`` must cover every endpoint.
    """
    arcs = arcs.filter(np.isin(arcs["client"], clients))
    matrix = np.zeros((len(clients), len(ends)))
    matrix[clients.searchsorted(arcs["client"]), ends.searchsorted(arcs[end])] = arcs[
        value
    ]
    return matrix


def _sum_path_probabilities(paths: DataFrame) -> DataFrame:
    return paths.groupBy("home", "other").agg(expr("sum(reach * chance) AS similarity"))


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    # Within a country, node ids follow item id order, so both break ties the same way.
    order = [_quantize_similarity(col("similarity")).desc(), "other"]
    return top_k(pairs, ["home"], order, k, "list_rank")


def _quantize_similarity(similarity: Column) -> Column:
    return floor(similarity * 10**RANKING_DECIMALS + 0.5)
