"""Item co-occurrence: audience overlap and association rules.

Both need the pairs of *members* that share enough *groups*, and in both a bot can create a group
containing most of the catalog. To handle this skew, each member's large groups are ranked by
descending size. If the smallest group that two members share has rank ``p`` for one of them, they
share at most ``p`` groups (positional filtering: Xiao, Wang, Lin and Yu, 2008). Members of a large
group are therefore bucketed by rank and required overlap, and only buckets that could reach the
threshold are paired. Otherwise, large groups are only probed. No pair is missed and all counts
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    struct,
)

from hearthwalk.operators.clickstream import CLICK, product_actions
from hearthwalk.operators.joins import SaltedTable, lookup
from hearthwalk.operators.ordering import running_sum
from hearthwalk.sources.scratch import stage, stage_and_measure

# Groups up to this size are self-joined to generate all member pairs.
MAX_SMALL_GROUP_SIZE = 64

# Prevents floating-point error from rounding up a threshold such as 0.3 * 10.
_EPSILON = 1e-9
_ROWS_PER_SALT = 4 * MAX_SMALL_GROUP_SIZE


def shared_audiences(
    pairs: DataFrame,
    min_clients: int = 5,
    min_jaccard: float = 0.3,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return (item_a, item_b, shared_clients, jaccard) for items clicked by similar client sets.

    ``pairs`` must be distinct (client_id, item_id) rows. Both items need at least ``min_clients``.
    """
    pairs = stage(pairs.selectExpr("item_id AS member", "client_id AS group"))
    audience_sizes = pairs.groupBy("member").agg(count("*").alias("clients"))
    audience_sizes = stage(audience_sizes.filter(col("clients") >= min_clients))
    min_overlap = (
        2 * min_jaccard / (1 + min_jaccard) * col("clients") - _EPSILON
    ).alias("needed")

    memberships = lookup(
        pairs, audience_sizes.select("member", min_overlap), ["member"]
    )
    overlaps = (
        generate_candidate_pairs(memberships, small_group)
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )
    for side in ("a", "b"):
        overlaps = lookup(
            overlaps, audience_sizes.toDF(side, f"clients_{side}"), [side]
        )
    return overlaps.selectExpr(
        "a AS item_a",
        "b AS item_b",
        "shared AS shared_clients",
        "shared / (clients_a + clients_b - shared) AS jaccard",
    ).filter(col("jaccard") >= min_jaccard)


def click_baskets(sessions: DataFrame) -> DataFrame:
    """Return distinct (basket, item_id) clicks, with one basket per client visit."""
    basket = struct("client_id", "visit_id").alias("basket")
    return product_actions(sessions, CLICK).select(basket, "item_id").distinct()


def association_rules(
    baskets: DataFrame,
    min_baskets: int = 5,
    min_confidence: float = 0.2,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Mine rules with one or two antecedent items, with ``baskets``, ``confidence`` and ``lift``.

    A triple is counted only if all three of its pairs are frequent (Apriori pruning), by probing
    the baskets of its two rarest items for the third. Baskets are never expanded into all triples.
    """
    baskets = stage(baskets.selectExpr("item_id AS member", "basket AS group"))
    min_overlap = lit(min_baskets).alias("needed")

    def find_frequent(occurrences: DataFrame, *keys: str) -> DataFrame:
        support_counts = occurrences.groupBy(*keys).agg(count("*").alias("baskets"))
        return support_counts.filter(col("baskets") >= min_baskets)

    frequent_items = stage(find_frequent(baskets, "member"))
    memberships = lookup(baskets, frequent_items, ["member"], "left_semi").select(
        "*", min_overlap
    )
    cooccurrences = stage(generate_candidate_pairs(memberships, small_group))
    frequent_pairs = stage(find_frequent(cooccurrences, "a", "b"))
    probes = SaltedTable(
        stage(_triangles(frequent_pairs, frequent_items)), "pair", _ROWS_PER_SALT
    ).join(cooccurrences.selectExpr("array(a, b) AS pair", "group"))
    frequent_triples = find_frequent(
        lookup(probes, baskets, ["member", "group"], "left_semi"), "pair", "member"
    )

    pair_itemsets = frequent_pairs.selectExpr("array(a, b) AS homes", "baskets")
    antecedents = pair_itemsets.union(
        frequent_items.selectExpr("array(member)", "baskets")
    )
    rules = (
        pair_itemsets.union(
            frequent_triples.selectExpr(
                "array_sort(array_append(pair, member))", "baskets"
            )
        )
        .withColumn("consequent", explode("homes"))
        .withColumn("antecedent", expr("array_remove(homes, consequent)"))
    )
    rules = lookup(
        rules, antecedents.toDF("antecedent", "with_antecedent"), ["antecedent"]
    )
    rules = lookup(
        rules, frequent_items.toDF("consequent", "with_consequent"), ["consequent"]
    )
    total_baskets = baskets.agg(count_distinct("group")).scalar()
    confidence = col("baskets") / col("with_antecedent")
    return rules.filter(confidence >= min_confidence).select(
        get("antecedent", 0).alias("first_item"),
        get("antecedent", 1).alias("second_item"),
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence / (col("with_consequent") / total_baskets)).alias("lift"),
    )


def generate_candidate_pairs(
    memberships: DataFrame, small_group: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return (a, b, group) with ``a < b`` from distinct (member, group, needed) ``memberships``.

    A pair whose overlap is at least the mean of its members' ``needed`` values is returned with
    all of its shared groups. Other pairs may appear with only some of their groups, or not at all.
    """
    memberships, membership_stats = stage_and_measure(
        memberships, most=ceil(F.max("needed"))
    )
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    large_groups, group_stats = stage_and_measure(
        group_sizes.filter(col("size") > small_group), groups=count("*")
    )
    if not group_stats["groups"]:
        return _pair_within_groups(memberships)

    small_group_pairs = stage(
        _pair_within_groups(lookup(memberships, large_groups, ["group"], "left_anti"))
    )
    large_group_rows = lookup(memberships, large_groups, ["group"])
    size_desc = [-col("size"), "group"]
    large_group_rows = stage(
        running_sum(large_group_rows, ["member"], size_desc, lit(1), "place")
    )

    candidates = (
        small_group_pairs.selectExpr("a", "b", "1 AS met")
        .union(
            _prefix_filtered_pairs(
                large_group_rows, membership_stats["most"]
            ).selectExpr("a", "b", "0")
        )
        .groupBy("a", "b")
        .agg(F.sum("met").alias("met"))
    )
    large_group_counts = large_group_rows.groupBy("member", "needed").count()
    for side in "ab":
        candidates = lookup(
            candidates,
            large_group_counts.toDF(side, f"needed_{side}", f"large_{side}"),
            [side],
        )
    candidates = stage(
        candidates.filter(
            "2 * (met + least(large_a, large_b)) >= needed_a + needed_b"
        ).selectExpr("a", "b", "if(large_a <= large_b, a, b) AS member")
    )
    member_groups = large_group_rows.select("member", "group")
    probes = lookup(candidates, member_groups, ["member"]).selectExpr(
        "a", "b", "group", "if(member = a, b, a) AS member"
    )
    large_group_pairs = lookup(probes, member_groups, ["member", "group"], "left_semi")
    return small_group_pairs.unionByName(large_group_pairs.drop("member"))


def _pair_within_groups(memberships: DataFrame) -> DataFrame:
    """Self-join small groups to return (a, b, group) for every pair of members."""
    left, right = (
        memberships.selectExpr(f"member AS {side}", "group") for side in "ab"
    )
    return left.join(right, "group").filter("a < b").select("a", "b", "group")


def _prefix_filtered_pairs(
    large_group_rows: DataFrame, max_required_overlap: int
) -> DataFrame:
    """Return pairs (a, b) that could reach the required overlap in a large group and larger ones."""
    bucket_expr = (
        f"struct(group, needed, least(place, {max_required_overlap}) AS place) AS kind"
    )
    members = stage(
        large_group_rows.filter("2 * place > needed").selectExpr("member", bucket_expr)
    )
    buckets = stage(members.select("kind.group", "kind").distinct())
    bucket_pairs = (
        SaltedTable(buckets, "group", _ROWS_PER_SALT)
        .join(buckets.toDF("group", "other"))
        .filter("2 * least(kind.place, other.place) >= kind.needed + other.needed")
    )
    candidates = lookup(members, bucket_pairs, ["kind"]).selectExpr(
        "member AS b", "other AS kind"
    )
    return (
        SaltedTable(members.toDF("a", "kind"), "kind", _ROWS_PER_SALT)
        .join(candidates)
        .filter("a < b")
    )


def _triangles(frequent_pairs: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Return the triangles in ``frequent_pairs`` as (pair, member), most frequent item last.

    Edges are directed from the rarer item to the more frequent one, which avoids enumerating all
    neighbour pairs of a high-degree node.
    """
    for side in "ab":
        rank = struct("baskets", "member").alias(f"rank_{side}")
        frequent_pairs = lookup(
            frequent_pairs,
            frequent_items.select(col("member").alias(side), rank),
            [side],
        )
    arcs = stage(
        frequent_pairs.selectExpr(
            "least(rank_a, rank_b) AS x", "greatest(rank_a, rank_b) AS y"
        )
    )
    wedges = (
        SaltedTable(arcs, "x", _ROWS_PER_SALT).join(arcs.toDF("x", "z")).filter("y < z")
    )
    return lookup(wedges, arcs.toDF("y", "z"), ["y", "z"], "left_semi").selectExpr(
        "array_sort(array(x.member, y.member)) AS pair", "z.member"
    )
