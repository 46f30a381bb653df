"""Tests for graph construction, random walks and the resulting recommendations."""

import hashlib
from dataclasses import replace
from random import Random

import pytest
from hearthwalk.operators import graph, walks
from hearthwalk.operators.recommend import recommend, walk_starts
from hearthwalk.plans import graph_sql
from tests.builders import CONFIG, edges
from tests.comparison import assert_rows, executed_plan, sql_rows

NO_MIN_ITEMS_CONFIG = replace(CONFIG, min_items=0)


def make_random_scores(seed):
    """Generate edge weights from 0 to 50,000 for a graph with a hub item and a bot client."""
    rng = Random(seed)
    pairs = [(f"u{rng.randrange(15)}", f"i{rng.randrange(30)}") for _ in range(60)]
    pairs += [("u0", f"i{n}") for n in range(30)] + [(f"u{n}", "i0") for n in range(15)]
    return {pair: rng.choice([0, 1, 900, 1000, 2000, 50_000]) for pair in pairs}


def test_weight_intervals_are_contiguous_and_zero_weight_node_uses_last_neighbour(
    large,
):
    scores = {("u", "a"): 3, ("u", "b"): 0, ("u", "c"): 2, ("z", "a"): 0, ("z", "b"): 0}
    graph_df = graph.build_graph(edges(large, scores)).select(
        "src", "dst", "lo", "hi", "total"
    )
    client_edges = [("u", "a", 0, 3, 5), ("u", "b", 3, 3, 5), ("u", "c", 3, 5, 5)]
    client_edges += [("z", "a", 0, 0, 1), ("z", "b", 0, 1, 1)]
    item_edges = [("a", "u", 0, 3, 3), ("a", "z", 3, 3, 3), ("c", "u", 0, 2, 2)]
    item_edges += [("b", "u", 0, 0, 1), ("b", "z", 0, 1, 1)]
    assert_rows(graph_df, client_edges + item_edges)


def test_walks_depend_on_seed_but_not_partitioning_or_join_strategy(spark, large):
    edges_df = edges(spark, make_random_scores(2))
    broadcast_rows = recommend(edges_df, None, CONFIG).collect()
    assert sorted(
        recommend(edges_df, None, replace(CONFIG, seed=7)).collect()
    ) != sorted(broadcast_rows)
    assert_rows(
        recommend(edges(large, make_random_scores(2)).repartition(5), None, CONFIG),
        broadcast_rows,
    )


def test_visit_counts_converge_to_expected_values(spark):
    scores = {("u1", "a"): 3, ("u1", "b"): 1, ("u2", "b"): 1, ("u2", "c"): 1}
    recommendations_df = recommend(
        edges(spark, scores),
        None,
        replace(NO_MIN_ITEMS_CONFIG, walks_per_client=60_000),
    )
    visits_per_300_walks = {
        row.item_id: row.visits / 200
        for row in recommendations_df.filter("client_id = 'u1'").collect()
    }
    assert visits_per_300_walks == pytest.approx(
        {"a": 1698.18, "b": 933.94, "c": 367.88}, abs=10
    )
    assert sum(visits_per_300_walks.values()) == pytest.approx(3000)


def test_recommendation_lists_contain_10_to_25_items(spark):
    scores = {
        (f"u{size}", f"{size}-{n}"): 1000 for size in (9, 10, 26) for n in range(size)
    }
    item_counts_df = (
        recommend(edges(spark, scores), None, CONFIG).groupBy("client_id").count()
    )
    assert_rows(item_counts_df, [("u10", 10), ("u26", 25)])


@pytest.mark.parametrize(
    "joins, hop, hops_since_staging, shuffles_to_rank",
    [
        ("broadcast", "BroadcastHashJoin [slot", 19, 0),
        ("shuffled", "ShuffledHashJoin [slot", 19 % walks.HOPS_PER_STAGE, 1),
    ],
)
def test_each_hop_uses_one_hash_join(
    engines, joins, hop, hops_since_staging, shuffles_to_rank
):
    edges_df = edges(engines[joins], make_random_scores(3))
    paths_df = walks.random_walks(
        graph.WeightAxis.of(edges_df), walk_starts(edges_df, None), CONFIG
    )
    plan = executed_plan(walks.top_k_items(walks.visit_counts(paths_df), 25))
    assert plan.count(hop) == hops_since_staging
    assert plan[: plan.index(hop)].count("Exchange") == shuffles_to_rank


def build_start_nodes_sql(edges_sql):
    country_affinity_sql = (
        f"FROM ({edges_sql}) SELECT client_id, country, sum(affinity) AS affinity"
    )
    return graph_sql.dominant_country_sql(f"{country_affinity_sql} GROUP BY ALL")


def query_client_item_pairs(folder, sql):
    return {(row.client_id, row.item_id) for row in sql_rows(folder, sql)}
