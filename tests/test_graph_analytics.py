"""Test graph diffusion, connected components and k-core against brute-force references."""

from collections import defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from hearthwalk.operators import connectivity
from hearthwalk.operators.components import bipartite_components
from hearthwalk.operators.graph import WeightAxis
from hearthwalk.operators.walks import decode_node_ids
from hearthwalk.plans import graph_sql, network
from tests.builders import make_df, hit, session, sessions
from tests.comparison import assert_rows, executed_plan, new_isolated_session, sql_rows
from tests.expectations import to_validated_lists, expected_visits, transition_matrices

PAIRS_SCHEMA = "client_id string, item_id string"

# A star graph with one high-weight edge, an attached chain, a separate component and zero-weight edges.
EDGE_CASE_SCORES = (
    {(f"u{n}", "hub"): 1000 for n in range(40)}
    | {
        ("u0", "hub"): 10**7,
        ("lone", "island"): 5,
        ("faded", "hub"): 0,
        ("u5", "forgotten"): 0,
    }
    | {(f"u{n}", f"i{n + step}"): 500 + n for n in range(39, 50) for step in (0, 1)}
)


def exact_pagerank(scores):
    clients, items, to_item, to_client = transition_matrices(scores)
    num_nodes = len(clients) + len(items)
    transitions = np.zeros((num_nodes, num_nodes))
    (
        transitions[: len(clients), len(clients) :],
        transitions[len(clients) :, : len(clients)],
    ) = (to_item, to_client)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(items, ranks[len(clients) :]))


def test_pagerank_is_computed_per_country(spark, medium_folder):
    scores_by_country = defaultdict(dict)
    for edge in sql_rows(medium_folder, graph_sql.SCORED_EDGES):
        scores_by_country[edge.country][edge.client_id, edge.item_id] = edge.score
    expected = {
        (country, item): rank
        for country, scores in scores_by_country.items()
        for item, rank in exact_pagerank(scores).items()
    }
    rows = network.item_pagerank(spark, medium_folder).collect()
    assert {row[:2]: row.pagerank for row in rows} == pytest.approx(expected, rel=0.005)


def assert_close_to_expectation(rows, expected):
    lists_by_client = to_validated_lists(rows, "expected_visits")
    assert set(lists_by_client) == set(expected)
    exact_visits = np.array([expected[row.client_id][row.item_id] for row in rows])
    assert exact_visits.min() > 0
    errors = np.abs([row.expected_visits for row in rows] - exact_visits)
    assert np.mean(errors <= 3 + 0.05 * exact_visits) >= 0.99
    for client, entries in lists_by_client.items():
        top_items = {entry.item_id for entry in entries}
        cutoff = (
            min(expected[client][item] for item in top_items)
            if len(top_items) == 25
            else 0
        )
        assert all(
            visits <= 7 + 1.11 * cutoff
            for item, visits in expected[client].items()
            if item not in top_items
        )


def make_large_country_graph(num_clients):
    """Generate edge scores linking each client to a few nearby item IDs, and some to a hub item."""
    rng, scores = Random(0), {}
    for client in range(num_clients):
        base_item = rng.randrange(num_clients // 10)
        items = [base_item + rng.randrange(12) for _ in range(rng.choice([1, 2, 5]))]
        for item in items + [-1] * (client % 9 == 0):
            scores[f"u{client}", f"i{item}"] = rng.randrange(900, 3000)
    return scores


@pytest.mark.parametrize("finishing_links", [0, 30, 10**6])
def test_connected_components_of_chain_star_and_isolated_pairs(spark, finishing_links):
    components = [
        [(f"c{n:03d}", f"c{n + step:03d}") for n in range(150) for step in (0, 1)],
        [(f"s{n}", "hub") for n in range(50)],
        *([(f"lone{n}", f"lone{n + 1}")] * 2 for n in range(5)),
    ]
    expected = []
    for component in components:
        clients, items = map(set, zip(*component))
        for side, ids in (("u", clients), ("i", items)):
            expected += [
                (side, node, min(clients), len(clients), len(items)) for node in ids
            ]
    edges_df = make_df(
        spark, [edge for component in components for edge in component], PAIRS_SCHEMA
    )
    assert_rows(
        bipartite_components(edges_df, max_finishing_links=finishing_links), expected
    )


def test_identities_link_transitively_through_valid_accounts_only(spark):
    accounts = {
        "a": ["x"],
        "b": ["x", "y"],
        "c": ["y", ""],
        "d": ["", "Not Applicable"],
        "x": ["a"],
    }
    session_rows = [
        session(c, hit(dimensions=[(2, value) for value in v]))
        for c, v in accounts.items()
    ]
    assert_rows(
        connectivity.identity_groups(sessions(spark, *session_rows, session("e"))),
        [(c, "a", 3, 2) for c in "abc"]
        + [("d", "d", 1, 0), ("e", "e", 1, 0), ("x", "x", 1, 1)],
    )


def test_k_core_matches_iterative_peeling(large):
    rng = Random(4)
    edges = {(f"u{rng.randrange(40)}", f"i{rng.randrange(40)}") for _ in range(160)}
    neighbors = defaultdict(set)
    for client, item in edges:
        neighbors[client].add(item)
        neighbors[item].add(client)
    core = set(neighbors)
    while low_degree_nodes := {
        node for node in core if len(neighbors[node] & core) < 3
    }:
        core -= low_degree_nodes
    assert 0 < len(core) < len(neighbors)
    expected = [
        (node[0], node, len(neighbors[node] & core), len(neighbors[node]))
        for node in core
    ]
    assert_rows(
        connectivity.compute_k_core(make_df(large, edges, PAIRS_SCHEMA)), expected
    )


def capture_staged_plans(monkeypatch, module):
    """Patch ``module.stage_and_measure`` to record each input's physical plan in the returned list."""
    plans, original = [], module.stage_and_measure

    def stage_and_measure_spy(df, /, **aggregates):
        plans.append(executed_plan(df))
        return original(df, **aggregates)

    monkeypatch.setattr(module, "stage_and_measure", stage_and_measure_spy)
    return plans


def test_k_core_avoids_sort_merge_join_when_peeling_few_nodes(spark, monkeypatch):
    plans = capture_staged_plans(monkeypatch, connectivity)
    edges = [(client, item) for client in "uvw" for item in "abc"]
    edges += [("x", "a"), ("x", "b"), ("x", "d")]
    core_df = connectivity.compute_k_core(
        make_df(new_isolated_session(spark, {}), edges, PAIRS_SCHEMA)
    )
    assert_rows(
        core_df.select("node_id", "core_degree"), [(node, 3) for node in "uvwabc"]
    )
    assert len(plans) > 2 and not any("SortMergeJoin" in plan for plan in plans)
