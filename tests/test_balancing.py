"""Test capacity-constrained item allocation against a sequential greedy reference."""

import json
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from hearthwalk.operators.balancing import balanced_lists, share_out
from hearthwalk.operators.waves import ROWS_PER_WAVE_KEY
from tests.builders import CONFIG, make_df
from tests.comparison import assert_rows

COUNTS_SCHEMA = (
    "client_id string, item_id string, visits bigint, first_seen int, walk_rank int"
)


def allocate_greedily(candidates, per_client, per_item):
    client_counts, item_counts = Counter(), Counter()
    for row in candidates:
        if client_counts[row[0]] < per_client and item_counts[row[1]] < per_item:
            client_counts[row[0]] += 1
            item_counts[row[1]] += 1
            yield row, client_counts[row[0]]


@pytest.mark.parametrize("per_client, per_item", [(1, 1), (3, 2), (2, 9)])
def test_allocation_matches_sequential_greedy_reference(large, per_client, per_item):
    rng = Random(per_item)
    pairs = {
        (f"u{rng.randrange(40)}", f"i{int(25 * rng.random() ** 3)}") for _ in range(400)
    }
    candidates = [
        (*pair, priority)
        for priority, pair in enumerate(rng.sample(sorted(pairs), len(pairs)))
    ]
    candidates_df = make_df(
        large, candidates, "client_id string, item_id string, priority int"
    )
    expected = [row for row, _ in allocate_greedily(candidates, per_client, per_item)]
    assert_rows(share_out(candidates_df, per_client, per_item), expected)


def test_dropped_list_does_not_release_item_capacity(spark):
    counts = [
        ("t", "a", 9, 0, 1),
        ("u", "a", 8, 0, 1),
        ("u", "b", 5, 1, 2),
        ("u", "c", 2, 2, 3),
    ]
    counts += [("v", "a", 8, 0, 1), ("v", "b", 6, 1, 2), ("v", "c", 1, 2, 3)]
    lists_df = balanced_lists(
        make_df(spark, counts, COUNTS_SCHEMA), replace(CONFIG, top_k=2, min_items=2), 2
    )
    expected_for_u = [("u", 1, "a", 8, 1, 1), ("u", 2, "b", 5, 2, 2)]
    assert_rows(
        lists_df, [*expected_for_u, ("v", 1, "b", 6, 2, 2), ("v", 2, "c", 1, 3, 1)]
    )


def test_prunes_candidates_when_client_or_item_is_at_capacity(
    spark, configure, monkeypatch
):
    rng, batch_sizes = Random(3), []
    counts = [
        (f"u{client}", f"i{item}", int(9 * rng.random() ** 5) + 1, item, item + 1)
        for client in range(20)
        for item in range(30)
    ]

    def share_out_spy(candidates_df, *capacities):
        batch_sizes.append(candidates_df.count())
        return share_out(candidates_df, *capacities)

    configure(ROWS_PER_WAVE_KEY, 60)
    monkeypatch.setattr("hearthwalk.operators.balancing.share_out", share_out_spy)
    lists_df = balanced_lists(
        make_df(spark, counts, COUNTS_SCHEMA), replace(CONFIG, top_k=3, min_items=0), 2
    )
    allocations = allocate_greedily(
        sorted(counts, key=lambda row: (-row[2], row[3], *row[:2])), 3, 2
    )
    expected = [(row[0], rank, row[1]) for row, rank in allocations]
    assert_rows(lists_df.select("client_id", "list_rank", "item_id"), expected)
    assert len(batch_sizes) > 2 and sum(batch_sizes) < len(counts) / 3
