"""Tests that pruned similarity searches match a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from hearthwalk.operators import overlap, similarity
from hearthwalk.operators.features import ITEM_FEATURES
from hearthwalk.operators.graph import WeightAxis
from hearthwalk.operators.lookalikes import find_nearest_items
from hearthwalk.operators.similarity import top_k_similar_items
from tests.builders import edges, make_df
from tests.comparison import assert_rows, staging_at_most
from tests.expectations import transition_matrices


def make_browsing_pairs(seed, clients=60, items=40, robots=3):
    """Generate (client, item) pairs where clients view a few adjacent items and bots view most."""
    rng = Random(seed)
    pairs = set()
    for client in range(clients):
        cluster_start = rng.randrange(0, items, 8)
        pairs |= {
            (f"u{client}", f"i{cluster_start + rng.randrange(6):02d}") for _ in range(4)
        }
    for bot in range(robots):
        pairs |= {
            (f"robot{bot}", f"i{n:02d}") for n in range(items) if rng.random() < 0.7
        }
    return sorted(pairs)


def reference_next_homes(scores, k):
    _, items, to_item, to_client = transition_matrices(scores)
    expected = []
    for item, probs in zip(items, (to_client @ to_item).tolist()):
        candidates = [
            (other, prob)
            for other, prob in zip(items, probs)
            if other != item and prob > 0
        ]
        candidates.sort(key=lambda entry: (-round(entry[1], 12), entry[0]))
        expected += [
            ("NL", item, rank, *entry) for rank, entry in enumerate(candidates[:k], 1)
        ]
    return expected


def make_crawler_pairs(num_items, robots):
    """Generate (client, item) pairs linking each item to every bot and five single-item clients."""
    client_templates = [
        *(f"robot{n}" for n in range(robots)),
        *(f"u{n}-{{}}" for n in range(5)),
    ]
    return [
        (template.format(n), f"i{n:04d}")
        for n in range(num_items)
        for template in client_templates
    ]


@pytest.mark.parametrize(
    "weights", [[1000], [0, 1, 950, 951, 3000]], ids=["all tied", "mixed"]
)
def test_similar_items_are_exact_when_high_degree_clients_skip_pair_generation(
    spark, weights
):
    rng = Random(0)
    scores = {
        pair: rng.choice(weights)
        for pair in make_browsing_pairs(1, clients=12, robots=2)
    }
    actual_df = top_k_similar_items(
        WeightAxis.of(edges(spark, scores)), 3, busy_degree=3, block_homes=7
    )
    assert_rows(actual_df, reference_next_homes(scores, 3))


@pytest.mark.parametrize("robots", [3, 12])
def test_similar_items_avoid_staging_all_pairs_with_bot_traffic(spark, robots):
    rng = Random(0)
    scores = {
        pair: rng.randrange(900, 3000) for pair in make_crawler_pairs(1200, robots)
    }
    with staging_at_most(spark, 2 * len(scores)):
        actual = top_k_similar_items(WeightAxis.of(edges(spark, scores)), 5).collect()
    assert_rows(actual, reference_next_homes(scores, 5))


def test_join_output_grows_roughly_linearly_with_bot_degree(spark, monkeypatch):
    original_lookup = similarity.lookup
    joins_by_size = {200: [], 1600: []}
    for num_items, results in joins_by_size.items():

        def lookup_spy(*args, results=results):
            results.append(original_lookup(*args))
            return results[-1]

        monkeypatch.setattr(similarity, "lookup", lookup_spy)
        rng = Random(0)
        scores = {
            pair: rng.randrange(900, 3000)
            for pair in make_crawler_pairs(num_items, robots=1)
        }
        actual_df = top_k_similar_items(
            WeightAxis.of(edges(spark, scores)), 5, block_homes=8
        )
        assert_rows(actual_df, reference_next_homes(scores, 5))
    small_count, large_count = (
        sum(df.count() for df in results) for results in joins_by_size.values()
    )
    # Cross joining the items with the 200 blocks would alone produce 320,000 rows.
    assert large_count < 9 * small_count and large_count < 30 * 1600


def test_shared_audiences_avoid_staging_all_pairs_with_bot_traffic(spark):
    pairs = [
        *make_crawler_pairs(2000, robots=3),
        *((f"u{n}-7", "i0008") for n in range(2)),
    ]
    with staging_at_most(spark, len(pairs)):
        actual_df = overlap.shared_audiences(
            make_df(spark, pairs, "client_id string, item_id string")
        )
        assert_rows(actual_df, [("i0007", "i0008", 5, 5 / 13)])


@pytest.mark.parametrize("max_stragglers", [4, 1000])
def test_nearest_items_handle_ties_outliers_and_small_countries(spark, max_stragglers):
    rng = Random(2)
    points = [
        tuple(rng.randrange(size) for size in (14, 5, 6, 2, 2, 2)) for _ in range(120)
    ]
    points += [points[0]] * 30 + [(999_999_999,) * 6, (-999_999_999, 0, 0, 0, 0, 0)]
    item_rows = [("FR", f"h{n}", *point) for n, point in enumerate(points)]
    item_rows += [
        ("NL", "h1", *points[1]),
        ("NL", "far", *points[-1]),
        ("LU", "alone", *points[2]),
    ]
    expected = []
    for country, item, *query_point in item_rows:
        candidates = sorted(
            (sum(abs(a - b) for a, b in zip(query_point, point)), other)
            for other_country, other, *point in item_rows
            if other_country == country and other != item
        )
        expected += [
            (country, item, rank, other, distance)
            for rank, (distance, other) in enumerate(candidates[:5], 1)
        ]
    schema = "country string, item_id string, " + ", ".join(
        f"{name} int" for name in ITEM_FEATURES
    )
    assert_rows(
        find_nearest_items(make_df(spark, item_rows, schema), 5, max_stragglers),
        expected,
    )


@pytest.mark.parametrize("small_group", [2, 6])
def test_shared_audiences_include_high_degree_clients(spark, small_group):
    pairs = make_browsing_pairs(3)
    audiences = defaultdict(set)
    for client, item in pairs:
        audiences[item].add(client)
    expected = []
    for (a, clients_a), (b, clients_b) in combinations(sorted(audiences.items()), 2):
        if (
            min(len(clients_a), len(clients_b)) >= 5
            and len(clients_a & clients_b) / len(clients_a | clients_b) >= 0.3
        ):
            expected.append(
                (
                    a,
                    b,
                    len(clients_a & clients_b),
                    len(clients_a & clients_b) / len(clients_a | clients_b),
                )
            )
    assert expected
    clicks_df = make_df(spark, pairs, "client_id string, item_id string")
    assert_rows(overlap.shared_audiences(clicks_df, small_group=small_group), expected)


def test_association_rules_do_not_truncate_large_baskets(spark):
    basket_items = make_browsing_pairs(4, robots=6)
    baskets = defaultdict(list)
    for basket, item in basket_items:
        baskets[basket].append(item)
    support = Counter(
        itemset
        for items in baskets.values()
        for n in (1, 2, 3)
        for itemset in combinations(items, n)
    )
    expected = []
    for itemset, count in support.items():
        for consequent in itemset:
            antecedent = tuple(item_id for item_id in itemset if item_id != consequent)
            if (
                antecedent
                and count >= 5
                and (confidence := count / support[antecedent]) >= 0.2
            ):
                lift = confidence * len(baskets) / support[consequent,]
                expected.append(
                    (*(*antecedent, None)[:2], consequent, count, confidence, lift)
                )
    rules_df = overlap.association_rules(
        make_df(spark, basket_items, "basket string, item_id string"), small_group=3
    )
    assert_rows(rules_df, expected)


def test_groups_containing_all_members_add_no_candidate_pairs(spark):
    members_df = spark.range(20_000).withColumnRenamed("id", "member")
    group_col = explode(array(lit(-1), lit(-2), floor(col("member") / 2)))
    memberships_df = members_df.select(
        "member", group_col.alias("group"), lit(3).alias("needed")
    )
    assert overlap.generate_candidate_pairs(memberships_df).count() == 10_000 * 3
