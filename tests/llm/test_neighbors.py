"""Test vantage-point tree search against brute-force nearest neighbor search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hearthwalk.llm import queries
from hearthwalk.llm.neighbors import (
    RELAXATION,
    NeighborIndex,
    measure_recall,
    find_nearest_neighbors,
)
from hearthwalk.llm.shard_directory import IndexSizes, cogroup_in_blocks
from hearthwalk.llm.vantage_tree import VantageTree
from tests.comparison import assert_rows
from tests.llm.corpus import sample_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def reference_neighbors(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-math.fsum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def measure_recall_and_comparison_ratio(vectors, relaxation):
    ids = np.arange(len(vectors))
    tree = VantageTree(ids, vectors)
    query_ids = ids[::20]
    query_indices, neighbor_ids, _ = tree.search(
        query_ids, vectors[query_ids], 20, relaxation
    )
    scores = np.where(
        query_ids[:, None] == ids, -np.inf, vectors[query_ids] @ vectors.T
    )
    hits = scores[query_indices, neighbor_ids] >= np.sort(scores)[query_indices, -20]
    return hits.sum() / (20 * len(query_ids)), tree.comparisons / scores.size


@pytest.mark.parametrize("width", [2, 6, 16, 64])
@pytest.mark.parametrize("unit_length", [False, True])
def test_unrelaxed_search_is_exact_and_default_has_high_recall(width, unit_length):
    vectors = np.random.default_rng(width).normal(size=(4000, width))
    if unit_length:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact, default, aggressive = (
        measure_recall_and_comparison_ratio(vectors, factor)
        for factor in (1, RELAXATION, 12)
    )
    assert exact[0] == 1 and default[0] >= 0.95
    assert (
        aggressive[1]
        < default[1]
        <= exact[1]
        <= (0.3 if width == 2 and unit_length else 1)
    )


@pytest.mark.parametrize("width", [2, 6, 64])
@pytest.mark.parametrize("factors", [[10], [12], [100], [10, 30, 100]])
def test_recall_is_robust_to_large_norm_outliers(width, factors):
    vectors = np.random.default_rng(width).normal(size=(4000, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[: len(factors)] *= np.array(factors)[:, None]
    assert measure_recall_and_comparison_ratio(vectors, 1)[0] == 1
    assert measure_recall_and_comparison_ratio(vectors, RELAXATION)[0] >= 0.95


def test_finds_neighbors_in_tight_clusters_with_different_norms():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 32)) * np.arange(1, 9)[:, None]
    vectors = centroids[rng.integers(8, size=4000)] + 0.003 * rng.normal(
        size=(4000, 32)
    )
    assert measure_recall_and_comparison_ratio(vectors, RELAXATION)[0] >= 0.95


def test_handles_ties_duplicates_and_invalid_rows(large):
    grid = np.random.default_rng(0).integers(-2, 3, size=(700, 3)).astype(float)
    valid_rows = [(n, vector.tolist()) for n, vector in enumerate(grid) if vector.any()]
    valid_rows += [(1000 + n, [2.0, 2.0, 2.0]) for n in range(300)]
    valid_rows += [
        (-20, [1.0, 2.0]),
        (-21, [-3.0, 1.0]),
        (-40, [1.0]),
        (20, [9.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [9.0, None, 9.0],
        [math.nan] * 3,
        [math.inf, 1.0, 1.0],
    ]
    rows = (
        valid_rows
        + valid_rows[:50]
        + [(2000, vector) for vector in invalid_vectors]
        + [(None, [9.0] * 3)]
    )
    vectors = table(large, rows, VECTORS_SCHEMA)
    actual = find_nearest_neighbors(
        vectors, vectors.filter("vec_id % 2 = 0"), 5, 1, shard_rows=400
    )
    assert_rows(
        actual,
        list(
            reference_neighbors(valid_rows, [r for r in valid_rows if r[0] % 2 == 0], 5)
        ),
    )


def test_measured_recall_matches_brute_force_recall(spark):
    points = (
        np.random.default_rng(0).normal(size=(2000, 6)).astype("float32").astype(float)
    )
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    recall = measure_recall(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, 4, shard_rows=2000
    )
    assert (
        recall == pytest.approx(measure_recall_and_comparison_ratio(points, 4)[0])
        and recall < 0.9
    )


def clustered(clusters, width=32):
    rng = np.random.default_rng(clusters)
    centroids = rng.normal(size=(clusters, width))
    points = np.repeat(centroids, 200, axis=0) + 0.1 * rng.normal(
        size=(200 * clusters, width)
    )
    points = rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))
    return points.astype("float32").astype(float)


def exact_neighbor_pairs(points, query_ids, k):
    scores = np.where(
        query_ids[:, None] == np.arange(len(points)),
        -np.inf,
        points[query_ids] @ points.T,
    )
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {
        (query_id, vec_id)
        for query_id, row in zip(query_ids.tolist(), top_k.tolist())
        for vec_id in row
    }


def test_clustered_queries_probe_few_shards_regardless_of_shard_count(large):
    shards_per_query = []
    for points in map(clustered, (20, 80)):
        vectors = table(large, list(enumerate(points.tolist())), VECTORS_SCHEMA)
        index = NeighborIndex(vectors, 20, shard_rows=250)
        query_vectors = vectors.filter("vec_id % 20 = 0")
        expected = exact_neighbor_pairs(points, np.arange(0, len(points), 20), 20)
        actual = set(index.search(query_vectors).select("query_id", "vec_id").collect())
        assert len(actual & expected) >= 0.99 * len(expected)
        shards_per_query.append(
            index.routes(query_vectors).count() / (len(points) / 20)
        )
    # The two indexes have 16 and 64 shards.
    assert shards_per_query[0] < 2.5 and shards_per_query[1] < 1.2 * shards_per_query[0]


@pytest.mark.parametrize("shape", ["plane", "unequal lengths", "clusters and strays"])
def test_unrelaxed_search_is_exact_across_shards_and_query_blocks(large, shape):
    rng = np.random.default_rng(0)
    points = (
        {
            "plane": rng.normal(size=(1500, 2)),
            "unequal lengths": clustered(8, width=8) * rng.lognormal(size=(1600, 1)),
            "clusters and strays": np.vstack(
                [clustered(6), rng.normal(size=(400, 32)) / 6]
            ),
        }[shape]
        .astype("float32")
        .astype(float)
    )
    vectors = table(large, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = NeighborIndex(vectors, 5, 150)
    expected = exact_neighbor_pairs(points, np.arange(len(points)), 5)
    exact, approximate = (
        set(index.search(vectors, factor).select("query_id", "vec_id").collect())
        for factor in (1, RELAXATION)
    )
    assert exact == expected and len(approximate & expected) >= 0.95 * len(expected)


def test_unclustered_queries_are_routed_once_per_rack_with_full_recall(large):
    points = (
        np.random.default_rng(0).normal(size=(3200, 32)).astype("float32").astype(float)
    )
    vectors = table(large, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = NeighborIndex(vectors, 20, shard_rows=50, rack_shards=32)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    expected = exact_neighbor_pairs(points, np.arange(0, 3200, 20), 20)
    routes = index.routes(query_vectors, 1).collect()
    assert len(set(routes)) == len(routes) > 60 * 160
    assert len({(route.query_id, route.rack) for route in routes}) == 2 * 160
    assert (
        set(index.search(query_vectors, 1).select("query_id", "vec_id").collect())
        == expected
    )


def test_handles_ties_and_mixed_dimensions_within_a_rack(large):
    grid = np.random.default_rng(0).integers(-2, 3, size=(400, 3)).astype(float)
    rows = [
        (n, vector[: 2 + n % 2].tolist())
        for n, vector in enumerate(grid)
        if vector[:2].any()
    ]
    rows += [(2**63 - 1, [1.0]), (-1, [-2.0])]
    vectors = table(large, rows, VECTORS_SCHEMA)
    actual = NeighborIndex(vectors, 7, shard_rows=5, rack_shards=7).search(vectors, 1)
    assert_rows(actual, list(reference_neighbors(rows, rows, 7)))


def make_topic_vectors(num_topics, width=16):
    """Generate unit vectors with eight tight clusters of 100 vectors per topic."""
    rng = np.random.default_rng(num_topics)
    points = rng.normal(size=(num_topics, width))
    for copies, noise_std in [(8, 0.3), (100, 0.02)]:
        points = np.repeat(points, copies, axis=0)
        points += noise_std * rng.normal(size=points.shape)
    points = rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))
    return points.astype("float32").astype(float)


@pytest.mark.parametrize("count", [16, 32])
def test_queries_probe_few_shards_when_clusters_exceed_max_pivots(large, count):
    points = make_topic_vectors(count)
    vectors = table(large, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = NeighborIndex(vectors, 20, shard_rows=200, rack_shards=4, max_pivots=48)
    query_vectors = vectors.filter("vec_id % 100 = 0")
    query_ids = np.arange(0, len(points), 100)
    actual = set(index.search(query_vectors).select("query_id", "vec_id").collect())
    assert len(actual & exact_neighbor_pairs(points, query_ids, 20)) >= 0.99 * 20 * len(
        query_ids
    )
    # The index has 64 or 128 shards, depending on `count`.
    assert index.routes(query_vectors).count() / len(query_ids) < 2.5


def test_two_level_routing_is_exact_with_ties_duplicates_and_rare_dimensions(large):
    grid = np.random.default_rng(0).integers(-6, 7, size=(3500, 3)).astype(float)
    rows = [(n, vector.tolist()) for n, vector in enumerate(grid) if vector.any()]
    rows += [(10_000 + n, [6.0, 6.0, 6.0]) for n in range(1500)]
    rows += [(-50, [1.0, 2.0]), (-51, [-3.0, 1.0]), (-100, [1.0])]
    vectors = table(large, rows, VECTORS_SCHEMA)
    query_rows = [row for row in rows if row[0] % 50 == 0] + [(7, [1.0] * 4)]
    index = NeighborIndex(vectors, 5, shard_rows=60, rack_shards=3, max_pivots=10)
    actual = index.search(table(large, query_rows, VECTORS_SCHEMA), 1)
    assert_rows(actual, list(reference_neighbors(rows, query_rows, 5)))


def test_cogroup_splits_hot_key_into_bounded_blocks(spark):
    racks = spark.sql("SELECT explode(array(0L, 1L)) AS rack")
    routed_queries = spark.range(3000).selectExpr(
        "id", "greatest(id - 2997, 0) AS rack"
    )

    def count_rows(rack_rows, query_block):
        return pa.table({"hosts": [len(rack_rows)], "visitors": [len(query_block)]})

    sizes = IndexSizes(rows=3000, max_pivots=1, shard_rows=25, rack_shards=4)
    block_counts = cogroup_in_blocks(
        racks, routed_queries, "rack", sizes, count_rows, "hosts long, visitors long"
    )
    unmatched, *matched = sorted(block_counts.collect())
    assert (
        unmatched == (0, 1) and sum(row.hosts * row.visitors for row in matched) == 2999
    )
    assert matched[-1].visitors < 1.5 * sizes.block_rows


def test_search_does_not_rebuild_trees(spark, monkeypatch):
    points = clustered(3)
    vectors = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = NeighborIndex(vectors, 3, shard_rows=300)
    monkeypatch.setattr(VantageTree, "_grow", None)
    actual = index.search(vectors, 1).select("query_id", "vec_id").collect()
    assert set(actual) == exact_neighbor_pairs(points, np.arange(len(points)), 3)


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert find_nearest_neighbors(empty_df, single_row_df, 3).collect() == []
    assert find_nearest_neighbors(single_row_df, empty_df, 3).collect() == []


def test_query_has_high_recall_on_sample_embeddings(spark, small_folder):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in sample_rows(small_folder, "embeddings")
    ]
    expected = reference_neighbors(rows, [row for row in rows if row[0] % 20 == 0], 20)
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    actual = queries.nearest_embeddings(spark, small_folder).collect()
    hits = [
        row
        for row in actual
        if row.score == pytest.approx(expected_scores.get((row[0], row[2])), 1e-12)
    ]
    assert len(actual) == len(expected_scores) and len(hits) >= 0.99 * len(
        expected_scores
    )
