"""Tests that compare blocked ALS factorisation with a dense reference solver."""

import numpy as np
import pytest

from hearthwalk.models.least_squares import (
    AlsSettings,
    RatingBlocks,
    initialize_factors,
    fit_factors,
)
from tests.builders import make_df

# Skew both sides: client 0 is a bot that rates every item, and every client rates item 0.
_rng = np.random.default_rng(0)
RATINGS = _rng.uniform(0.5, 3, (50, 40)) * (_rng.random((50, 40)) < 0.08)
RATINGS[0], RATINGS[:, 0] = 1.5, 0.7


def ratings(spark, schema):
    rows = [
        (int(client), int(item), RATINGS[client, item])
        for client, item in zip(*RATINGS.nonzero())
    ]
    return make_df(spark, rows, schema)


def collect_factor_matrix(factors_df):
    return np.array([features for _, features in sorted(factors_df.collect())])


def reference_solve(rating_matrix, fixed_factors):
    def solve_row(row):
        weighted_factors = fixed_factors.T * (1 + 40 * row)
        ridge = 0.1 * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
        return np.linalg.solve(
            weighted_factors @ fixed_factors + ridge, weighted_factors @ (row > 0)
        )

    return np.array(list(map(solve_row, rating_matrix)))


@pytest.mark.parametrize("part_ratings", [7, 10_000])
def test_factors_match_dense_solution_regardless_of_partitioning(large, part_ratings):
    settings = AlsSettings(rank=4, iterations=2, part_ratings=part_ratings)
    client_factors = collect_factor_matrix(
        initialize_factors(large.range(50), 4, seed=1)
    )
    for _ in range(2):
        item_factors = reference_solve(RATINGS.T, client_factors)
        client_factors = reference_solve(RATINGS, item_factors)
    actual = fit_factors(
        ratings(large, "client long, item long, rating double"), settings, seed=1
    )
    assert collect_factor_matrix(actual[0]) == pytest.approx(client_factors, abs=1e-4)
    assert collect_factor_matrix(actual[1]) == pytest.approx(item_factors, abs=1e-4)


def test_only_skewed_keys_are_split_across_blocks(spark):
    ratings_df = ratings(spark, "id long, other long, rating double")
    block_counts_df = (
        RatingBlocks(ratings_df, 4, AlsSettings(part_ratings=10))
        .ratings.groupBy("id", "block")
        .count()
    )
    bot_counts = [row["count"] for row in block_counts_df.collect() if row.id == 0]
    assert (
        len(bot_counts) == 4
        and max(bot_counts) < 20
        and block_counts_df.count() == 49 + 4
    )
