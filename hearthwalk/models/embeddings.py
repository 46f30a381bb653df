"""Home embeddings learned from consecutive clicks.

Word2Vec keeps the vectors of the whole vocabulary on one machine. Here they stay in a DataFrame:
each is initialized randomly and repeatedly moved towards the weighted mean of its neighbours, with
whitening between iterations to prevent dimensional collapse. This is subspace iteration, and it
approximates a spectral embedding of the graph of consecutive clicks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct

from hearthwalk.functions.codegen import unfused
from hearthwalk.models.vectors import stage_with_moments
from hearthwalk.operators.clickstream import CLICK_KEY
from hearthwalk.operators.joins import SaltedTable, lookup
from hearthwalk.operators.ordering import number_rows
from hearthwalk.sources.scratch import stage

# Added to every variance so that whitening does not amplify noise in low-variance directions.
_RIDGE = 1e-3


def sequence_embeddings(
    clicks_df: DataFrame,
    seed: int,
    dimensions: int = 16,
    min_clicks: int = 5,
    iterations: int = 4,
) -> DataFrame:
    """Return (item_id, click_count, unit-norm embedding) for homes with at least ``min_clicks``."""
    sequences_df = stage(number_rows(clicks_df, CLICK_KEY, "position"))
    counts_df = sequences_df.groupBy("item_id").agg(count("*").alias("click_count"))
    vocab_df = stage(counts_df.filter(col("click_count") >= min_clicks))
    neighbors = SaltedTable(
        stage(_compute_neighbor_weights(sequences_df, vocab_df)), "item_id"
    )

    dim_cols = [f"x{index}" for index in range(dimensions)]
    init_exprs = [
        f"xxhash64({seed}, item_id, '{name}') / 1e19 AS {name}" for name in dim_cols
    ]
    vectors_df = _l2_normalize(vocab_df.selectExpr("item_id", *init_exprs), dim_cols)
    for iteration in range(iterations):
        if iteration:
            vectors_df = _whiten(vectors_df, dim_cols)
        grouped = neighbors.join(vectors_df).groupBy(col("other").alias("item_id"))
        vectors_df = _l2_normalize(
            grouped.agg(*[F.expr(f"sum(pull * {x}) AS {x}") for x in dim_cols]),
            dim_cols,
        )
    return vocab_df.join(
        vectors_df.select("item_id", array(*dim_cols).alias("embedding")), "item_id"
    )


def _compute_neighbor_weights(
    sequences_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Return the click graph's edges (item_id, other) with weight ``pull``, including self-loops.

    Each edge counts once per client, which limits the influence of bots. Popular homes are
    downweighted because they are adjacent to almost everything.
    """
    next_clicks_df = sequences_df.selectExpr(
        "client_id", "position - 1 AS position", "item_id AS other"
    )
    symmetric_edges = "inline(array(struct(item_id, other), struct(other AS item_id, item_id AS other)))"
    edges_df = (
        sequences_df.join(next_clicks_df, ["client_id", "position"])
        .filter("item_id <> other")
        .selectExpr("client_id", symmetric_edges)
        .groupBy("item_id", "other")
        .agg(count_distinct("client_id").alias("clients"))
        .unionByName(
            vocab_df.selectExpr("item_id", "item_id AS other", "1L AS clients")
        )
    )
    edges_df = lookup(
        edges_df, vocab_df.selectExpr("item_id AS other"), ["other"], "left_semi"
    )
    weighted_df = lookup(edges_df, vocab_df, ["item_id"])
    return weighted_df.selectExpr(
        "item_id", "other", "clients / sqrt(click_count) AS pull"
    )


def _l2_normalize(vectors_df: DataFrame, dim_cols: list[str]) -> DataFrame:
    with_norm_df = vectors_df.withColumn(
        "length", F.expr(f"sqrt({' + '.join(f'{x} * {x}' for x in dim_cols)})")
    )
    return with_norm_df.selectExpr(
        "item_id", *[f"{x} / length AS {x}" for x in dim_cols]
    )


def _whiten(vectors_df: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Stage the vectors and apply ZCA whitening so that all directions have equal variance."""
    staged_df, _, moments = stage_with_moments(vectors_df, dim_cols)
    variances, eigenvectors = np.linalg.eigh(moments)
    transform = (eigenvectors / np.sqrt(variances + _RIDGE)) @ eigenvectors.T
    exprs = [
        " + ".join(f"{w!r}D * {x}" for w, x in zip(row, dim_cols))
        for row in transform.tolist()
    ]
    return staged_df.select(
        "item_id", *[unfused(expr).alias(x) for expr, x in zip(exprs, dim_cols)]
    )
