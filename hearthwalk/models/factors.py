"""Latent-factor (ALS) recommender, used as a challenger to the random walk model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, count, desc, expr, log1p

from hearthwalk.config import RunConfig
from hearthwalk.models.least_squares import AlsSettings, fit_factors
from hearthwalk.models.vectors import stage_with_moments, to_matrix
from hearthwalk.operators.audience import dense_user_ids, keep_known_users
from hearthwalk.operators.clickstream import PAIR
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import number_rows, top_k
from hearthwalk.sources.scratch import stage, stage_and_measure

# Each task scores a block of clients against a band of items, one client batch at a time.
BAND_SIZE = 2048
_BLOCK_CLIENTS, _CLIENTS_PER_STEP = 20_000, 500
# Clients are shuffled once per group of this many bands. The first band is its own group.
_BANDS_PER_GROUP = 16

# Keeps the metric invertible. Any invertible metric gives a valid bound.
_RIDGE = 1e-9

_LISTS_SCHEMA = "client_id string, list_rank int, item_id string, score double"
_CANDIDATES_SCHEMA = "id bigint, item_idx bigint, score double, bands bigint"


def recommend_with_als(
    clicks: DataFrame,
    audience: DataFrame,
    config: RunConfig,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit implicit-feedback ALS on ``clicks`` and return the top items per audience member.

    Confidence grows with the logarithm of the click count, which limits the influence of bots
    with thousands of clicks.
    """
    counts, metrics = stage_and_measure(clicks.groupBy(*PAIR).count(), pairs=count("*"))
    if not metrics["pairs"]:
        return clicks.sparkSession.createDataFrame([], _LISTS_SCHEMA)
    clients = stage(dense_user_ids(counts))
    items = stage(
        number_rows(counts.select("item_id").distinct(), ["item_id"], "item_idx")
    )
    ratings = lookup(lookup(counts, clients, ["client_id"]), items, ["item_id"])
    ratings = stage(
        ratings.select("user_idx", "item_idx", log1p("count").alias("rating"))
    )
    client_factors, item_factors = fit_factors(ratings, settings, config.seed)

    members = keep_known_users(clients, audience).withColumnRenamed("user_idx", "id")
    queries = client_factors.join(members, "id", "left_semi")
    recs = find_top_k_items(queries, item_factors, settings.rank, config.top_k).join(
        members, "id"
    )
    recs_with_ids = lookup(recs, items, ["item_idx"])
    return recs_with_ids.select("client_id", "list_rank", "item_id", "score")


def find_top_k_items(
    clients: DataFrame, items: DataFrame, rank: int, k: int, band_size: int = BAND_SIZE
) -> DataFrame:
    """Return the exact top ``k`` items per client by inner product.

    Both inputs are (id, features), and the output is (id, list_rank, item_idx, score).

    An item's score exceeds the mean item's by at most the client's norm times the norm of the
    mean-centred item. Items are split into bands by descending norm. Each client searches the
    first band, then only bands whose upper bound could improve its top ``k`` (Teflioudi, Gemulla
    and Mykytiuk, 2015). Norms use the metric of the clients' second moments, so an item's norm is
    large only if it deviates from the mean in directions that affect client scores.
    """
    coordinates = [f"features[{index}]" for index in range(rank)]
    clients, _, moments = stage_with_moments(clients, coordinates)
    items, mean_item, _ = stage_with_moments(items, coordinates)
    metric = np.linalg.cholesky(
        moments + _RIDGE * (1 + np.trace(moments)) * np.eye(rank)
    )

    @arrow_udf("double")
    def item_norm(features: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm((to_matrix(features) - mean_item) @ metric, axis=1)
        )

    items_with_norm = items.withColumn("length", item_norm("features"))
    ordered = number_rows(items_with_norm, [desc("length"), "id"], "place")
    banded = stage(
        ordered.withColumn("band", expr(f"(place - 1) div {max(band_size, k)}"))
    )
    max_norms = np.sort(
        [row[1] for row in banded.groupBy("band").max("length").collect()]
    )

    def search_band(block: pa.Table, band: pa.Table) -> pa.Table:
        """Return each client's top items in the band, with how many bands could match each score.

        Scores below the client's ``floor`` cannot enter its top ``k`` and are filtered out.
        """
        queries = to_matrix(block["features"].combine_chunks()).astype(float)
        top_idx, scores = _top_k_inner_products(
            queries, to_matrix(band["features"].combine_chunks()), k
        )
        norms = np.linalg.norm(np.linalg.solve(metric, queries.T), axis=0)[:, None]
        gains = scores - (queries @ mean_item)[:, None]
        required_norms = np.divide(
            gains, norms, out=np.full_like(gains, np.inf), where=norms > 0
        )
        band_candidates = pa.table(
            {
                "id": np.repeat(
                    block["id"].to_numpy().astype(np.int64), top_idx.shape[1]
                ),
                "item_idx": band["id"].to_numpy().astype(np.int64)[top_idx.ravel()],
                "score": scores.ravel(),
                "bands": len(max_norms)
                - max_norms.searchsorted(required_norms.ravel()),
            }
        )
        return band_candidates.filter(
            (scores >= block["floor"].to_numpy()[:, None]).ravel()
        )

    def search_band_group(block: pa.Table, group: pa.Table) -> pa.Table:
        band_limits = block["bands"].to_numpy()
        bands = group["band"].to_numpy()
        return pa.concat_tables(
            search_band(
                block.filter(band_limits > band),
                group.filter(bands == band).sort_by("id"),
            )
            for band in np.unique(bands)
        )

    def find_candidates(requests: DataFrame) -> DataFrame:
        """Search band groups, blocking requests per group so rarely used ones replicate less."""
        sizes = requests.groupBy("rack").agg(
            ceil(count("*") / _BLOCK_CLIENTS).alias("blocks")
        )
        salted = requests.join(broadcast(stage(sizes)), "rack")
        salted = salted.withColumn("block", expr("pmod(xxhash64(id), blocks)")).drop(
            "blocks"
        )
        block_limits = stage(
            salted.groupBy("block", "rack").agg(F.max("bands").alias("reach"))
        )
        replicas = banded.selectExpr(
            "id", "features", "band", f"{_band_group_expr('band')} AS rack"
        )
        replicas = (
            replicas.join(block_limits, "rack").filter("band < reach").drop("reach")
        )
        cogrouped = salted.groupBy("block", "rack").cogroup(
            replicas.groupBy("block", "rack")
        )
        return cogrouped.applyInArrow(search_band_group, _CANDIDATES_SCHEMA)

    clients = clients.selectExpr("bigint(id) AS id", "features")
    first_pass = clients.selectExpr(
        "*", "double('-inf') AS floor", "1L AS bands", "0L AS rack"
    )
    scored = stage(find_candidates(first_pass))
    pending = scored.groupBy("id").agg(
        F.min("score").alias("floor"), F.max("bands").alias("bands")
    )
    pending = stage(pending.filter("bands > 1").join(clients, "id"))
    second_pass = pending.selectExpr(
        "*", f"explode(sequence(1L, {_band_group_expr('bands - 1')})) AS rack"
    )
    scored = scored.unionByName(find_candidates(second_pass))
    top_items = top_k(scored, ["id"], [desc("score"), "item_idx"], k, "list_rank")
    return top_items.select("id", "list_rank", "item_idx", "score")


def _band_group_expr(band: str) -> str:
    return f"({band} + {_BANDS_PER_GROUP - 1}) div {_BANDS_PER_GROUP}"


def _top_k_inner_products(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of the top ``k`` ``vectors`` per query, unsorted."""
    k, top_idx, scores = min(k, len(vectors)), [], []
    for start in range(0, len(queries), _CLIENTS_PER_STEP):
        products = queries[start : start + _CLIENTS_PER_STEP] @ vectors.T
        top_idx.append(np.argpartition(products, -k, axis=1)[:, -k:].copy())
        scores.append(np.take_along_axis(products, top_idx[-1], axis=1))
    return np.concatenate(top_idx), np.concatenate(scores)
