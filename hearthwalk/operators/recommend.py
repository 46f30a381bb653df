"""Build ranked recommendation lists from scored edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    min_by,
    size,
    struct,
)

from hearthwalk.config import RunConfig
from hearthwalk.functions.draws import FAST_DRAWS, Draws
from hearthwalk.operators import walks
from hearthwalk.operators.affinity import country_affinity, dominant_country
from hearthwalk.operators.audience import keep_known_users
from hearthwalk.operators.clickstream import PAIR
from hearthwalk.operators.graph import WeightAxis
from hearthwalk.operators.joins import fits_broadcast, lookup
from hearthwalk.operators.ordering import top_k
from hearthwalk.operators.waves import Transform
from hearthwalk.sources.scratch import stage, stage_and_measure

# Size of a hash table entry with two integers as both key and row, including headers and pointers.
_PAIR_BYTES = 96


def walk_starts(edges: DataFrame, audience: DataFrame | None) -> DataFrame:
    """Return (client_id, country) for each audience member with edges, in their dominant country.

    If ``audience`` is None, every client with edges is included.
    """
    by_country = country_affinity(edges)
    if audience is not None:
        by_country = keep_known_users(by_country, audience)
    return dominant_country(by_country).select("client_id", "country")


def filter_by_min_items(
    ranked: DataFrame, group_cols: Sequence[str], min_items: int
) -> DataFrame:
    """Drop lists with fewer than ``min_items`` rows. Expects lists already truncated to top k."""
    length = count("*").over(Window.partitionBy(*group_cols))
    return (
        ranked.withColumn("_length", length)
        .filter(col("_length") >= min_items)
        .drop("_length")
    )


def recommend(
    edges: DataFrame,
    audience: DataFrame | None,
    config: RunConfig,
    exclude: DataFrame | None = None,
    draws: Draws = FAST_DRAWS,
) -> DataFrame:
    """Rank items by random-walk visits: (client_id, list_rank, item_id, country, visits).

    The graph includes all clients, since any client's clicks may lead to a relevant item; only the
    start nodes are limited to the audience. The (client_id, item_id) pairs in ``exclude`` are still
    traversed but never recommended. ``edges`` is read several times, so pass a staged table.
    """
    axis = WeightAxis.of(edges)
    drop_excluded = (
        (lambda counts: counts)
        if exclude is None
        else _build_exclusion_filter(exclude, axis, config)
    )

    def rank_items(paths: DataFrame) -> DataFrame:
        ranked = walks.top_k_items(
            drop_excluded(walks.visit_counts(paths)), config.top_k
        )
        return filter_by_min_items(ranked, ["origin"], config.min_items)

    ranked = walks.random_walks(
        axis, walk_starts(edges, audience), config, draws, rank_items
    )
    decoded = walks.decode_node_ids(ranked, axis)
    return decoded.select("client_id", "list_rank", "item_id", "country", "visits")


def with_own_score(ranked: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``own_score``: the weight of the client's edge to the recommended item, or null."""
    scores = edges.select(*PAIR, "country", col("score").alias("own_score"))
    return ranked.join(scores, [*PAIR, "country"], "left").select(
        *ranked.columns, "own_score"
    )


def popular_lists(
    edges: DataFrame, audience: DataFrame, past_clicks: DataFrame, config: RunConfig
) -> DataFrame:
    """Recommend the top items in their last-clicked country to audience members without edges.

    ``past_clicks`` is (client_id, hit_sec, country) and may contain duplicates. Each country's list
    is collected into one row before joining to clients, so the join is many-to-one.
    """
    scores = edges.groupBy("country", "item_id").agg(F.sum("score").alias("item_score"))
    country_lists = (
        top_k(
            scores,
            ["country"],
            [desc("item_score"), "item_id"],
            config.top_k,
            "list_rank",
        )
        .groupBy("country")
        .agg(
            collect_list(struct("list_rank", "item_id", "item_score")).alias("entries")
        )
        .filter(size("entries") >= config.min_items)
    )
    newest_first = struct(bitwise_not("hit_sec"), "country")
    latest_country = (
        past_clicks.groupBy("client_id")
        .agg(min_by("country", newest_first).alias("country"))
        .join(audience.select("client_id").distinct(), "client_id", "left_semi")
        .join(edges.select("client_id").distinct(), "client_id", "left_anti")
    )
    client_lists = lookup(latest_country, country_lists, ["country"])
    entries = client_lists.select("client_id", "country", inline("entries"))
    return entries.select("client_id", "list_rank", "item_id", "country", "item_score")


def _build_exclusion_filter(
    pairs: DataFrame, axis: WeightAxis, config: RunConfig
) -> Transform:
    """Build a transform that removes ``pairs`` from visit counts and keeps all top-k candidates.

    Visit counts far outnumber the pairs, so the pairs are broadcast if their measured size allows.
    Otherwise the counts are pruned before the anti join to limit the shuffle: with n exclusions,
    a client's list can only come from their top ``top_k`` + n items.
    """
    join_keys = ["origin", "node"]
    origins = axis.clients().selectExpr("country", "client_id", "node AS origin")
    encoded = lookup(
        lookup(pairs, axis.items(), ["item_id"]), origins, ["country", "client_id"]
    )
    exclusions, metrics = stage_and_measure(encoded.select(join_keys), pairs=count("*"))
    if fits_broadcast(exclusions, metrics["pairs"] * _PAIR_BYTES):
        return lambda counts: counts.join(broadcast(exclusions), join_keys, "left_anti")
    exclusion_counts = stage(
        exclusions.groupBy("origin").agg(count("*").alias("spares"))
    )

    def drop_excluded(counts: DataFrame) -> DataFrame:
        ranked = walks.top_k_items(counts, config.walks_per_client * config.walk_steps)
        eligible = col("list_rank") <= config.top_k + coalesce("spares", lit(0))
        pruned = (
            ranked.join(exclusion_counts, "origin", "left")
            .filter(eligible)
            .select(counts.columns)
        )
        return pruned.join(exclusions, join_keys, "left_anti")

    return drop_excluded
