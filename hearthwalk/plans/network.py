"""Click graph analysis: connected components, k-core, centrality and item co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwalk.config import RunConfig
from hearthwalk.operators import connectivity, diffusion, overlap
from hearthwalk.operators.clickstream import clicked_pairs
from hearthwalk.operators.components import bipartite_components
from hearthwalk.operators.graph import WeightAxis
from hearthwalk.operators.recommend import walk_starts
from hearthwalk.plans.clicks import extract_clicks
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.plans.graph import item_affinity, scored_edges
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import Tables


def graph_components(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find each node's connected component per country. Random walks cannot leave a component."""
    return bipartite_components(extract_clicks(spark, folder, config), ["country"])


def audience_coverage(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report whether each audience member is eligible for recommendations, and if not, why."""
    tables = Tables(spark, folder)
    sessions_df = tables.sessions(config.click_window)
    affinity_df = item_affinity(spark, folder, config)
    return connectivity.list_eligibility(
        tables.audience(), sessions_df, affinity_df, config.min_items
    )


def graph_core(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute the k-core: clients and items connected enough for reliable recommendations."""
    sessions_df = Tables(spark, folder).sessions(config.feature_window)
    return connectivity.compute_k_core(clicked_pairs(sessions_df))


def item_pagerank(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each item's PageRank in its country's graph, as a ranking for cold-start visitors."""
    return diffusion.pagerank(WeightAxis.of(stage(scored_edges(spark, folder, config))))


def expected_item_exposure(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each item's expected visit count across the whole audience's random walks."""
    edges_df = stage(scored_edges(spark, folder, config))
    start_nodes_df = walk_starts(edges_df, Tables(spark, folder).audience())
    return diffusion.expected_exposure(WeightAxis.of(edges_df), start_nodes_df, config)


def stitch_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by grouping client IDs linked through shared accounts."""
    return connectivity.identity_groups(Tables(spark, folder).sessions())


def shared_audiences(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find substitute item pairs by the Jaccard similarity of the clients who clicked them."""
    sessions_df = Tables(spark, folder).sessions(config.feature_window)
    return overlap.shared_audiences(clicked_pairs(sessions_df))


def item_association_rules(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Mine association rules between items clicked in the same visit."""
    sessions_df = Tables(spark, folder).sessions(config.feature_window)
    return overlap.association_rules(overlap.click_baskets(sessions_df))
