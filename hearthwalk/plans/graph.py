"""Queries for each step from clicks to the weighted client-item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthwalk.config import RunConfig
from hearthwalk.jobs import inputs
from hearthwalk.operators import affinity, audience, graph
from hearthwalk.plans.clicks import extract_clicks
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources.tables import Tables

ADJACENCY_PAGE_SIZE = 100


def decay_anchor(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the reference timestamp, in epoch seconds, used to compute click ages."""
    return extract_clicks(spark, folder, config).agg(
        affinity.decay_anchor(config).alias("anchor")
    )


def recency_decay(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each click with its age in days and its time-decay weight."""
    return affinity.with_decay(extract_clicks(spark, folder, config), config)


def item_affinity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Sum each client's recency-weighted clicks per item."""
    return affinity.item_affinity(extract_clicks(spark, folder, config), config)


def country_affinity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Sum each client's recency-weighted clicks per country."""
    return affinity.country_affinity(item_affinity(spark, folder, config))


def dominant_country(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each client's highest-affinity country, whose graph is used for its random walks."""
    return affinity.dominant_country(country_affinity(spark, folder, config))


def attach_prediction(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Join each clicked pair's affinity to its booking probability from the external model."""
    feed = Tables(spark, folder).propensity_feed()
    return affinity.attach_prediction(item_affinity(spark, folder, config), feed)


def rejected_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return propensity feed rows lacking an ID or valid probability, with a rejection reason."""
    return affinity.rejected_predictions(Tables(spark, folder).propensity_feed())


def scored_edges(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Build the graph's edges, blending affinity and booking probability into an integer score."""
    return inputs.build_blended_edges(Tables(spark, folder), config)


def dense_user_ids(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Assign contiguous 1-based indices to the graph's clients, ordered by client ID."""
    return audience.dense_user_ids(extract_clicks(spark, folder, config))


def distinct_countries(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the countries for which a graph is built."""
    return extract_clicks(spark, folder, config).select("country").distinct()


def node_totals(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each node's degree and total edge score."""
    return graph.node_totals(scored_edges(spark, folder, config))


def user_cumulative_weights(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each client's cumulative edge scores over its items."""
    return _cumulative_scores(scored_edges(spark, folder, config), graph.CLIENT_SIDE)


def item_cumulative_weights(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each item's cumulative edge scores over its clients."""
    return _cumulative_scores(scored_edges(spark, folder, config), graph.ITEM_SIDE)


def build_graph(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return both directions of every edge, each with its interval for weighted sampling."""
    return graph.build_graph(scored_edges(spark, folder, config))


def adjacency_lists(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Collect each node's ordered neighbours and cumulative weights into a single row."""
    return graph.adjacency_lists(build_graph(spark, folder, config))


def adjacency_pages(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Paginate each node's ordered neighbours and cumulative weights into bounded-size rows."""
    return graph.adjacency_pages(
        build_graph(spark, folder, config), ADJACENCY_PAGE_SIZE
    )


def country_graph_summary(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each country's graph size, maximum node degrees and top-scoring item."""
    return graph.country_summary(scored_edges(spark, folder, config))


def _cumulative_scores(edges: DataFrame, src_side: str) -> DataFrame:
    arcs = graph.to_directed_arcs(edges, "country", "score").filter(
        col("src_side") == src_side
    )
    return graph.cumulative_weights(arcs).select("country", "src", "dst", "lo", "hi")
