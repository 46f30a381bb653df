"""Queries for each step from the session export and catalogs to clicks enriched with country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, count

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.jobs import inputs
from hearthwalk.operators import catalog, clickstream
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources import schemas
from hearthwalk.sources.tables import Tables


def scan_sessions(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the sessions in the feature window with their hit counts."""
    sessions = Tables(spark, folder).sessions(config.feature_window)
    hit_count = array_size("hits.hit_number").alias("hit_count")
    return sessions.select(*clickstream.VISIT_COLUMNS, hit_count)


def date_window(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count sessions per export date and flag the dates in the click and feature windows."""
    return (
        Tables(spark, folder)
        .sessions()
        .groupBy("session_date")
        .agg(count("*").alias("sessions"))
        .withColumn("in_click_window", config.click_window.covers("session_date"))
        .withColumn("in_feature_window", config.feature_window.covers("session_date"))
    )


def flatten_hits(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Explode the sessions in the feature window into one row per hit entry."""
    sessions = Tables(spark, folder).sessions(config.feature_window)
    fields = ("time_ms", "hit_number", "event_category", "event_action", "action_type")
    return clickstream.flatten_hits(sessions, *fields)


def hit_seconds(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the flattened hits with their timestamps in epoch seconds."""
    return clickstream.with_hit_seconds(flatten_hits(spark, folder, config))


def filter_action(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Filter the flattened hits to clicks and bookings."""
    hits = flatten_hits(spark, folder, config)
    return clickstream.filter_action(hits, clickstream.CLICK, clickstream.BOOKING)


def filter_event(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Filter the flattened hits to page-open events for item and search pages."""
    hits = flatten_hits(spark, folder, config)
    return clickstream.filter_event(
        hits, clickstream.ITEM_PAGE, clickstream.SEARCH_PAGE
    )


def flatten_products(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return one row per product entry in the feature window, with its hit's action type."""
    sessions = Tables(spark, folder).sessions(config.feature_window)
    return clickstream.flatten_products(
        clickstream.flatten_hits(sessions, "action_type", "product")
    )


def flatten_hit_products(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Flatten all hits and their products in the feature window, without deduplication."""
    tables = Tables(spark, folder)
    sessions = tables.sessions(
        config.feature_window, schemas.SESSIONS_WITHOUT_DIMENSIONS
    )
    return clickstream.hit_product_table(sessions)


def distinct_clicks(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the distinct clicks in the click window, before the catalog join."""
    return clickstream.distinct_clicks(
        Tables(spark, folder).sessions(config.click_window)
    )


def distinct_bookings(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the client-item pairs booked in the feature window, with their first-seen dates."""
    return inputs.booked_pairs(Tables(spark, folder), config)


def scan_snapshot(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return yesterday's raw snapshot rows from both catalogs."""
    return Tables(spark, folder).snapshots(DateRange.of(config.yesterday))


def union_catalogs(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return yesterday's item-country pairs, showing overlaps and conflicts between catalogs."""
    return catalog.compare_catalogs(scan_snapshot(spark, folder, config))


def extract_clicks(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the clicks used to build the graph, one row per click and item country."""
    return inputs.load_country_clicks(Tables(spark, folder), config.click_window)


def attach_country(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Join the clicks in the feature window to their items' countries as of yesterday."""
    return inputs.load_country_clicks(Tables(spark, folder), config.feature_window)


def uncatalogued_clicks(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the clicked items that the recommender drops because they are in neither catalog."""
    clicks = distinct_clicks(spark, folder, config)
    return catalog.unlisted_items(
        clicks, Tables(spark, folder).snapshots(), config.yesterday
    )


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each (catalog, item, country) listing."""
    return catalog.listing_periods(Tables(spark, folder).snapshots())
