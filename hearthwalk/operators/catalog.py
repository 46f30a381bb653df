"""Operators on the catalog snapshots that map items to countries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lead,
    max_by,
    row_number,
)

from hearthwalk.operators.joins import lookup


def valid_listings(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot rows with a non-null item and country."""
    return snapshots.filter("item_id IS NOT NULL AND country IS NOT NULL")


def union_catalogs(snapshots: DataFrame) -> DataFrame:
    """Return the distinct (item_id, country) pairs across all given snapshots."""
    return valid_listings(snapshots).select("item_id", "country").distinct()


def attach_country(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``country``, with one row per country of the item. Unlisted items are dropped."""
    return lookup(clicks, catalog, ["item_id"])


def attach_daily_country(daily_clicks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each item's ``country`` from the snapshots taken on the click's export date."""
    catalog = valid_listings(snapshots).select(
        col("snapshot_date").alias("session_date"), "item_id", "country"
    )
    return lookup(daily_clicks, catalog.distinct(), ["session_date", "item_id"])


def compare_catalogs(snapshots: DataFrame) -> DataFrame:
    """Return each (item_id, country) with catalog membership flags and the item's country count."""
    pairs = (
        valid_listings(snapshots)
        .groupBy("item_id", "country")
        .agg(
            bool_or(col("catalog_name") == "main").alias("in_main"),
            bool_or(col("catalog_name") == "partner").alias("in_partner"),
        )
    )
    country_counts = pairs.groupBy("item_id").agg(count("*").alias("item_countries"))
    return lookup(pairs, country_counts, ["item_id"])


def listing_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse daily snapshots into validity periods (SCD type 2) per catalog, item and country.

    A period spans consecutive snapshots of one catalog, so a day without a snapshot does not end
    it. ``valid_to`` is the first snapshot date after the period, or null if it is still open. Both
    window partitions hold at most one row per day.
    """
    date_window = Window.partitionBy("catalog_name").orderBy("snapshot_date")
    calendar = (
        snapshots.select("catalog_name", "snapshot_date")
        .distinct()
        .withColumn("day_no", row_number().over(date_window))
        .withColumn("next_day", lead("snapshot_date").over(date_window))
    )
    listing_key = ["catalog_name", "item_id", "country"]
    days_listed = row_number().over(Window.partitionBy(*listing_key).orderBy("day_no"))
    return (
        lookup(
            valid_listings(snapshots).distinct(),
            calendar,
            ["catalog_name", "snapshot_date"],
        )
        .withColumn("days_unlisted", col("day_no") - days_listed)
        .groupBy(*listing_key, "days_unlisted")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_day", "day_no").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .drop("days_unlisted")
    )


def unlisted_items(clicks: DataFrame, snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return clicked items that are in no catalog on ``as_of``, with their last listed date."""
    click_stats = clicks.groupBy("item_id").agg(
        count("*").alias("click_count"), count_distinct("client_id").alias("clients")
    )
    last_listed = (
        valid_listings(snapshots)
        .filter(col("snapshot_date") <= as_of)
        .groupBy("item_id")
        .agg(F.max("snapshot_date").alias("last_listed"))
    )
    return click_stats.join(last_listed, "item_id", "left").filter(
        ~col("last_listed").eqNullSafe(as_of)
    )
