"""Queries for each step from item views and searches to the booking model's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hearthwalk.config import RunConfig
from hearthwalk.functions import text
from hearthwalk.jobs import inputs, training
from hearthwalk.models import trees
from hearthwalk.operators import features, monitoring, pages
from hearthwalk.operators.clickstream import ITEM_PAGE, PAIR, SEARCH_PAGE
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources.scratch import new_scratch_path
from hearthwalk.sources.tables import Tables

OUTCOME_DAYS, OUTCOME_PERIODS = 7, 4


def item_view_dimensions(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Pivot the 24 custom dimensions of each item view in the feature window into columns."""
    return pages.pivot_item_dimensions(
        Tables(spark, folder).sessions(config.feature_window)
    )


def search_dimensions(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Pivot the 6 custom dimensions of each search in the feature window into columns."""
    return pages.pivot_search_dimensions(
        Tables(spark, folder).sessions(config.feature_window)
    )


def drop_placeholder_items(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the views with a non-placeholder item ID, leaving item features as strings."""
    sessions = Tables(spark, folder).sessions(config.feature_window)
    return features.item_views(features.feature_pages(sessions, ITEM_PAGE))


def cast_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the views with a non-placeholder item ID, casting item features to integers."""
    return features.view_features(drop_placeholder_items(spark, folder, config))


def latest_item_views(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the six item features from the latest view of each client-item pair."""
    latest = features.latest_item_view(drop_placeholder_items(spark, folder, config))
    return features.view_features(latest).select(*PAIR, *features.ITEM_FEATURES)


def replace_tokens(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Replace the known placeholders for party size and pets with '0' in every search."""
    searches = search_dimensions(spark, folder, config)
    return features.replace_tokens(
        searches, features.SEARCH_NUMBERS, features.SEARCH_PLACEHOLDERS
    )


def amenity_flags(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count searches per amenities string and derive its wifi and pool flags."""
    searches = search_dimensions(spark, folder, config)
    search_counts = searches.groupBy("amenities").agg(count("*").alias("searches"))
    return search_counts.withColumns(text.amenity_flags(col("amenities")))


def latest_searches(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the four search features from each client's latest search."""
    hits = features.feature_hits(
        Tables(spark, folder).sessions(config.feature_window), SEARCH_PAGE
    )
    latest = features.search_features(features.latest_search(features.searches(hits)))
    return latest.select("client_id", *features.SEARCH_FEATURES)


def attach_search_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Left join each viewed pair's item features to its client's search features."""
    views = latest_item_views(spark, folder, config)
    return features.attach_search_features(
        views, latest_searches(spark, folder, config)
    )


def attach_booking_label(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each viewed pair's item features with a booking flag (1 if booked, else null)."""
    bookings = inputs.booked_pairs(Tables(spark, folder), config)
    return features.attach_booking_label(
        latest_item_views(spark, folder, config), bookings
    )


def fill_nulls(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each viewed pair's latest view date and ten features, filling nulls with zero."""
    return features.pair_features(
        inputs.stage_page_events(Tables(spark, folder), config)
    )


def assemble_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Assemble each viewed pair's feature vector in the model's input order."""
    vector = trees.assemble_features().alias("features")
    return fill_nulls(spark, folder, config).select(*PAIR, vector)


def labelled_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Build the training table: ten features and the booking label for every viewed pair."""
    return inputs.build_training_table(Tables(spark, folder), config)


def keep_bookers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the scoring job's input: features for the pairs viewed by bookers."""
    page_events, bookings = inputs.load_pages_and_booked_pairs(
        Tables(spark, folder), config
    )
    return features.pair_features(features.keep_bookers(page_events, bookings))


def point_in_time_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return features as of the day before each of the last four weeks, with booking labels."""
    as_of_dates = [
        config.days_ago(1 + OUTCOME_DAYS * n) for n in range(OUTCOME_PERIODS, 0, -1)
    ]
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "features")
    return training.write_features_as_of(
        tables, as_of_dates, config.feature_days, OUTCOME_DAYS, output
    )


def search_before_view(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """As-of join each item view to the client's latest search at or before the view."""
    return features.attach_search_as_of(
        inputs.stage_page_events(Tables(spark, folder), config)
    )


def feature_null_profile(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count the nulls in each model column before they are filled with zero."""
    return monitoring.count_missing_features(
        *inputs.load_pages_and_booked_pairs(Tables(spark, folder), config)
    )


def feature_cast_failures(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report the raw feature values that are neither valid integers nor known placeholders."""
    sessions = Tables(spark, folder).sessions(config.feature_window)
    return features.cast_failures(features.feature_pages(sessions))


def feature_drift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for yesterday vs. earlier days."""
    is_recent = col("session_date") == config.yesterday
    return monitoring.population_stability(fill_nulls(spark, folder, config), is_recent)
