"""Derived input tables shared by jobs and queries."""

from __future__ import annotations

from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.operators.affinity import score_edges
from hearthwalk.operators.catalog import attach_country, union_catalogs
from hearthwalk.operators.clickstream import (
    click_entries,
    distinct_bookings,
    distinct_clicks,
)
from hearthwalk.operators.features import feature_history, feature_pages, label_features
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import Tables

if TYPE_CHECKING:
    from hearthwalk.jobs.stores import PageStore


def load_catalog_snapshot(tables: Tables, day: date) -> DataFrame:
    """Load (item_id, country) from both catalogs' snapshots for ``day``."""
    return union_catalogs(tables.snapshots(DateRange.of(day)))


def load_country_clicks(tables: Tables, days: DateRange) -> DataFrame:
    """Load (client_id, hit_sec, item_id, country) for ``days``, using the last day's catalog."""
    clicks = attach_country(
        distinct_clicks(tables.sessions(days)), load_catalog_snapshot(tables, days.last)
    )
    return clicks.select("client_id", "hit_sec", "item_id", "country")


def load_country_clicks_with_duplicates(tables: Tables, days: DateRange) -> DataFrame:
    """Like ``load_country_clicks``, but skip the dedup shuffle; use if duplicates are harmless."""
    return attach_country(
        click_entries(tables.sessions(days)), load_catalog_snapshot(tables, days.last)
    )


def build_blended_edges(tables: Tables, config: RunConfig) -> DataFrame:
    """Build scored edges for the click window, blended with the external model's predictions."""
    return score_edges(
        load_country_clicks(tables, config.click_window),
        tables.propensity_feed(),
        config,
    )


def stage_page_events(tables: Tables, config: RunConfig) -> DataFrame:
    """Stage the views and searches in the feature window.

    Custom dimensions account for most of the export's size. Staging this narrow table means they
    are scanned once, however many downstream branches read views and searches.
    """
    return stage(feature_pages(tables.sessions(config.feature_window)))


def booked_pairs(tables: Tables, config: RunConfig) -> DataFrame:
    """Return the distinct (client, item) pairs booked in the feature window."""
    return distinct_bookings(tables.sessions(config.feature_window))


def load_pages_and_booked_pairs(
    tables: Tables, config: RunConfig, store: PageStore | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the ``stage_page_events`` rows and distinct booked pairs in one feature window scan.

    If ``store`` is given, only the days missing from it are scanned.
    """
    if store is not None:
        return store.read(config.feature_window)
    pages, bookings = feature_history(tables.sessions(config.feature_window))
    return pages, bookings.drop("session_date").distinct()


def build_training_table(
    tables: Tables, config: RunConfig, store: PageStore | None = None
) -> DataFrame:
    """Build the features and label for every (client, item) pair viewed in the feature window."""
    return label_features(*load_pages_and_booked_pairs(tables, config, store))
