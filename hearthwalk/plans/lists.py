"""Queries that maintain and evaluate previously delivered recommendation lists."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from hearthwalk.config import RunConfig
from hearthwalk.jobs.inputs import load_catalog_snapshot
from hearthwalk.operators import list_quality, lists
from hearthwalk.operators.clickstream import PAIR, clicked_pairs, distinct_bookings
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources.daily import collect_distinct_days
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import Tables


def current_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's latest well-formed recommendation list."""
    return lists.current_lists(
        lists.archived_lists(Tables(spark, folder).pushed_lists())
    )


def repair_stale_lists(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Remove items from the current lists that are no longer in the catalog on the run date."""
    catalog = load_catalog_snapshot(Tables(spark, folder), config.run_date)
    return lists.remove_unavailable(
        current_lists(spark, folder), catalog, config.min_items
    )


def list_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn between each list and the client's previous list."""
    return lists.compute_list_churn(
        lists.archived_lists(Tables(spark, folder).pushed_lists())
    )


def list_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranking metrics per list date, using next-day clicks as the ground truth."""
    tables = Tables(spark, folder)
    delivered = stage(lists.archived_lists(tables.pushed_lists()))
    next_days = [
        day + timedelta(days=1) for day in collect_distinct_days(delivered, "list_date")
    ]
    clicks = clicked_pairs(
        tables.sessions().filter(col("session_date").isin(next_days)), True
    )
    ground_truth = stage(
        clicks.select(*PAIR, date_sub("session_date", 1).alias("list_date"))
    )
    matched_lists = list_quality.match_lists(delivered, ground_truth, lists.LIST_KEY)
    return list_quality.mean_quality(matched_lists, ["list_date"])


def booking_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each booking to the latest list containing the item in the prior week, if any."""
    tables = Tables(spark, folder)
    delivered = lists.archived_lists(tables.pushed_lists())
    return list_quality.attribute_bookings(
        stage(distinct_bookings(tables.sessions())), delivered
    )


def list_catalog_coverage(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of item exposure per country."""
    tables = Tables(spark, folder)
    delivered = lists.archived_lists(tables.pushed_lists())
    return list_quality.catalog_coverage(
        delivered, load_catalog_snapshot(tables, config.yesterday)
    )
