"""Site traffic reports over the feature window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.jobs import inputs
from hearthwalk.jobs.readiness import check_inputs
from hearthwalk.jobs.stores import ReachStore
from hearthwalk.operators import conversion, sketches
from hearthwalk.operators.clickstream import CLICK, product_actions
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources.scratch import new_scratch_path
from hearthwalk.sources.tables import Tables


def check_nightly_inputs(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Check daily input volumes against their baselines for the week ending on the run date."""
    week = DateRange(config.run_date - timedelta(days=6), config.run_date)
    return check_inputs(Tables(spark, folder), week, new_scratch_path(spark, "checks"))


def booking_funnel(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count daily visits that reach each step of the ordered search, view, booking funnel."""
    return conversion.funnel(Tables(spark, folder).sessions(config.feature_window))


def variant_conversion(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute the booking rate per A/B test variant, excluding clients exposed to more than one."""
    return conversion.variant_rates(
        Tables(spark, folder).sessions(config.feature_window)
    )


def approx_rolling_reach(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate daily and weekly distinct clients per country from stored daily sketches."""
    store = ReachStore(spark, new_scratch_path(spark, "reach"))
    date_range = config.feature_window
    store.summarise(
        inputs.load_country_clicks_with_duplicates(Tables(spark, folder), date_range),
        date_range,
    )
    return store.read(date_range)


def approx_country_overlap(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate client overlap between pairs of countries, which per-country graphs cannot use."""
    clicks_df = inputs.load_country_clicks_with_duplicates(
        Tables(spark, folder), config.feature_window
    )
    return sketches.country_overlap(clicks_df)


def approx_heavy_nodes(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find heavy-hitter clients and items by click share, such as bots and promoted items."""
    sessions_df = Tables(spark, folder).sessions(config.feature_window)
    return sketches.find_heavy_hitters(product_actions(sessions_df, CLICK))


def approx_score_quantiles(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate edge score percentiles per country to monitor the score distribution."""
    return sketches.score_quantiles(
        inputs.build_blended_edges(Tables(spark, folder), config)
    )
