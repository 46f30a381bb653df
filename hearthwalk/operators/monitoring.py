"""Data quality checks on the model's input: missing values and feature drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, when

from hearthwalk.operators import features
from hearthwalk.operators.features import FEATURES, ITEM_FEATURES, SEARCH_NUMBERS
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import create_literal_df


def null_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return (column_name, total_rows, null_rows). ``columns`` maps reported names to columns."""
    counts = df.agg(
        count("*").alias("total_rows"),
        *[
            count_if(col(column).isNull()).alias(name)
            for name, column in columns.items()
        ],
    )
    profile = counts.unpivot("total_rows", list(columns), "column_name", "null_rows")
    return profile.select("column_name", "total_rows", "null_rows")


def count_missing_features(pages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count nulls per model column across viewed client-item pairs, before zero imputation."""
    views = features.latest_item_view(features.item_views(pages))
    raw_features = features.attach_search_features(
        features.attach_booking_label(views, bookings),
        features.latest_search(features.searches(pages)),
    )
    source_cols = {name: name for name in (*ITEM_FEATURES, *SEARCH_NUMBERS)}
    source_cols |= {
        "wifi": "amenities",
        "pool": "amenities",
        "booking_flag": "booking_flag",
    }
    return null_profile(raw_features, source_cols)


def population_stability(pairs: DataFrame, is_recent: Column) -> DataFrame:
    """Compute each feature's population stability index (PSI) between recent and earlier pairs.

    Each distinct value is a bin. Additive smoothing of 0.5 per bin in both groups ensures that a
    value missing from one group still contributes. ``psi`` is null if either group is empty.
    """
    flagged = pairs.withColumn("is_recent", is_recent)
    histogram = stage(
        flagged.unpivot("is_recent", list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if(col("is_recent")).alias("recent"),
            count_if(~col("is_recent")).alias("earlier"),
        )
    )
    feature_totals = histogram.groupBy("feature").agg(
        count("*").alias("bins"),
        F.sum("recent").alias("recent_rows"),
        F.sum("earlier").alias("earlier_rows"),
    )
    p_recent, p_earlier = (
        (col(group) + 0.5) / (col(f"{group}_rows") + 0.5 * col("bins"))
        for group in ("recent", "earlier")
    )
    has_both_groups = (col("recent_rows") > 0) & (col("earlier_rows") > 0)
    drift = (
        lookup(histogram, feature_totals, ["feature"])
        .groupBy(*feature_totals.columns)
        .agg(
            F.sum(
                when(
                    has_both_groups, (p_recent - p_earlier) * log(p_recent / p_earlier)
                )
            ).alias("psi")
        )
    )
    feature_names = create_literal_df(
        pairs.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return feature_names.join(drift, "feature", "left").fillna(
        0, ["bins", "recent_rows", "earlier_rows"]
    )
