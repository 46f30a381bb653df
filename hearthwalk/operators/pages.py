"""Extract item views and searches, and pivot their custom dimensions into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    flatten,
    lit,
    sort_array,
    when,
)

from hearthwalk.functions.codegen import unfused
from hearthwalk.operators.clickstream import (
    BOOKING,
    ITEM_PAGE,
    SEARCH_PAGE,
    VISIT_COLUMNS,
    filter_event,
    flatten_hits,
    opens_page,
)

# Custom dimension name -> index in the site's tracking setup.
COMMON_DIMENSIONS = {"user_id_session": 1, "user_id_user": 2, "variant": 6}
SEARCH_DIMENSIONS = {"pax": 13, "amenities": 27, "pets": 29}
ITEM_DIMENSIONS = {
    "product_id": 59,
    "product_name": 60,
    "product_country": 61,
    "product_region": 62,
    "product_ski_region": 63,
    "product_city": 64,
    "product_type": 65,
    "product_pax": 66,
    "product_bedrooms": 67,
    "product_stars": 68,
    "product_picture_count": 69,
    "product_review_count": 70,
    "product_average_rating": 71,
    "product_discount_percentage": 72,
    "product_discount_absolute": 73,
    "product_contract_type": 74,
    "product_wifi": 75,
    "product_pool": 76,
    "product_pets": 77,
    "product_deposit": 78,
    "product_additional_cost": 79,
}
DIMENSIONS = COMMON_DIMENSIONS | SEARCH_DIMENSIONS | ITEM_DIMENSIONS

# Deduplication key for page views within an event category.
PAGE_KEY = (*VISIT_COLUMNS, "time_ms", "hit_number")

# Sort key for a client's page views; the maximum is the most recent.
RECENCY = ("visit_start", "hit_number", "time_ms", "visit_id", "session_date")

_PAGE_FIELDS = (
    "time_ms",
    "hit_number",
    "event_category",
    "event_action",
    "custom_dimensions",
)


def page_hits(
    sessions: DataFrame, categories: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return one row per page-view hit: ``event_category``, ``PAGE_KEY`` and the named dimensions.

    If a hit repeats a dimension index, the lexicographically largest value is kept. Sorting each
    hit's entries once, descending, puts that value first and avoids exploding the dimensions.
    """
    hits = filter_event(flatten_hits(sessions, *_PAGE_FIELDS), *categories)
    return _with_dimensions(hits, ["event_category", *PAGE_KEY], names)


def pages_and_bookings(
    sessions: DataFrame, categories: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return deduplicated ``page_hits`` and booking rows (``booked_item`` set) in a single scan."""
    hits = flatten_hits(sessions, *_PAGE_FIELDS, "action_type", "product")
    is_page = opens_page(*categories)
    is_booking = col("action_type") == BOOKING
    page_placeholder = when(is_page, array(lit(None).cast("string")))
    booked_skus = when(is_booking, array_compact("product.product_sku"))
    booked_item = explode(flatten(array_compact(array(page_placeholder, booked_skus))))
    exploded = hits.filter(is_page | is_booking).withColumn("booked_item", booked_item)
    key_cols = ["event_category", *PAGE_KEY, "booked_item"]
    return merge_duplicate_hits(
        _with_dimensions(exploded, key_cols, names), "booked_item"
    )


def _with_dimensions(
    hits: DataFrame, key_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    return (
        hits.withColumn("entries", sort_array("custom_dimensions", asc=False))
        .select(*key_cols, "entries.dim_index", "entries.dim_value")
        .select(*key_cols, *[_first_value(name) for name in names])
    )


def _first_value(name: str) -> Column:
    return unfused(
        f"get(dim_value, array_position(dim_index, {DIMENSIONS[name]}) - 1)"
    ).alias(name)


def merge_duplicate_hits(hits: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate ``page_hits``, keeping the lexicographic maximum of each dimension."""
    # max() on strings uses a sort-based aggregate, which is faster with a high-cardinality
    # leading key.
    key_cols = sorted(
        ("event_category", *PAGE_KEY), key=lambda name: name != "visit_start"
    )
    key_cols += extra_keys
    max_exprs = [
        F.max(name).alias(name) for name in hits.columns if name not in key_cols
    ]
    return hits.groupBy(*key_cols).agg(*max_exprs).select(*hits.columns)


def pivot_item_dimensions(sessions: DataFrame) -> DataFrame:
    """Return one row per item view, with all 24 tracked dimensions as columns."""
    names = [*COMMON_DIMENSIONS, *ITEM_DIMENSIONS]
    return merge_duplicate_hits(page_hits(sessions, [ITEM_PAGE], names)).drop(
        "event_category"
    )


def pivot_search_dimensions(sessions: DataFrame) -> DataFrame:
    """Return one row per search, with all 6 tracked dimensions as columns."""
    names = [*COMMON_DIMENSIONS, *SEARCH_DIMENSIONS]
    return merge_duplicate_hits(page_hits(sessions, [SEARCH_PAGE], names)).drop(
        "event_category"
    )
