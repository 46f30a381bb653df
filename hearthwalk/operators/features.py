"""Build the booking model's ten features and its label for every viewed (client, item) pair.

Six features come from the client's latest view of the item, and four from their latest search.
Functions that take ``pages`` expect the output of ``feature_pages``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from hearthwalk.functions.text import amenity_flags, is_integer_string, number_or_zero
from hearthwalk.operators.clickstream import (
    ITEM_PAGE,
    PAIR,
    SEARCH_PAGE,
    with_hit_seconds,
)
from hearthwalk.operators.joins import lookup, lookup_bytes, sized_lookup
from hearthwalk.operators.ordering import latest_per_key, running_max
from hearthwalk.operators.pages import (
    DIMENSIONS,
    RECENCY,
    SEARCH_DIMENSIONS,
    merge_duplicate_hits,
    page_hits,
    pages_and_bookings,
)
from hearthwalk.sources.scratch import stage, stage_and_measure

# The model's features, in feature index order.
ITEM_FEATURES = (
    "product_pax",
    "product_stars",
    "product_bedrooms",
    "product_wifi",
    "product_pool",
    "product_pets",
)
SEARCH_FEATURES = ("pax", "pets", "wifi", "pool")
FEATURES = ITEM_FEATURES + SEARCH_FEATURES

SEARCH_NUMBERS = ("pax", "pets")

# Placeholders that the site's tracking sends for missing values.
NO_ITEM = "Not Applicable"
VIEW_PLACEHOLDERS = ("NaN",)
SEARCH_PLACEHOLDERS = ("None", "Not Applicable", "", "5 normandie", "n")

_FEATURE_DIMENSIONS = {
    ITEM_PAGE: ("product_id", *ITEM_FEATURES),
    SEARCH_PAGE: SEARCH_DIMENSIONS,
}


def feature_hits(sessions: DataFrame, *categories: str) -> DataFrame:
    """Return page hits with the model's dimensions, without merging duplicates.

    ``categories`` defaults to both item and search pages.
    """
    categories = categories or (ITEM_PAGE, SEARCH_PAGE)
    dimension_names = [
        name for category in categories for name in _FEATURE_DIMENSIONS[category]
    ]
    return page_hits(sessions, categories, dimension_names)


def feature_pages(sessions: DataFrame, *categories: str) -> DataFrame:
    """Return one row per view or search in a single scan, optionally limited to ``categories``."""
    return merge_duplicate_hits(feature_hits(sessions, *categories))


def feature_history(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``feature_pages`` and (session_date, client_id, item_id) bookings in a single scan."""
    return split_history(stage(history_rows(sessions)))


def history_rows(sessions: DataFrame) -> DataFrame:
    """Return ``feature_history`` as one table. Each row depends only on its own export date."""
    dimension_names = [name for names in _FEATURE_DIMENSIONS.values() for name in names]
    return pages_and_bookings(sessions, list(_FEATURE_DIMENSIONS), dimension_names)


def split_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored ``history_rows`` into the pages and bookings of ``feature_history``."""
    bookings = history.selectExpr(
        "session_date", "client_id", "booked_item AS item_id"
    ).dropna()
    return history.filter("booked_item IS NULL").drop("booked_item"), bookings


def item_views(pages: DataFrame) -> DataFrame:
    """Return the views that identify an item, with its ``item_id`` and raw item features."""
    valid_views = pages.filter(
        (col("event_category") == ITEM_PAGE) & (col("product_id") != NO_ITEM)
    )
    return valid_views.select(
        "client_id", col("product_id").alias("item_id"), *RECENCY, *ITEM_FEATURES
    )


def searches(pages: DataFrame) -> DataFrame:
    """Return the searches that have a non-null client, with their raw dimensions."""
    valid_searches = pages.filter(
        (col("event_category") == SEARCH_PAGE) & col("client_id").isNotNull()
    )
    return valid_searches.select("client_id", *RECENCY, *SEARCH_DIMENSIONS)


def latest_item_view(views: DataFrame) -> DataFrame:
    """Return the latest view per non-null client and item. Older views never fill in its nulls."""
    return latest_per_key(views.filter("client_id IS NOT NULL"), PAIR, RECENCY)


def latest_search(
    searches_df: DataFrame, keys: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Return the latest search per ``keys``, merging its duplicates in a single aggregation.

    The maximum (recency, value) struct selects both the latest search and the maximum value among
    its duplicates. The input therefore needs no prior deduplication, and may be a stream.
    """
    latest = searches_df.groupBy(*keys).agg(
        *[F.max(struct(*RECENCY, name)).alias(name) for name in SEARCH_DIMENSIONS]
    )
    recency_columns = [f"pax.{name}" for name in RECENCY]
    return latest.select(
        *keys, *recency_columns, *[f"{name}.{name}" for name in SEARCH_DIMENSIONS]
    )


def replace_tokens(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str]
) -> DataFrame:
    """Replace values in ``columns`` that exactly match one of ``placeholders`` with ``'0'``."""
    return df.replace(list(placeholders), "0", subset=list(columns))


def cast_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to integers. Nulls, placeholders and other invalid values become 0."""
    return df.withColumns({name: number_or_zero(col(name)) for name in columns})


def view_features(views: DataFrame) -> DataFrame:
    """Cast the six item features of each view to integers."""
    return cast_features(views, ITEM_FEATURES)


def search_features(searches_df: DataFrame) -> DataFrame:
    """Derive the four integer features of each search."""
    with_flags = searches_df.withColumns(amenity_flags(col("amenities"))).drop(
        "amenities"
    )
    return cast_features(with_flags, SEARCH_NUMBERS)


def attach_search_features(views: DataFrame, latest_searches: DataFrame) -> DataFrame:
    """Add the values of the client's latest search, which are null if there is none."""
    return lookup(views, latest_searches.drop(*RECENCY), ["client_id"], "left")


def attach_booking_label(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``booking_flag``: 1 for a booked pair and null otherwise."""
    return views.join(
        bookings.select(*PAIR, lit(1).alias("booking_flag")), PAIR, "left"
    )


def fill_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with 0, for rows where a left join matched no search or booking."""
    return df.fillna(0, subset=list(columns))


def pair_features(pages: DataFrame) -> DataFrame:
    """Return each viewed pair with its ``FEATURES`` and the ``session_date`` of its latest view."""
    views = view_features(latest_item_view(item_views(pages)))
    joined = attach_search_features(
        views, search_features(latest_search(searches(pages)))
    )
    return fill_nulls(joined, SEARCH_FEATURES).select(*PAIR, "session_date", *FEATURES)


def bookers(pages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the distinct ``client_id`` of clients who booked an item that they also viewed."""
    viewed_and_booked = lookup(
        item_views(pages), bookings.select(*PAIR), PAIR, "left_semi"
    )
    return viewed_and_booked.select("client_id").distinct()


def keep_bookers(pages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Filter ``pages`` to the clients returned by ``bookers``.

    Few clients book, so filtering before building features saves work. The pages are not shuffled
    if the measured size of the bookers is small enough to broadcast.
    """
    size_bytes = F.sum(lookup_bytes("client_id"))
    clients, metrics = stage_and_measure(bookers(pages, bookings), size=size_bytes)
    return sized_lookup(
        pages, clients, metrics["size"] or 0, ["client_id"], "left_semi"
    )


def label_features(pages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Build the training table: viewed pairs with ``FEATURES``, ``booking_flag`` and ``booker``."""
    labelled = fill_nulls(
        attach_booking_label(pair_features(pages), bookings), ["booking_flag"]
    )
    booker_flags = bookers(pages, bookings).withColumn("booker", lit(True))
    with_flags = lookup(labelled, booker_flags, ["client_id"], "left").fillna(
        {"booker": False}
    )
    return with_flags.select(*PAIR, *FEATURES, "booking_flag", "booker")


def features_as_of(
    sessions: DataFrame, dates: Sequence[date], history_days: int, outcome_days: int
) -> DataFrame:
    """Compute point-in-time ``FEATURES`` for each ``as_of`` date in ``dates``.

    Each date covers the pairs viewed in the ``history_days`` ending on it. ``booked_before`` flags
    pairs booked in that window, and ``booked_next`` those booked in the following
    ``outcome_days``. Windows use only the session's export date, so late-arriving data cannot
    leak in. All dates share one scan.
    """

    def explode_as_of_dates(df: DataFrame, max_day_offset: int) -> DataFrame:
        """Replicate each row per date whose window contains it, keyed by (as_of, client_id)."""
        exploded = df.withColumn("as_of", explode(lit(sorted(set(dates)))))
        return (
            exploded.withColumn("day", date_diff("session_date", "as_of"))
            .filter(
                col("day").between(1 - history_days, max_day_offset)
                & ~isnull("client_id")
            )
            .withColumn("client_id", struct("as_of", "client_id"))
        )

    pages, bookings = feature_history(sessions)
    flags = expr("max(int(day <= 0)) AS booked_before"), expr(
        "max(int(day > 0)) booked_next"
    )
    outcomes = explode_as_of_dates(bookings, outcome_days).groupBy(*PAIR).agg(*flags)
    labelled = (
        pair_features(explode_as_of_dates(pages, 0))
        .join(outcomes, PAIR, "left")
        .fillna(0)
    )
    return labelled.select(
        "client_id.*", "item_id", *FEATURES, "booked_before", "booked_next"
    )


def cast_failures(pages: DataFrame) -> DataFrame:
    """Report feature values that are neither integers nor known placeholders, with date ranges.

    These are scored as 0, so a new kind of invalid value would otherwise go unnoticed.
    """
    cleaned = replace_tokens(pages, ITEM_FEATURES, VIEW_PLACEHOLDERS)
    cleaned = replace_tokens(cleaned, SEARCH_NUMBERS, SEARCH_PLACEHOLDERS)

    def build_dimension_array(names: Sequence[str]) -> Column:
        structs = (
            f"struct({DIMENSIONS[name]} AS dim_index, {name} AS raw_value)"
            for name in names
        )
        return expr(f"array({', '.join(structs)})")

    raw_values = when(
        col("event_category") == SEARCH_PAGE, build_dimension_array(SEARCH_NUMBERS)
    ).when(~col("product_id").eqNullSafe(NO_ITEM), build_dimension_array(ITEM_FEATURES))
    return (
        cleaned.select("session_date", inline(raw_values))
        .filter(~is_integer_string(col("raw_value")))
        .groupBy("dim_index", "raw_value")
        .agg(
            count("*").alias("occurrences"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
        )
    )


def attach_search_as_of(pages: DataFrame) -> DataFrame:
    """Join each view to the client's latest search in or before the same second, or to nulls.

    Unlike the latest search overall, this cannot leak post-booking activity. The as-of join is a
    running maximum over the union of searches and views, which avoids a many-to-many join.
    """
    timestamped_searches = with_hit_seconds(searches(pages)).filter(
        "hit_sec IS NOT NULL"
    )
    latest_per_second = search_features(
        latest_search(timestamped_searches, ["client_id", "hit_sec"])
    )
    search = struct(col("hit_sec").alias("search_sec"), *SEARCH_FEATURES).alias(
        "search"
    )
    views = (
        with_hit_seconds(item_views(pages)).select(*PAIR, "hit_sec").dropna().distinct()
    )

    # Searches have a null item_id and nulls sort first, so they precede views in the same second.
    timeline = views.unionByName(
        latest_per_second.select("client_id", "hit_sec", search),
        allowMissingColumns=True,
    )
    forward_filled = running_max(
        timeline, ["client_id"], ["hit_sec", "item_id"], col("search"), "last"
    )
    return forward_filled.filter("item_id IS NOT NULL").select(
        *PAIR, col("hit_sec").alias("view_sec"), "last.*"
    )
