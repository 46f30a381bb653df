"""Flatten nested sessions into hits, clicks and bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    flatten,
    inline,
    inline_outer,
    posexplode_outer,
)

from hearthwalk.functions.timing import hit_epoch_seconds

# The export's e-commerce action codes.
CLICK = "2"
BOOKING = "6"

# Event categories of the two page types, and the event action for opening a page.
ITEM_PAGE = "product detail"
SEARCH_PAGE = "lister"
PAGE_OPEN = "page open"

VISIT_COLUMNS = ("session_date", "client_id", "visit_id", "visit_start")
CLICK_KEY = ("client_id", "hit_sec", "item_id")
PAIR = ["client_id", "item_id"]

# Maps each flattened column name to its field path in the hit struct.
HIT_FIELDS = {
    "time_ms": "time_ms",
    "hit_number": "hit_number",
    "event_category": "event_info.event_category",
    "event_action": "event_info.event_action",
    "action_type": "ecommerce_action.action_type",
    "product": "product",
    "custom_dimensions": "custom_dimensions",
}


def flatten_hits(
    sessions: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Explode sessions to one row per hit, with the visit columns and the given ``HIT_FIELDS``.

    Exploding ``hits`` directly would make the scan read every nested field. Zipping the selected
    fields first lets schema pruning skip the rest, especially the large custom dimensions. With
    ``keep_empty``, a session without hits yields one row with null hit fields.
    """
    zipped_fields = arrays_zip(
        *[col(f"hits.{HIT_FIELDS[name]}").alias(name) for name in fields]
    )
    return sessions.select(
        *VISIT_COLUMNS, (inline_outer if keep_empty else inline)(zipped_fields)
    )


def flatten_products(hits: DataFrame) -> DataFrame:
    """Explode hits to one row per product entry, with its SKU as ``item_id``."""
    return hits.withColumn("item_id", explode("product.product_sku")).drop("product")


def filter_action(hits: DataFrame, *action_types: str) -> DataFrame:
    """Keep the hits with one of the given e-commerce actions."""
    return hits.filter(col("action_type").isin(*action_types))


def opens_page(*categories: str) -> Column:
    """Return a predicate matching flattened page-open hits in the given categories."""
    return col("event_category").isin(*categories) & (col("event_action") == PAGE_OPEN)


def filter_event(hits: DataFrame, *categories: str) -> DataFrame:
    """Keep the page-open hits in the given categories."""
    return hits.filter(opens_page(*categories))


def with_hit_seconds(hits: DataFrame) -> DataFrame:
    """Add ``hit_sec``, the epoch second of each hit; null if the hit has no time."""
    return hits.withColumn(
        "hit_sec", hit_epoch_seconds(col("visit_start"), col("time_ms"))
    )


def product_actions(sessions: DataFrame, *action_types: str) -> DataFrame:
    """Return the given product actions with a non-null client and item, including duplicates."""
    hits = flatten_hits(sessions, "time_ms", "action_type", "product")
    entries = flatten_products(with_hit_seconds(filter_action(hits, *action_types)))
    return entries.filter("client_id IS NOT NULL AND item_id IS NOT NULL")


def click_entries(sessions: DataFrame) -> DataFrame:
    """Return clicks with a non-null client, item and timestamp, including duplicates."""
    return product_actions(sessions, CLICK).filter("hit_sec IS NOT NULL")


def distinct_clicks(sessions: DataFrame, per_day: bool = False) -> DataFrame:
    """Return clicks deduplicated on (client_id, hit_sec, item_id).

    With ``per_day``, a click that was exported on several days is kept for each ``session_date``.
    """
    date_columns = ["session_date"] if per_day else []
    return click_entries(sessions).select(*date_columns, *CLICK_KEY).distinct()


def clicked_pairs(sessions: DataFrame, per_day: bool = False) -> DataFrame:
    """Return the distinct clicked (client_id, item_id) pairs, overall or per ``session_date``."""
    date_columns = ["session_date"] if per_day else []
    return click_entries(sessions).select(*date_columns, *PAIR).distinct()


def distinct_bookings(sessions: DataFrame) -> DataFrame:
    """Return each booked (client_id, item_id), with its earliest export date as ``first_date``."""
    entries = product_actions(sessions, BOOKING)
    return entries.groupBy(*PAIR).agg(F.min("session_date").alias("first_date"))


def hit_product_table(sessions: DataFrame) -> DataFrame:
    """Flatten the export for analysts: all hits, one row per product, without deduplication."""
    hits = sessions.select(*VISIT_COLUMNS, explode("hits").alias("hit")).filter(
        "hit IS NOT NULL"
    )
    return hits.select(
        "session_date",
        "client_id",
        "visit_id",
        "hit.hit_number",
        hit_epoch_seconds(col("visit_start"), col("hit.time_ms")).alias("hit_sec"),
        "hit.event_info.event_category",
        "hit.event_info.event_action",
        "hit.ecommerce_action.action_type",
        posexplode_outer("hit.product.product_sku").alias("product_pos", "item_id"),
    ).withColumn("product_pos", col("product_pos") + 1)


def dimension_values(index: int) -> Column:
    """Return the distinct non-null values of custom dimension ``index`` across a session's hits."""
    hit_dimensions = F.filter(
        col("hits.custom_dimensions"), lambda entries: entries.isNotNull()
    )
    matching_entries = F.filter(
        flatten(hit_dimensions),
        lambda entry: (entry["dim_index"] == index) & entry["dim_value"].isNotNull(),
    )
    return array_distinct(matching_entries["dim_value"])
