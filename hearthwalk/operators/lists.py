"""Operations on recommendation lists: (client_id, list_date, items), with items in rank order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from hearthwalk.functions.text import is_quoted_list, parse_quoted_list
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import latest_per_key

LIST_KEY = ["client_id", "list_date"]


def archived_lists(archive: DataFrame) -> DataFrame:
    """Parse the legacy archive, keeping the maximum valid ``list_text`` per client and date."""
    valid = archive.filter(is_quoted_list(col("list_text")))
    deduplicated = valid.groupBy(*LIST_KEY).agg(F.max("list_text").alias("list_text"))
    return deduplicated.select(
        *LIST_KEY, parse_quoted_list(col("list_text")).alias("items")
    )


def malformed_lists(archive: DataFrame) -> DataFrame:
    """Return the legacy archive rows whose ``list_text`` is not a valid list."""
    return archive.filter(~is_quoted_list(col("list_text")))


def pack_lists(ranked_items: DataFrame, *keys: str) -> DataFrame:
    """Collect (list_rank, item_id) rows into one rank-ordered ``items`` array per key."""
    entries = sort_array(collect_list(struct("list_rank", "item_id")))
    return ranked_items.groupBy(*keys).agg(entries["item_id"].alias("items"))


def unpack_lists(lists: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item_id``, with a 1-based ``list_rank``."""
    entries = lists.select("*", posexplode("items").alias("list_rank", "item_id"))
    return entries.drop("items").withColumn("list_rank", col("list_rank") + 1)


def current_lists(lists: DataFrame) -> DataFrame:
    """Return the latest list for each client."""
    return latest_per_key(lists, ["client_id"], ["list_date"])


def remove_unavailable(
    lists: DataFrame, catalog: DataFrame, min_items: int
) -> DataFrame:
    """Remove items missing from ``catalog`` and withdraw lists shorter than ``min_items``."""
    available_items = (
        catalog.select("item_id").distinct().withColumn("available", lit(True))
    )
    available_entry = when(col("available"), struct("list_rank", "item_id"))
    filtered = (
        lookup(unpack_lists(lists), available_items, ["item_id"], "left")
        .groupBy(*LIST_KEY)
        .agg(
            sort_array(collect_list(available_entry))["item_id"].alias("items"),
            count_if(col("available").isNull()).cast("int").alias("removed"),
        )
    )
    is_withdrawn = size("items") < min_items
    status = (
        when(is_withdrawn, "withdrawn")
        .when(col("removed") > 0, "shortened")
        .otherwise("unchanged")
    )
    items = when(is_withdrawn, array()).otherwise(col("items"))
    return filtered.select(
        *LIST_KEY, status.alias("status"), "removed", items.alias("items")
    )


def compute_list_churn(lists: DataFrame) -> DataFrame:
    """Compare each list with the client's previous one. A window holds at most one row per day."""
    window = Window.partitionBy("client_id").orderBy("list_date")
    with_previous = lists.withColumns(
        {
            "previous_date": lag("list_date").over(window),
            "previous_items": lag("items").over(window),
        }
    ).filter("previous_date IS NOT NULL")

    # After sorting by item, an item present in both lists has its two ranks in adjacent entries.
    entries = sort_array(concat(_with_ranks("items"), _with_ranks("previous_items")))
    shifts = zip_with(
        "entries",
        F.slice("entries", 2, size("entries")),
        lambda left, right: when(
            left["item"] == right["item"], right["rank"] - left["rank"]
        ),
    )
    with_shifts = with_previous.withColumn("entries", entries).withColumn(
        "shifts", array_compact(shifts)
    )
    retained_count = size("shifts")
    total_shift = aggregate("shifts", lit(0.0), lambda acc, shift: acc + shift)
    return with_shifts.select(
        *LIST_KEY,
        "previous_date",
        retained_count.alias("kept"),
        (size("items") - retained_count).alias("added"),
        (size("previous_items") - retained_count).alias("dropped"),
        try_divide(total_shift, retained_count).alias("mean_shift"),
    )


def _with_ranks(items_col: str) -> Column:
    return transform(
        items_col, lambda item, rank: struct(item.alias("item"), rank.alias("rank"))
    )
