"""Clean the raw session export, or build one by sessionizing a flat event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_date,
    transform,
    when,
    xxhash64,
)

from hearthwalk.functions.timing import epoch_millis, floor_div
from hearthwalk.operators.clickstream import BOOKING, CLICK, VISIT_COLUMNS
from hearthwalk.operators.joins import fits_broadcast
from hearthwalk.operators.ordering import collect_in_order
from hearthwalk.sources import schemas
from hearthwalk.sources.scratch import stage_and_measure

NO_ACTION = "0"

# Size of a hash table entry with one integer, including the row header and table pointers.
_HASH_BYTES = 56


def rejection_reason() -> Column:
    """Return a session's rejection reason (``no_client`` or ``no_hits``), or null if valid."""
    no_hits = coalesce(array_size("hits.hit_number"), lit(0)) == 0
    return when(col("client_id").isNull(), "no_client").when(no_hits, "no_hits")


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Drop exact duplicates from ``sessions``, recording the number removed in ``repeats``.

    Session rows are wide and duplicates are rare. A scan of the visit key columns finds hashes that
    occur more than once, and only matching rows are shuffled for a full comparison. If those hashes
    are too many to broadcast, all rows are shuffled.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(sessions.columns).agg((count("*") - 1).alias("repeats"))

    visit_hash = xxhash64(*VISIT_COLUMNS)
    counts = sessions.groupBy(visit_hash.alias("_visit")).count()
    dup_hashes, metrics = stage_and_measure(
        counts.filter("count > 1").drop("count"), rows=count("*")
    )
    if not fits_broadcast(dup_hashes, metrics["rows"] * _HASH_BYTES):
        return deduplicate(sessions)
    unique, candidates = (
        sessions.join(broadcast(dup_hashes), visit_hash == col("_visit"), how)
        for how in ("left_anti", "left_semi")
    )
    return deduplicate(candidates).unionByName(unique.withColumn("repeats", lit(0)))


def daily_sessions(events: DataFrame) -> DataFrame:
    """Build one session per user and UTC day, with one hit per distinct event in timestamp order.

    Each session is a single row, so the largest user-day must fit in one. Events are deduplicated
    and sorted first, and only the fields needed for a hit are collected.
    """
    action_type = (
        when(col("event_type") == "click", CLICK)
        .when(col("event_type") == "purchase", BOOKING)
        .otherwise(NO_ACTION)
    )
    distinct = (
        events.dropna(subset=["user_id", "ts"])
        .select("event_id", "ts", "user_id", "event_type", "props")
        .distinct()
        .withColumn("session_date", to_date("ts"))
    )
    # Sort on an is-null flag before each column to get NULLS LAST ordering.
    order = ["ts"]
    for name in ("event_id", "event_type", "props"):
        order += [isnull(name), name]
    event = struct(
        epoch_millis(col("ts")).alias("epoch_ms"),
        action_type.alias("action_type"),
        _extract_json_integer(col("props"), "k").alias("product_sku"),
    )
    grouped = collect_in_order(
        distinct, ["user_id", "session_date"], order, event
    ).withColumn("visit_start", floor_div(col("values")[0]["epoch_ms"], 1000))

    def to_hit(event: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("long").alias("hit_number"),
            (event["epoch_ms"] - 1000 * col("visit_start")).alias("time_ms"),
            event["action_type"].alias("action_type"),
            event["product_sku"].alias("product_sku"),
        )

    return grouped.select(
        col("user_id").cast("string").alias("client_id"),
        "session_date",
        "visit_start",
        transform("values", to_hit).alias("hits"),
    )


def to_export_schema(sessions: DataFrame) -> DataFrame:
    """Convert ``daily_sessions`` to the export schema. The result has clicks but no page views."""

    def to_export_hit(hit: Column) -> Column:
        action = struct(hit["action_type"])
        product = struct(hit["product_sku"])
        null_col = lit(None)
        return struct(
            hit["time_ms"],
            hit["hit_number"],
            null_col,
            action,
            array(product),
            null_col,
        )

    return sessions.select(
        "session_date",
        "client_id",
        col("visit_start").alias("visit_id"),
        "visit_start",
        transform("hits", to_export_hit)
        .cast(schemas.SESSIONS["hits"].dataType)
        .alias("hits"),
    )


def _extract_json_integer(json_text: Column, field: str) -> Column:
    """Extract a JSON field as a decimal string, or null if it is not a 64-bit integer literal.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, which parses as the second element only if the text is exactly one
    complete value.
    """
    sentinel = xxhash64(json_text)
    wrapped = format_string(f'[%s, {{"{field}": %d}}]', json_text, sentinel)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = from_json(wrapped, f"array<struct<{field}: bigint>>", strict_options)[
        field
    ]
    return when(get(values, 1) == sentinel, get(values, 0).cast("string"))
