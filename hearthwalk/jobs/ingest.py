"""Jobs that ingest raw exports and inbox files into clean tables and quarantine invalid rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    size,
    to_date,
)

from hearthwalk.config import DateRange
from hearthwalk.operators.audience import audience_members, order_audience
from hearthwalk.operators.catalog import attach_daily_country
from hearthwalk.operators.clickstream import CLICK_KEY, distinct_clicks
from hearthwalk.operators.lists import archived_lists, malformed_lists
from hearthwalk.operators.sessions import (
    to_export_schema,
    daily_sessions,
    deduplicate_sessions,
    rejection_reason,
)
from hearthwalk.sources import files, inbox, schemas
from hearthwalk.sources.csv_files import read_recommendations, write_recommendation_days
from hearthwalk.sources.daily import collect_distinct_days, overwrite_day_partitions
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import CATALOG_NAMES, Tables

log = logging.getLogger(__name__)


def ingest_session_export(
    tables: Tables, output: str, days: DateRange | None = None
) -> DataFrame:
    """Ingest the session export, optionally limited to ``days``, and return daily row counts.

    Valid sessions are deduplicated and written by day to ``output/web_sessions.parquet``, where
    ``Tables(spark, output)`` reads them. Invalid ones go to ``output/rejected_sessions`` with their
    ``reason``. Re-ingesting a day overwrites only that day's partition.
    """
    spark = tables.spark
    target = Tables(tables.spark, output)
    if files.is_same_path(
        spark, tables.path("web_sessions"), target.path("web_sessions")
    ):
        raise ValueError("the export cannot be landed on top of itself")
    schemas.check_schema(
        spark.read.parquet(tables.path("web_sessions")).schema, schemas.SESSIONS
    )
    export = tables.sessions(days).withColumn("reason", rejection_reason())
    # These counts only need to read the client ids and one field of the hits.
    input_counts = stage(
        export.groupBy("session_date").agg(
            count("*").alias("rows_read"),
            count_if(col("reason") == "no_client").alias("no_client"),
            count_if(col("reason") == "no_hits").alias("no_hits"),
        )
    )
    export_days = collect_distinct_days(input_counts, "session_date")

    # Count input, duplicate and output rows independently so that reconciliation exposes lost rows.
    valid_sessions = deduplicate_sessions(
        export.filter("reason IS NULL").drop("reason")
    )
    duplicate_counts = overwrite_day_partitions(
        valid_sessions,
        target.path("web_sessions"),
        "session_date",
        export_days,
        tally="repeats",
    )
    rejected = export.filter("reason IS NOT NULL")
    overwrite_day_partitions(
        rejected, f"{output}/rejected_sessions", "session_date", export_days
    )

    output_counts = (
        target.sessions(days)
        .groupBy("session_date")
        .agg(
            count("*").alias("rows_kept"),
            F.sum(size("hits.hit_number")).alias("hits_kept"),
        )
    )
    duplicates_by_day = map_from_arrays(
        lit(list(duplicate_counts)).cast("array<date>"),
        lit(list(duplicate_counts.values())).cast("array<bigint>"),
    )
    counts = input_counts.withColumn("repeats", duplicates_by_day[col("session_date")])
    return counts.join(output_counts, "session_date", "left").fillna(0)


def import_events(events: DataFrame, output: str) -> None:
    """Sessionize full days of events and overwrite those days in ``output/web_sessions.parquet``."""
    days = collect_distinct_days(
        events.select(to_date("ts").alias("day")).dropna(), "day"
    )
    path = Tables(events.sparkSession, output).path("web_sessions")
    overwrite_day_partitions(
        to_export_schema(daily_sessions(events)), path, "session_date", days
    )


def backfill(tables: Tables, days: DateRange, output: str) -> DataFrame:
    """Backfill clicks using each day's catalog snapshot and return the full click table.

    All days are processed in one pass and overwrite their own partitions of ``output/clicks``.
    Missing snapshots are logged, with no fallback to another day's snapshot.
    """
    for catalog_name, day in find_missing_snapshots(tables, days):
        log.warning("the %s catalog has no snapshot for %s", catalog_name, day)
    daily_clicks = distinct_clicks(tables.sessions(days), per_day=True)
    clicks = attach_daily_country(daily_clicks, tables.snapshots(days)).select(
        col("session_date").alias("click_date"), *CLICK_KEY, "country"
    )
    overwrite_day_partitions(clicks, f"{output}/clicks", "click_date", days.days())
    return _read_back(clicks, f"{output}/clicks")


def find_missing_snapshots(tables: Tables, days: DateRange) -> list[tuple[str, date]]:
    """Return the (catalog name, day) pairs within ``days`` that have no snapshot."""
    present = (
        tables.snapshots(days)
        .select("catalog_name", "snapshot_date")
        .distinct()
        .collect()
    )
    expected = {(name, day) for name in CATALOG_NAMES for day in days.days()}
    return sorted(expected - set(map(tuple, present)))


def import_predictions(lines: DataFrame, output: str) -> DataFrame:
    """Parse prediction files and return every line's status and values.

    Valid lines are written to ``output/propensity_feed.parquet`` and invalid ones to
    ``output/rejected_prediction_lines``. Neither path may already exist.
    """
    parsed = stage(inbox.parse_predictions(lines))
    valid_lines = parsed.filter(col("status") == inbox.OK)
    feed = valid_lines.select(
        "client_id", col("item_id").alias("product_id"), "prediction"
    )
    feed.write.parquet(f"{output}/propensity_feed.parquet")
    _quarantine_lines(parsed, f"{output}/rejected_prediction_lines")
    return parsed.drop("line_text")


def import_audience(lines: DataFrame, output: str) -> DataFrame:
    """Merge audience files into one row per client, in delivery order, and return that table.

    The table is written to ``output/push_audience.parquet`` and invalid lines to
    ``output/rejected_audience_lines``. Neither path may already exist.
    """
    parsed = stage(inbox.parse_audience(lines))
    members = order_audience(audience_members(parsed.filter(col("status") == inbox.OK)))
    members.write.parquet(f"{output}/push_audience.parquet")
    _quarantine_lines(parsed, f"{output}/rejected_audience_lines")
    return _read_back(members, f"{output}/push_audience.parquet")


def migrate_archive(legacy_lists: DataFrame, output: str) -> DataFrame:
    """Migrate the legacy list archive to ``output/archive`` and return the full new archive.

    Rows with a malformed list go to ``output/rejected_lists``. A rerun overwrites only the date
    partitions present in ``legacy_lists``.
    """
    days = collect_distinct_days(legacy_lists, "list_date")
    write_recommendation_days(archived_lists(legacy_lists), f"{output}/archive", days)
    overwrite_day_partitions(
        malformed_lists(legacy_lists), f"{output}/rejected_lists", "list_date", days
    )
    return read_recommendations(legacy_lists.sparkSession, f"{output}/archive")


def _quarantine_lines(parsed: DataFrame, path: str) -> None:
    invalid_lines = parsed.filter(col("status") != inbox.OK)
    rejected = invalid_lines.select(*inbox.LINE_COLUMNS, col("status").alias("reason"))
    rejected.write.parquet(path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
