"""Jobs that ingest, convert or incrementally update tables. Each query returns what was stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.jobs import ingest
from hearthwalk.jobs.stores import AffinityStore, ServingListStore, ViewStore
from hearthwalk.operators.lists import archived_lists
from hearthwalk.operators.sessions import daily_sessions
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources import csv_files
from hearthwalk.sources.scratch import new_scratch_path
from hearthwalk.sources.tables import Tables

BACKFILL_DAYS = 6


def land_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the full session export by day and return accepted and rejected row counts."""
    return ingest.ingest_session_export(
        Tables(spark, folder), new_scratch_path(spark, "landed")
    )


def sessions_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the flat event log into nested daily sessions."""
    return daily_sessions(Tables(spark, folder).events())


def backfill_clicks(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Backfill the last six days of the daily click table, rerun one day and return the table."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "backfill")
    ingest.backfill(
        tables, DateRange(config.days_ago(BACKFILL_DAYS), config.yesterday), output_path
    )
    return ingest.backfill(tables, DateRange.of(config.days_ago(3)), output_path)


def read_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import prediction files from the inbox and return each line's status and parsed values."""
    lines_df = Tables(spark, folder).inbox_lines()
    return ingest.import_predictions(lines_df, new_scratch_path(spark, "imported"))


def read_audience_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge audience files from the inbox and return the audience in delivery order."""
    return ingest.import_audience(
        Tables(spark, folder).inbox_lines(), new_scratch_path(spark, "imported")
    )


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the external model's feed to a prediction file and read it back."""
    feed_df = Tables(spark, folder).propensity_feed()
    path = csv_files.write_predictions(feed_df, new_scratch_path(spark, "feed"))
    return csv_files.read_predictions(spark, path)


def write_recommendations(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Archive the previous night's recommendations to a CSV date partition and read them back."""
    day = config.days_ago(2)
    archive_path = new_scratch_path(spark, "archive")
    lists_df = archived_lists(Tables(spark, folder).pushed_lists(DateRange.of(day)))
    csv_files.write_recommendations(lists_df, archive_path, day)
    return csv_files.read_recommendations(spark, archive_path)


def migrate_list_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy list archive to date-partitioned CSV with JSON arrays and read it back."""
    legacy_df = Tables(spark, folder).pushed_lists()
    migrated_df = ingest.migrate_archive(legacy_df, new_scratch_path(spark, "migrated"))
    return migrated_df.withColumn("list_size", size("items"))


def upsert_serving_lists(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Upsert batches into the serving table and return it. One day arrives late and is replayed."""
    tables = Tables(spark, folder)
    store = ServingListStore(spark, new_scratch_path(spark, "serving"))
    late_batch = DateRange.of(config.days_ago(3))
    batches = [
        DateRange(date.min, config.days_ago(5)),
        DateRange.of(config.days_ago(4)),
        DateRange(config.days_ago(2), date.max),
        late_batch,
        late_batch,
    ]
    for date_range in batches:
        store.merge(archived_lists(tables.pushed_lists(date_range)))
    return store.read()


def upsert_view_store(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Upsert the latest views through the run date, replaying yesterday, then expire old views."""
    tables = Tables(spark, folder)
    store = ViewStore(spark, new_scratch_path(spark, "views"))
    store.merge(tables.sessions(DateRange(date.min, config.days_ago(3))))
    for days_ago in (2, 1, 1, 0):
        store.merge(tables.sessions(DateRange.of(config.days_ago(days_ago))))
    store.expire(before=config.days_ago(config.feature_days - 1))
    return store.read()


def incremental_affinity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Update affinity incrementally for the last three days, replaying yesterday, and return it."""
    tables = Tables(spark, folder)
    store = AffinityStore(spark, new_scratch_path(spark, "affinity"), config)
    store.add(
        tables.sessions(DateRange(config.feature_window.first, config.days_ago(4)))
    )
    for days_ago in (3, 2, 1, 1):
        store.add(tables.sessions(DateRange.of(config.days_ago(days_ago))))
    return store.read()
