"""Incremental state stores that let each nightly run read only its own day of input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.functions.timing import SECONDS_PER_DAY, floor_div
from hearthwalk.jobs.inputs import load_country_clicks_with_duplicates
from hearthwalk.operators import affinity, features, sketches
from hearthwalk.operators.clickstream import CLICK_KEY, ITEM_PAGE, PAIR, distinct_clicks
from hearthwalk.sources import files
from hearthwalk.sources.daily import day_partition_path, overwrite_day_partitions
from hearthwalk.sources.merge_table import MergeTable
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import Tables


class ServingListStore:
    """Stores the latest list for each client. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "client_id string, list_date date, items array<string>, first_date date"
        )
        # The site reads this table far more often than it changes, so keep it fully compacted.
        self._table = MergeTable(spark, path, schema, self._newest, max_deltas=0)

    def merge(self, lists: DataFrame) -> None:
        """Upsert (client_id, list_date, items) rows, keeping the latest list for each client."""
        self._table.merge(
            self._newest(lists.withColumn("first_date", col("list_date")))
        )

    def read(self) -> DataFrame:
        """Return (client_id, list_date, items) and ``first_date``, the client's first list date."""
        return self._table.read()

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        merged = df.groupBy("client_id").agg(
            F.max(struct("list_date", "items")).alias("newest"),
            F.min("first_date").alias("first_date"),
        )
        return merged.select("client_id", "newest.*", "first_date")


class ViewStore:
    """Stores the latest view per (client_id, item_id) in one incrementally updated table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "client_id string, item_id string, visit_start bigint, hit_number bigint,"
            " time_ms bigint, visit_id bigint, session_date date, "
        ) + ", ".join(f"{name} int" for name in features.ITEM_FEATURES)
        self._table = MergeTable(
            spark, path, schema, features.latest_item_view, max_deltas=7
        )

    def merge(self, sessions: DataFrame) -> None:
        """Upsert the latest view for each pair. ``sessions`` must contain complete export days."""
        views = features.item_views(features.feature_pages(sessions, ITEM_PAGE))
        self._table.merge(features.view_features(features.latest_item_view(views)))

    def expire(self, before: date) -> None:
        """Delete the pairs whose latest view was exported before the given day."""
        self._table.replace(self._table.read().filter(col("session_date") >= before))

    def read(self) -> DataFrame:
        """Return each pair with the date, visit start and item features of its latest view."""
        views = self._table.read()
        return views.select(
            *PAIR, "session_date", "visit_start", *features.ITEM_FEATURES
        )


class PageStore:
    """Stores views, searches and bookings by export day, extracted once and reused for scoring.

    Each day is a separate partition because exports arrive late: when a pair's latest view leaves
    the feature window, an earlier view still inside the window replaces it. Scores therefore
    exactly match those from a full scan of the window.
    """

    def __init__(self, tables: Tables, path: str) -> None:
        self._tables = tables
        self._path = path

    def extract(self, days: Sequence[date]) -> None:
        """Write or overwrite the partitions for ``days``. Rerun for any day whose export changes."""
        sessions = self._tables.sessions().filter(col("session_date").isin(*days))
        overwrite_day_partitions(
            features.history_rows(sessions), self._path, "session_date", days
        )

    def read(self, days: DateRange) -> tuple[DataFrame, DataFrame]:
        """Return pages and distinct booked pairs for ``days``, backfilling missing partitions."""
        spark = self._tables.spark
        paths = {
            day: day_partition_path(self._path, "session_date", day)
            for day in days.days()
        }
        if missing_days := [
            day for day, path in paths.items() if not files.exists(spark, path)
        ]:
            self.extract(missing_days)
        reader = spark.read.schema(
            features.history_rows(self._tables.sessions()).schema
        )
        history = reader.parquet(self._path).filter(days.covers("session_date"))
        pages, bookings = features.split_history(history)
        return pages, bookings.select(*PAIR).distinct()


class AffinityStore:
    """Stores recency-decayed affinity per (client_id, item_id), matching a full recomputation.

    A click may be re-exported on any later day, so new clicks are deduplicated against a ledger of
    those already counted. The ledger is also a write-ahead log with numbered updates: if a crash
    leaves sums unwritten, the next update recovers them from it.
    """

    def __init__(self, spark: SparkSession, path: str, config: RunConfig) -> None:
        self._config = config
        self._ledger = MergeTable(
            spark,
            f"{path}/clicks",
            "client_id string, hit_sec bigint, item_id string, click_day bigint, update_no bigint",
            max_deltas=30,
            partition_by="click_day",
            bucketed=False,
        )
        self._sums = MergeTable(
            spark,
            f"{path}/sums-decay-{config.decay_base}",
            f"client_id string, item_id string, {affinity.DECAY_SUM_COLUMNS}",
            partial(affinity.add_decay_sums, keys=PAIR),
            max_deltas=7,
        )

    def add(self, sessions: DataFrame) -> None:
        """Add the clicks in ``sessions``, skipping any that were already counted."""
        click_day = floor_div(col("hit_sec"), SECONDS_PER_DAY)
        clicks = stage(distinct_clicks(sessions).withColumn("click_day", click_day))
        self._catch_up()
        update_no = self._ledger.version()
        if update_no > 0:
            # Duplicates share the original's timestamp, so read only the matching day partitions.
            seen_clicks = self._ledger.read(
                stage(clicks.select("click_day").distinct())
            )
            clicks = stage(clicks.join(seen_clicks, list(CLICK_KEY), "left_anti"))
        self._ledger.merge(clicks.withColumn("update_no", lit(update_no)))
        self._sums.merge(affinity.decay_sums(clicks, PAIR, self._config))

    def read(self) -> DataFrame:
        """Return ``click_count``, ``last_sec`` and ``affinity`` for each pair."""
        return affinity.affinity_from_sums(self._sums.read(), PAIR, self._config)

    def _catch_up(self) -> None:
        for update_no in range(self._sums.version(), self._ledger.version()):
            clicks = self._ledger.read().filter(col("update_no") == update_no)
            self._sums.merge(affinity.decay_sums(clicks, PAIR, self._config))


class ReachStore:
    """Stores one compact distinct-count sketch of clicking clients per country and day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._sketches = f"{path}/sketches"

    def summarise(self, clicks: DataFrame, days: DateRange) -> None:
        """Write or overwrite the sketches for ``days`` from (session_date, country, client_id)."""
        daily_sketches = sketches.daily_reach_sketches(clicks)
        overwrite_day_partitions(
            daily_sketches, self._sketches, "session_date", days.days()
        )

    def read(self, days: DateRange) -> DataFrame:
        """Estimate daily and weekly distinct clients in ``days`` using only the stored sketches."""
        reader = self._spark.read.schema(
            "country string, sketch binary, session_date date"
        )
        daily_sketches = reader.parquet(self._sketches).filter(
            days.covers("session_date")
        )
        return sketches.rolling_reach(daily_sketches)


def page_store(tables: Tables, output: str) -> PageStore:
    """Return the page store under ``output``."""
    return PageStore(tables, f"{output}/pages")


def add_days(
    tables: Tables,
    days: DateRange,
    config: RunConfig,
    output: str,
    expire_views: bool = False,
) -> None:
    """Merge the sessions for ``days`` into the page, view, affinity and reach stores in ``output``.

    ``expire_views`` also deletes views older than the feature window, rewriting the view store.
    """
    spark = tables.spark
    sessions = tables.sessions(days)
    page_store(tables, output).extract(days.days())
    view_store = ViewStore(spark, f"{output}/views")
    view_store.merge(sessions)
    if expire_views:
        view_store.expire(before=config.feature_window.first)
    AffinityStore(spark, f"{output}/affinity", config).add(sessions)
    ReachStore(spark, f"{output}/reach").summarise(
        load_country_clicks_with_duplicates(tables, days), days
    )
