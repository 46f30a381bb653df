"""Streaming jobs for client journeys: planning sessions and the clicks before a booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hearthwalk.functions.timing import SECONDS_PER_DAY, floor_div
from hearthwalk.operators.clickstream import (
    BOOKING,
    CLICK,
    PAIR,
    distinct_clicks,
    product_actions,
)
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.merge_table import KeyedTable, MergeTable
from hearthwalk.sources.scratch import stage
from hearthwalk.streaming.base import MergeStreamJob


class ClicksBeforeBooking(MergeStreamJob):
    """Matches each booking to the client's clicks on that item within the look-back window.

    State holds the click and booking timestamps per client, item and period, where a period is as
    long as the look-back. Each click is also copied to the next period, so a booking's state entry
    has all its clicks regardless of arrival order. An entry covers at most two periods of distinct
    seconds, and clicks are counted by binary search instead of being joined to bookings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, look_back_sec: int = 7 * SECONDS_PER_DAY
    ) -> None:
        super().__init__(spark, folder)
        self._look_back_sec = look_back_sec
        schema = (
            "client_id string, item_id string, booking_sec bigint,"
            " click_count bigint, first_click_sec bigint, last_click_sec bigint"
        )
        self._matches = KeyedTable(
            spark, f"{folder}/matches", schema, [*PAIR, "booking_sec"]
        )

    def read(self) -> DataFrame:
        """Return each booking with ``click_count``, ``first_click_sec`` and ``last_click_sec``."""
        return self._matches.read()

    def _changes(self, sessions: DataFrame) -> DataFrame:
        hit_sec = col("hit_sec")
        is_click = col("action_type") == CLICK
        period = floor_div(hit_sec, self._look_back_sec)
        return (
            product_actions(sessions, CLICK, BOOKING)
            .filter(hit_sec.isNotNull())
            .withColumn(
                "period", explode(sequence(period, period + is_click.cast("long")))
            )
            .groupBy(*PAIR, "period")
            .agg(
                collect_set(when(is_click, hit_sec)).alias("clicks"),
                collect_set(when(~is_click, hit_sec)).alias("bookings"),
            )
            .filter(size("bookings") > 0)
            .withColumn("clicks", sort_array("clicks"))
        )

    def _apply(self, changes: DataFrame, label: str) -> None:
        def find_click_bounds(booking_sec: Column) -> Column:
            return struct(
                booking_sec.alias("second"),
                self._clicks_up_to(booking_sec - self._look_back_sec - 1).alias(
                    "before"
                ),
                self._clicks_up_to(booking_sec).alias("until"),
            )

        def summarize_clicks(bounds: Column) -> Column:
            count = bounds["until"] - bounds["before"]
            return struct(
                bounds["second"].alias("booking_sec"),
                count.alias("click_count"),
                when(count > 0, get("clicks", bounds["before"])).alias(
                    "first_click_sec"
                ),
                when(count > 0, get("clicks", bounds["until"] - 1)).alias(
                    "last_click_sec"
                ),
            )

        matches = transform(transform("bookings", find_click_bounds), summarize_clicks)
        self._matches.upsert(changes.select(*PAIR, inline(matches)), label)

    def _clicks_up_to(self, cutoff_sec: Column) -> Column:
        """Count the sorted ``clicks`` at or before ``cutoff_sec`` using binary search."""
        strides = [
            2**power
            for power in reversed(range((2 * self._look_back_sec).bit_length()))
        ]

        def advance(count: Column, stride: Column) -> Column:
            candidate = count + stride
            return when(
                get("clicks", candidate - 1) <= cutoff_sec, candidate
            ).otherwise(count)

        return aggregate(lit(strides), lit(0), advance)


class PlanningSpells(MergeStreamJob):
    """Sessionizes each client's clicks, splitting on inactivity gaps of ``gap_sec`` or more.

    Clicks are pre-aggregated per item and period of ``gap_sec``. Such a gap cannot occur within a
    period, so sessionization runs over periods, which are few even for very active clients.
    Sessions are recomputed for clients with new clicks, since a late click may merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_sec: int = 3 * SECONDS_PER_DAY
    ) -> None:
        super().__init__(spark, folder)
        self._gap_sec = gap_sec
        aggregates_ddl = "start_sec bigint, end_sec bigint, click_count bigint"
        self._activity = MergeTable(
            spark,
            f"{folder}/activity",
            f"client_id string, period bigint, item_id string, {aggregates_ddl}",
            _aggregate_activity,
            partition_by="client_id",
        )
        self._spells = KeyedTable(
            spark,
            f"{folder}/spells",
            f"client_id string, {aggregates_ddl}, items bigint",
            ["client_id", "start_sec"],
        )

    def read(self) -> DataFrame:
        """Return (client_id, start_sec, end_sec, click_count, items), including open sessions."""
        return self._spells.read()

    def _changes(self, sessions: DataFrame) -> DataFrame:
        return distinct_clicks(sessions)

    def _apply(self, changes: DataFrame, label: str) -> None:
        click_activity = changes.withColumns(
            {
                "period": floor_div(col("hit_sec"), self._gap_sec),
                "start_sec": col("hit_sec"),
                "end_sec": col("hit_sec"),
                "click_count": lit(1),
            }
        )
        self._activity.merge(_aggregate_activity(click_activity), label)
        clients = stage(changes.select("client_id").distinct())
        self._spells.sync(
            clients, self._spells_of(stage(self._activity.read(clients))), label
        )

    def _spells_of(self, activity: DataFrame) -> DataFrame:
        periods = activity.groupBy("client_id", "period").agg(*_activity_aggregates())
        client_window = Window.partitionBy("client_id").orderBy("period")
        gap = col("start_sec") - lag("end_sec").over(client_window)
        session_ids = periods.withColumn("paused", gap >= self._gap_sec).select(
            "client_id", "period", count_if("paused").over(client_window).alias("spell")
        )
        return (
            lookup(activity, session_ids, ["client_id", "period"])
            .groupBy("client_id", "spell")
            .agg(*_activity_aggregates(), count_distinct("item_id").alias("items"))
            .drop("spell")
        )


def _activity_aggregates() -> list[Column]:
    return [
        F.min("start_sec").alias("start_sec"),
        F.max("end_sec").alias("end_sec"),
        F.sum("click_count").alias("click_count"),
    ]


def _aggregate_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("client_id", "period", "item_id").agg(*_activity_aggregates())
