"""Conversion metrics: the daily booking funnel and booking rates by A/B test variant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from hearthwalk.operators.clickstream import (
    BOOKING,
    ITEM_PAGE,
    SEARCH_PAGE,
    dimension_values,
    distinct_bookings,
    filter_event,
    flatten_hits,
    opens_page,
)
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.pages import DIMENSIONS
from hearthwalk.sources.scratch import stage

_VISIT_KEY = ["session_date", "client_id", "visit_id"]


def funnel(sessions: DataFrame) -> DataFrame:
    """Count daily ``visits`` and those that ``searched``, then ``viewed``, then ``booked``.

    A visit's first search, last view and last booking come from one aggregation. Only the few
    visits that book after a search are joined back to the hits, to check for a view in between.
    """
    identified_sessions = sessions.filter("client_id IS NOT NULL")
    fields = ("hit_number", "event_category", "event_action", "action_type")
    hits = flatten_hits(identified_sessions, *fields, keep_empty=True)
    hit_number = col("hit_number")
    visits = hits.groupBy(*_VISIT_KEY).agg(
        F.min(when(opens_page(SEARCH_PAGE), hit_number)).alias("first_search"),
        F.max(when(opens_page(ITEM_PAGE), hit_number)).alias("last_view"),
        F.max(when(col("action_type") == BOOKING, hit_number)).alias("last_booking"),
    )
    visits = stage(visits)
    daily_conversions = (
        lookup(
            filter_event(hits, ITEM_PAGE),
            visits.filter("last_booking > first_search"),
            _VISIT_KEY,
        )
        .filter("first_search < hit_number AND hit_number < last_booking")
        .groupBy("session_date")
        .agg(count_distinct("client_id", "visit_id").alias("booked"))
    )
    daily_counts = visits.groupBy("session_date").agg(
        count("*").alias("visits"),
        count("first_search").alias("searched"),
        count_if(col("last_view") > col("first_search")).alias("viewed"),
    )
    return daily_counts.join(daily_conversions, "session_date", "left").fillna(
        {"booked": 0}
    )


def variant_rates(sessions: DataFrame) -> DataFrame:
    """Compute each variant's booking rate and standard error over clients exposed only to it."""
    variants = explode(dimension_values(DIMENSIONS["variant"])).alias("variant")
    exposures = (
        sessions.filter("client_id IS NOT NULL")
        .select("client_id", variants)
        .distinct()
    )
    exposures = stage(exposures)
    booking_flags = (
        distinct_bookings(sessions)
        .select("client_id", lit(True).alias("booked"))
        .distinct()
    )
    single_variant_counts = (
        exposures.groupBy("client_id")
        .agg(F.min("variant").alias("variant"), count("*").alias("variants"))
        .filter("variants = 1")
        .join(booking_flags, "client_id", "left")
        .groupBy("variant")
        .agg(count("*").alias("clients"), count("booked").alias("bookers"))
    )
    exposure_counts = exposures.groupBy("variant").agg(count("*").alias("reached"))
    rate = try_divide("bookers", "clients")
    return (
        exposure_counts.join(single_variant_counts, "variant", "left")
        .fillna(0)
        .select(
            "variant",
            "clients",
            (col("reached") - col("clients")).alias("mixed_clients"),
            "bookers",
            rate.alias("booking_rate"),
            sqrt(try_divide(rate * (1 - rate), "clients")).alias("std_error"),
        )
    )
