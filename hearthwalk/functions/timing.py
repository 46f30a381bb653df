"""Epoch time conversions and recency decay weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    extract,
    floor,
    hour,
    lit,
    minute,
    to_date,
    try_add,
    unix_date,
)

SECONDS_PER_DAY = 86_400


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division; ``div`` alone truncates towards zero."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def hit_epoch_seconds(visit_start: Column, time_ms: Column) -> Column:
    """Return a hit's time in epoch seconds, given its offset ``time_ms`` from the visit start."""
    return try_add(visit_start, floor_div(time_ms, 1000))


def epoch_millis(utc_time: Column) -> Column:
    """Convert a naive UTC timestamp to epoch milliseconds, regardless of the session time zone."""
    minutes = unix_date(to_date(utc_time)).cast("long") * 1440
    minutes += hour(utc_time) * 60 + minute(utc_time)
    return minutes * 60_000 + floor(extract(lit("SECOND"), utc_time) * 1000).cast(
        "long"
    )


def age_days(anchor_sec: Column, event_sec: Column) -> Column:
    """Return the time elapsed from ``event_sec`` to ``anchor_sec``, in fractional days."""
    return (anchor_sec.cast("double") - event_sec) / SECONDS_PER_DAY


def recency_decay(age: Column, base: float) -> Column:
    """Return the exponentially decayed weight of a click that is ``age`` days old."""
    return F.pow(lit(base), age)
