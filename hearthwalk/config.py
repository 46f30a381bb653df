"""Run configuration. Every date is derived from the run date, never from the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class DateRange:
    """Calendar days from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of(cls, day: date) -> DateRange:
        """Create a single-day range."""
        return cls(day, day)

    def days(self) -> list[date]:
        """Return every day in the range, oldest first."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def covers(self, column: str) -> Column:
        """Return a range predicate on a date column that Spark can use for partition pruning."""
        first, last = (
            lit(day.isoformat()).cast("date") for day in (self.first, self.last)
        )
        return col(column).between(first, last)


def date_window(run_date: date, days: int) -> DateRange:
    """Return the range of ``days`` complete days before ``run_date``."""
    return DateRange(run_date - timedelta(days=days), run_date - timedelta(days=1))


@dataclass(frozen=True)
class RunConfig:
    """Settings that determine the output of a nightly run.

    Attributes:
        run_date: Date of the run; the latest data used is from the previous day.
        seed: Seed for the random walks and model training.
        click_days: Days of clicks used to build the graph.
        feature_days: Days of views, searches and bookings used for the booking model's features.
        bookers_only: Score only clients who booked a home that they also viewed.
        strict_features: Fail on a feature value that is neither a number nor a known
            placeholder. Otherwise it is reported and treated as 0.
        decay_base: Fraction of a click's weight that remains after one day.
        anchor_offset_sec: Click ages are measured from this many seconds after the latest click.
        prediction_weight: Edge weight added by a booking probability of 1, in undecayed clicks.
        score_scale: Edge weights are multiplied by this and rounded down to integers.
        walks_per_client: Number of random walks started from each client.
        walk_steps: Number of homes visited per walk.
        visit_rounding: Granularity of stochastic rounding for small values when ranking by
            expected visits. At 0.01 the error is within about 3 visits; 0 is exact.
        top_k: Maximum length of a recommendation list.
        min_items: Minimum list length required for delivery.
        batch_size: Clients per delivered payload.
        batch_pause_sec: Delay between consecutive payloads.
    """

    run_date: date
    seed: int = 42
    click_days: int = 1
    feature_days: int = 60
    bookers_only: bool = True
    strict_features: bool = False
    decay_base: float = 0.94
    anchor_offset_sec: int = 3600
    prediction_weight: float = 0.9
    score_scale: int = 1000
    walks_per_client: int = 300
    walk_steps: int = 10
    visit_rounding: float = 0.01
    top_k: int = 25
    min_items: int = 10
    batch_size: int = 3000
    batch_pause_sec: float = 80.0

    def __post_init__(self) -> None:
        for name in _POSITIVE_SETTINGS:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in _NON_NEGATIVE_SETTINGS:
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.decay_base > 1:
            raise ValueError("decay_base must not exceed 1")
        if self.min_items > self.top_k:
            raise ValueError("min_items must not exceed top_k")

    def days_ago(self, days: int) -> date:
        """Return the date ``days`` days before the run date."""
        return self.run_date - timedelta(days=days)

    @property
    def yesterday(self) -> date:
        """The latest complete day, used as the list date and the catalog snapshot date."""
        return self.days_ago(1)

    @property
    def click_window(self) -> DateRange:
        """The session date range used to build the click graph."""
        return date_window(self.run_date, self.click_days)

    @property
    def feature_window(self) -> DateRange:
        """The session date range used for model features and long-term reports."""
        return date_window(self.run_date, self.feature_days)


_POSITIVE_SETTINGS = (
    "click_days",
    "feature_days",
    "decay_base",
    "score_scale",
    "walks_per_client",
    "walk_steps",
    "top_k",
    "batch_size",
)
_NON_NEGATIVE_SETTINGS = (
    "anchor_offset_sec",
    "prediction_weight",
    "min_items",
    "batch_pause_sec",
    "visit_rounding",
)
