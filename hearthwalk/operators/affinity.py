"""Client affinity for items and countries, computed from recency-weighted clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnan, lit, pmod, when

from hearthwalk.config import RunConfig
from hearthwalk.functions.timing import SECONDS_PER_DAY, age_days, recency_decay
from hearthwalk.operators.clickstream import PAIR
from hearthwalk.sources.scratch import stage_and_measure

# Relative tolerance for ties, to absorb floating-point error caused by summation order.
TIE_TOLERANCE = 1e-9

# Stored decay sums are relative to the end of a fixed period (era_end). Periods are short enough
# that weights never underflow within one, and long enough that each key has few of them.
DECAY_PERIOD_SECONDS = 64 * SECONDS_PER_DAY
DECAY_SUM_COLUMNS = "era_end bigint, weight double, click_count bigint, last_sec bigint"


def decay_anchor(config: RunConfig, time_col: str = "hit_sec") -> Column:
    """Return the aggregate expression for the reference time used to measure click ages."""
    return F.max(time_col) + config.anchor_offset_sec


def with_decay(clicks: DataFrame, config: RunConfig) -> DataFrame:
    """Add each click's ``age_days`` and ``decay``.

    The anchor is computed while the clicks are staged, so the sessions are scanned only once.
    """
    staged, metrics = stage_and_measure(clicks, anchor=decay_anchor(config))
    age = age_days(lit(metrics["anchor"]), col("hit_sec"))
    return staged.withColumns(
        {"age_days": age, "decay": recency_decay(age, config.decay_base)}
    )


def item_affinity(clicks: DataFrame, config: RunConfig) -> DataFrame:
    """Sum the decay weights per (client_id, item_id, country) as ``affinity``."""
    decayed = with_decay(clicks, config)
    return decayed.groupBy(*PAIR, "country").agg(F.sum("decay").alias("affinity"))


def country_affinity(affinity: DataFrame) -> DataFrame:
    """Sum ``affinity`` per (client_id, country)."""
    return affinity.groupBy("client_id", "country").agg(
        F.sum("affinity").alias("affinity")
    )


def dominant_country(by_country: DataFrame) -> DataFrame:
    """Return each client's row with the highest ``affinity``, plus its number of ``countries``.

    Ties are broken by ascending country. The input has one row per client and country, so window
    partitions are bounded by the number of countries, even for very active clients.
    """
    window = Window.partitionBy("client_id")
    is_max = col("affinity") >= F.max("affinity").over(window) * (1 - TIE_TOLERANCE)
    return (
        by_country.withColumns(
            {"countries": count("*").over(window), "_leading": is_max}
        )
        .filter("_leading")
        .withColumn("_winner", F.min("country").over(window))
        .filter("country = _winner")
        .drop("_leading", "_winner")
    )


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the highest ``prediction`` within [0, 1] per non-null (client_id, item_id)."""
    in_range = predictions.dropna(subset=PAIR).filter(col("prediction").between(0, 1))
    return in_range.groupBy(*PAIR).agg(F.max("prediction").alias("prediction"))


def rejected_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions that fail row-level validation, with the rejection ``reason``."""
    prediction = col("prediction")
    reason = (
        when(col("client_id").isNull() | col("item_id").isNull(), "no_id")
        .when(prediction.isNull() | isnan(prediction), "missing")
        .when(~prediction.between(0, 1), "out_of_range")
    )
    return predictions.withColumn("reason", reason).filter("reason IS NOT NULL")


def attach_prediction(affinity: DataFrame, predictions: DataFrame | None) -> DataFrame:
    """Left-join each pair's ``prediction`` (default 0). Predictions without clicks are dropped."""
    if predictions is None:
        return affinity.withColumn("prediction", lit(0.0))
    return affinity.join(valid_predictions(predictions), PAIR, "left").fillna(
        {"prediction": 0.0}
    )


def blend_score(edges: DataFrame, config: RunConfig) -> DataFrame:
    """Add the integer edge weight ``score``, rounded down once, after blending."""
    blend = col("affinity") + config.prediction_weight * col("prediction")
    return edges.withColumn("score", floor(blend * config.score_scale))


def score_edges(
    clicks: DataFrame, predictions: DataFrame | None, config: RunConfig
) -> DataFrame:
    """Build the click graph's edges: (client_id, item_id, country, affinity, prediction, score)."""
    return blend_score(
        attach_prediction(item_affinity(clicks, config), predictions), config
    )


def decay_sums(clicks: DataFrame, keys: Sequence[str], config: RunConfig) -> DataFrame:
    """Aggregate clicks per key and decay period into sums that support incremental updates.

    New clicks advance the anchor, which would invalidate every stored affinity. Weights are
    therefore stored relative to the end of the click's period and rescaled to the anchor on read
    (forward decay: Cormode, Shkapenyuk, Srivastava and Xu, 2009).
    """
    hit_sec = col("hit_sec")
    period_end = (
        hit_sec - pmod(hit_sec, lit(DECAY_PERIOD_SECONDS)) + DECAY_PERIOD_SECONDS
    )
    weighted_clicks = clicks.select(
        *keys,
        period_end.alias("era_end"),
        recency_decay(age_days(period_end, hit_sec), config.decay_base).alias("weight"),
        lit(1).alias("click_count"),
        hit_sec.alias("last_sec"),
    )
    return add_decay_sums(weighted_clicks, keys)


def add_decay_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the ``decay_sums`` of disjoint sets of clicks."""
    return sums.groupBy(*keys, "era_end").agg(
        F.sum("weight").alias("weight"),
        F.sum("click_count").alias("click_count"),
        F.max("last_sec").alias("last_sec"),
    )


def affinity_from_sums(
    sums: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Compute ``click_count``, ``last_sec`` and ``affinity`` per key at the current anchor.

    If ``sums`` is only a subset, pass ``latest`` to derive the anchor from its ``last_sec``.
    """
    anchor = (
        (sums if latest is None else latest)
        .agg(decay_anchor(config, "last_sec"))
        .scalar()
    )
    weight = col("weight") * recency_decay(
        age_days(anchor, col("era_end")), config.decay_base
    )
    return (
        sums.withColumn("weight", weight)
        .groupBy(*keys)
        .agg(
            F.sum("click_count").alias("click_count"),
            F.max("last_sec").alias("last_sec"),
            F.sum("weight").alias("affinity"),
        )
    )
