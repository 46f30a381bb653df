"""Evaluate and calibrate booking probabilities.

These functions take pre-aggregated counts: each row has a ``prediction``, the number of ``pairs``
it represents and the number of ``bookings`` among them. The features are small integers, so
billions of pairs aggregate into few rows, and only those need scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from hearthwalk.operators.features import FEATURES
from hearthwalk.operators.ordering import running_sum
from hearthwalk.sources.scratch import stage_and_measure
from hearthwalk.sources.tables import create_literal_df

# Predictions are rounded to this many decimals for ranking, so summation order cannot break a tie.
RANKING_DECIMALS = 9

# Probabilities are clipped to this minimum to avoid log(0).
_MIN_PROBABILITY = 1e-15


def count_by_features(labelled_df: DataFrame, *keys: str) -> DataFrame:
    """Count ``pairs`` and ``bookings`` for each distinct feature vector within ``keys``."""
    return labelled_df.groupBy(*keys, *FEATURES).agg(
        count("*").alias("pairs"), F.sum("booking_flag").alias("bookings")
    )


def ranking_score(prediction_col: str = "prediction") -> Column:
    """Return the rounded prediction used for ranking."""
    return F.round(prediction_col, RANKING_DECIMALS)


def rank_items(scored_df: DataFrame) -> DataFrame:
    """Add a 1-based ``item_rank`` per client, ordered by descending prediction, then ``item_id``."""
    ranked_df = running_sum(
        scored_df, ["client_id"], [-ranking_score(), "item_id"], lit(1), "item_rank"
    )
    return ranked_df.select(*scored_df.columns, col("item_rank").cast("int"))


def log_loss(counts_df: DataFrame) -> float | None:
    """Return the mean log loss of ``prediction`` over all pairs, or None if there are no pairs."""
    return counts_df.agg(F.sum(_summed_log_loss()) / F.sum("pairs")).first()[0]


def model_quality(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute evaluation metrics per key.

    Returns ``pairs``, ``bookings``, ``auc``, ``log_loss``, ``brier`` and ``mean_prediction``.
    The AUC is exact. For each booked pair it takes a running count of the unbooked pairs that
    score lower, with ties counting half. It is null unless both classes are present.
    """
    probability = col("prediction")
    positives = col("bookings")
    negatives = col("pairs") - positives
    metric_exprs = {
        "log_loss": _summed_log_loss(),
        "brier": positives * (1 - probability) ** 2 + negatives * probability**2,
        "mean_prediction": col("pairs") * probability,
    }
    by_score_df = counts_df.groupBy(*keys, ranking_score().alias("level")).agg(
        F.sum("pairs").alias("pairs"),
        F.sum("bookings").alias("bookings"),
        *[F.sum(expr).alias(name) for name, expr in metric_exprs.items()],
    )
    u_statistic = F.sum(positives * (col("unbooked_so_far") - negatives / 2))
    return (
        running_sum(by_score_df, keys, ["level"], negatives, "unbooked_so_far")
        .groupBy(*keys)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("bookings").alias("bookings"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            *[(F.sum(name) / F.sum("pairs")).alias(name) for name in metric_exprs],
        )
    )


def quality_by_population(counts_df: DataFrame) -> DataFrame:
    """Compute ``model_quality`` for populations ``all`` and ``bookers``, always returning both."""
    populations = when(col("booker"), lit(["all", "bookers"])).otherwise(lit(["all"]))
    quality_df = model_quality(
        counts_df.withColumn("population", explode(populations)), ["population"]
    )
    populations_df = create_literal_df(
        counts_df.sparkSession, [("all",), ("bookers",)], "population string"
    )
    return populations_df.join(quality_df, "population", "left").fillna(
        0, ["pairs", "bookings"]
    )


def calibration(counts_df: DataFrame, n_bins: int = 1000) -> DataFrame:
    """Fit an isotonic regression of booking rate on binned predictions.

    Returns (score_bin, pairs, bookings, calibrated).
    """
    score_bin = least(floor(col("prediction") * n_bins), lit(n_bins - 1)).cast("int")
    binned_df, metrics = stage_and_measure(
        counts_df.groupBy(score_bin.alias("score_bin")).agg(
            F.sum("pairs").alias("pairs"), F.sum("bookings").alias("bookings")
        ),
        bins=count("*"),
    )
    if not metrics["bins"]:
        return binned_df.withColumn("calibrated", lit(0.0))
    train_df = binned_df.selectExpr(
        "*", "double(score_bin) AS score", "bookings / pairs AS rate"
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="pairs",
        predictionCol="calibrated",
    )
    return regression.fit(train_df).transform(train_df).drop("score", "rate")


def _summed_log_loss() -> Column:
    def neg_log(probability: Column) -> Column:
        return -log(greatest(probability, lit(_MIN_PROBABILITY)))

    prediction = col("prediction")
    positives = col("bookings")
    return positives * neg_log(prediction) + (col("pairs") - positives) * neg_log(
        1 - prediction
    )
