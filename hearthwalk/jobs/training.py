"""Booking model jobs: build training data, train and evaluate a model, or import one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.jobs.inputs import build_training_table
from hearthwalk.models.boosting import fit_trees
from hearthwalk.models.evaluation import model_quality, count_by_features
from hearthwalk.models.tree_files import read_trees
from hearthwalk.models.trees import (
    NEUTRAL_BASE_SCORE,
    score_propensity,
    with_base_score,
)
from hearthwalk.operators.clickstream import PAIR
from hearthwalk.operators.features import FEATURES, features_as_of
from hearthwalk.sources.daily import overwrite_day_partitions
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import Tables, create_literal_df

log = logging.getLogger(__name__)

# Clients whose id ends in one of these suffixes (about 20%) are held out from training.
HOLDOUT_ID_SUFFIXES = ("8", "9")


def is_held_out() -> Column:
    """Return a predicate that is true for rows whose client is in the holdout set."""
    return right("client_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)


def run_training(
    tables: Tables, config: RunConfig, output: str, max_depth: int = 3, trees: int = 20
) -> DataFrame:
    """Train a model, save it to ``output`` and return the scored holdout pairs.

    Both the new and the supplied model score the pairs. Their metrics are logged and written to
    ``output/held_out_quality``. Saved models are never overwritten, so use a new ``output`` path.
    """
    spark = tables.spark
    labelled = stage(build_training_table(tables, config).drop("booker"))
    save_model(
        fit_trees(
            count_by_features(labelled.filter(~is_held_out())),
            max_depth,
            trees,
            config.seed,
        ),
        output,
    )

    scored = score_propensity(labelled.filter(is_held_out()), load_model(spark, output))
    scored = score_propensity(scored, tables.model_nodes(), "supplied_prediction")
    scored = stage(
        scored.select(*PAIR, "booking_flag", "prediction", "supplied_prediction")
    )

    predictions_by_model = scored.selectExpr(
        "1L AS pairs",
        "booking_flag AS bookings",
        "stack(2, 'trained', prediction, 'supplied', supplied_prediction) AS (model, prediction)",
    )
    metrics_path = f"{output}/held_out_quality"
    model_quality(predictions_by_model, ["model"]).write.parquet(metrics_path)
    for metrics in spark.read.parquet(metrics_path).take(2):
        log.info("held-out quality: %s", metrics.asDict())
    return scored


def write_features_as_of(
    tables: Tables,
    dates: Sequence[date],
    history_days: int,
    outcome_days: int,
    output: str,
) -> DataFrame:
    """Write leakage-free, point-in-time training rows for ``dates`` and read them back.

    The table ``output/features_as_of`` is partitioned by ``as_of``; a rerun overwrites only the
    partitions for its own dates.
    """
    days = DateRange(
        min(dates) - timedelta(days=history_days - 1),
        max(dates) + timedelta(days=outcome_days),
    )
    features = features_as_of(tables.sessions(days), dates, history_days, outcome_days)
    table_path = f"{output}/features_as_of"
    overwrite_day_partitions(features, table_path, "as_of", dates)
    stored_features = tables.spark.read.schema(features.schema).parquet(table_path)
    return stored_features.filter(col("as_of").isin(*dates)).select(*features.columns)


def import_model(
    spark: SparkSession,
    json_file: str,
    output: str,
    base_score: float = NEUTRAL_BASE_SCORE,
) -> DataFrame:
    """Save the trees in ``json_file`` as a model in ``output`` and return the reloaded model."""
    save_model(with_base_score(read_trees(spark, json_file), base_score), output)
    return load_model(spark, output)


def save_model(nodes: DataFrame, path: str) -> None:
    """Save a node table along with the feature order that its feature indices refer to."""
    nodes.write.parquet(f"{path}/model_nodes.parquet")
    order = create_literal_df(
        nodes.sparkSession, [(list(FEATURES),)], "features array<string>"
    )
    order.write.json(f"{path}/feature_order")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a node table written by ``save_model``. Raise ``ValueError`` on a feature mismatch."""
    metadata = (
        spark.read.schema("features array<string>")
        .json(f"{path}/feature_order")
        .first()
    )
    if tuple(metadata.features) != FEATURES:
        raise ValueError(
            f"the model in {path} expects the features {metadata.features}"
        )
    return Tables(spark, path).model_nodes()
