"""Booking propensity scoring, evaluation and training, plus item embeddings and client segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwalk.config import RunConfig
from hearthwalk.jobs import inputs
from hearthwalk.jobs.propensity import run_propensity
from hearthwalk.jobs.training import run_training
from hearthwalk.models import (
    boosting,
    embeddings,
    evaluation,
    explanation,
    segments,
    trees,
)
from hearthwalk.operators.clickstream import PAIR, distinct_clicks
from hearthwalk.operators.features import pair_features
from hearthwalk.plans import features
from hearthwalk.plans.defaults import DEFAULTS
from hearthwalk.sources.scratch import new_scratch_path, stage
from hearthwalk.sources.tables import Tables


def propensity_job(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Run the scoring job with the pretrained model and return the rows of its prediction file."""
    tables = Tables(spark, folder)
    return run_propensity(
        tables, tables.model_nodes(), config, new_scratch_path(spark, "propensity")
    )


def score_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Predict the booking probability of every viewed client-item pair, including non-bookers."""
    tables = Tables(spark, folder)
    features_df = pair_features(inputs.stage_page_events(tables, config))
    return trees.score_propensity(features_df, tables.model_nodes()).select(
        *PAIR, "prediction"
    )


def score_all_viewers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Rank each client's viewed items by booking probability."""
    return evaluation.rank_items(stage(score_propensity(spark, folder, config)))


def explain_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute per-feature contributions to the margin of each score in the prediction file."""
    features_df = features.keep_bookers(spark, folder, config).drop("session_date")
    return explanation.feature_contributions(
        features_df, Tables(spark, folder).model_nodes()
    )


def evaluate_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute the pretrained model's evaluation metrics for all viewers and for bookers only."""
    return evaluation.quality_by_population(
        _score_feature_counts(Tables(spark, folder), config, "booker")
    )


def calibrate_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Fit an isotonic calibration from the pretrained model's scores to observed booking rates."""
    return evaluation.calibration(_score_feature_counts(Tables(spark, folder), config))


def train_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Train and save a booking model, and return its predictions for the held-out clients."""
    return run_training(Tables(spark, folder), config, new_scratch_path(spark, "model"))


def tune_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Cross-validate the booking model's tree depth and number of trees."""
    tables = Tables(spark, folder)
    training_df = inputs.build_training_table(tables, config)
    return boosting.cross_validate(training_df, tables.model_nodes(), config.seed)


def item_embeddings(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Learn unit-length item embeddings that place items clicked in sequence close together."""
    clicks_df = distinct_clicks(Tables(spark, folder).sessions(config.feature_window))
    return embeddings.sequence_embeddings(clicks_df, config.seed)


def client_segments(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Cluster clients into eight segments by the size, stars and amenities of viewed items."""
    return segments.segment_clients(
        features.latest_item_views(spark, folder, config), config.seed
    )


def _score_feature_counts(tables: Tables, config: RunConfig, *keys: str) -> DataFrame:
    counts_df = stage(
        evaluation.count_by_features(inputs.build_training_table(tables, config), *keys)
    )
    return stage(trees.score_propensity(counts_df, tables.model_nodes()))
