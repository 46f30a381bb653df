"""Train the booking model with Spark ML's gradient-boosted trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    rank,
    right,
)

from hearthwalk.models.evaluation import model_quality, count_by_features
from hearthwalk.models.trees import LEAF, assemble_features, score_propensity
from hearthwalk.operators.features import FEATURES
from hearthwalk.sources import schemas
from hearthwalk.sources.scratch import new_scratch_path, stage, stage_and_measure
from hearthwalk.sources.tables import create_literal_df

# Spark ML takes plain gradient steps. The loss has curvature at most 2, so a step of 0.5 cannot
# overshoot, while the default 0.1 would need hundreds of trees to reach a low booking rate.
STEP_SIZE = 0.5
MIN_LEAF_WEIGHT_FRACTION = 0.01

_COUNT_ROWS_PER_TASK = 200_000


def fit_trees(
    counts_df: DataFrame, max_depth: int, n_trees: int, seed: int
) -> DataFrame:
    """Train boosted trees on counts per feature vector and return them as a model node table.

    Each row of counts becomes at most two weighted examples, so boosting iterations never scan the
    raw pairs. Examples are partitioned and sorted by their own values only, which makes the model
    independent of row order and of any held-out rows.
    """
    spark = counts_df.sparkSession
    label_weights = create_map(
        lit(1.0), "bookings", lit(0.0), col("pairs") - col("bookings")
    )
    examples_df, metrics = stage_and_measure(
        counts_df.select(*FEATURES, explode(label_weights).alias("label", "weight"))
        .groupBy(*FEATURES, "label")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0"),
        rows=count("*"),
    )
    if not metrics["rows"]:
        return create_literal_df(
            spark, [(0, 0, 0, LEAF, 0.0, 0, 0)], schemas.MODEL_NODES
        )

    train_df = (
        examples_df.repartition(
            math.ceil(metrics["rows"] / _COUNT_ROWS_PER_TASK), *FEATURES
        )
        .sortWithinPartitions(*FEATURES, "label")
        .withColumn("features", array_to_vector(assemble_features()))
    )
    classifier = GBTClassifier(
        weightCol="weight",
        maxDepth=max_depth,
        maxIter=n_trees,
        stepSize=STEP_SIZE,
        minWeightFractionPerNode=MIN_LEAF_WEIGHT_FRACTION,
        seed=seed,
    )
    return export_nodes(spark, classifier.fit(train_df))


def export_nodes(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """Convert a Spark ML model over ``FEATURES`` to the node table used by ``score_propensity``."""
    path = new_scratch_path(spark, "trees")
    model.save(path)
    # Parents are numbered before their children, and a tree has at most 2^(depth + 1) nodes.
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    nodes.sort(key=lambda node: (node.treeID, node.id))
    ids = {(node.treeID, node.id): node_id for node_id, node in enumerate(nodes)}
    weights = model.treeWeights

    rows, depths = [], {}
    for node_id, node in enumerate(nodes):
        depth = depths.get(node_id, 0)
        if node.leftChild < 0:
            # Spark ML's probability is the logistic function of twice its weighted sum.
            value = 2 * weights[node.treeID] * node.prediction
            rows.append((node_id, node.treeID, depth, LEAF, value, node_id, node_id))
        else:
            yes_id = ids[node.treeID, node.leftChild]
            no_id = ids[node.treeID, node.rightChild]
            depths[yes_id] = depths[no_id] = depth + 1
            # Spark ML splits on x <= t, which for integer features equals x < floor(t) + 1.
            threshold = math.floor(node.split.leftCategoriesOrThreshold[0]) + 1.0
            rows.append(
                (
                    node_id,
                    node.treeID,
                    depth,
                    node.split.featureIndex,
                    threshold,
                    yes_id,
                    no_id,
                )
            )
    return create_literal_df(spark, rows, schemas.MODEL_NODES)


def client_fold(n_folds: int) -> Column:
    """Assign a cross-validation fold based on the last character of ``client_id``."""
    return pmod(F.ascii(right("client_id", lit(1))), lit(n_folds))


def cross_validate(
    labelled_df: DataFrame,
    supplied_nodes_df: DataFrame,
    seed: int,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (10, 30),
    n_folds: int = 3,
) -> DataFrame:
    """Run a grid search and return ``auc`` and ``supplied_auc`` per (max_depth, trees, fold).

    ``chosen`` flags the hyperparameters with the best mean AUC. All of a client's pairs share a
    fold, because they share the search features. A smaller ensemble is a prefix of a larger one,
    so each depth and fold is fitted only once.
    """
    counts_df = stage(
        count_by_features(labelled_df.withColumn("fold", client_fold(n_folds)), "fold")
    )

    def fit_and_score(depth: int, fold: int) -> list[DataFrame]:
        nodes_df = fit_trees(
            counts_df.filter(col("fold") != fold), depth, max(tree_counts), seed
        )
        test_df = counts_df.filter(col("fold") == fold).withColumn(
            "max_depth", lit(depth)
        )
        return [
            score_propensity(
                test_df.withColumn("trees", lit(n)), nodes_df.filter(col("tree_id") < n)
            )
            for n in tree_counts
        ]

    fit_args = list(product(depths, range(n_folds)))
    with ThreadPoolExecutor(len(fit_args)) as pool:
        scored_dfs = [
            df for dfs in pool.map(fit_and_score, *zip(*fit_args)) for df in dfs
        ]
    param_cols = ["max_depth", "trees"]
    quality_df = model_quality(
        stage(reduce(DataFrame.unionByName, scored_dfs)), [*param_cols, "fold"]
    )
    baseline_df = model_quality(
        score_propensity(counts_df, supplied_nodes_df), ["fold"]
    ).selectExpr(
        "fold", "pairs AS test_rows", "bookings AS test_bookings", "auc AS supplied_auc"
    )

    grid_rows = list(product(depths, tree_counts, range(n_folds)))
    grid_df = create_literal_df(
        labelled_df.sparkSession, grid_rows, "max_depth int, trees int, fold int"
    )
    results_df = (
        grid_df.join(
            quality_df.select(*param_cols, "fold", "auc"), [*param_cols, "fold"], "left"
        )
        .join(baseline_df, "fold", "left")
        .fillna(0, ["test_rows", "test_bookings"])
    )
    # These windows only cover the parameter grid, about a dozen rows.
    mean_auc = avg("auc").over(Window.partitionBy(*param_cols))
    auc_rank = rank().over(Window.orderBy(desc_nulls_last("mean_auc"), *param_cols))
    return results_df.withColumn("mean_auc", mean_auc).select(
        *grid_df.columns,
        "test_rows",
        "test_bookings",
        "auc",
        "supplied_auc",
        (auc_rank == 1).alias("chosen"),
    )
