"""Scoring with a boosted-tree model that is stored as a table of nodes.

A split sends a row to ``yes_id`` if its feature is below ``node_value`` and to ``no_id``
otherwise. A leaf has ``feature_index`` -1 and holds its value in ``node_value``. The margin sums
one leaf per tree, and the prediction is the logistic function of the margin.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    get,
    when,
)

from hearthwalk.functions.codegen import unfused
from hearthwalk.models.tree_arrays import TreeArrays
from hearthwalk.operators.features import FEATURES
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.schemas import MODEL_NODES
from hearthwalk.sources.scratch import stage, stage_and_measure
from hearthwalk.sources.tables import create_literal_df

LEAF = -1
NEUTRAL_BASE_SCORE = 0.5

# Models within these limits are compiled into one expression. Larger ones are traversed as arrays
# within each task, falling back to joins only if they are too large to broadcast.
MAX_COMPILED_NODES = 10_000
MAX_COMPILED_DEPTH = 24

_LEVELS_PER_STAGE = 6


def assemble_features() -> Column:
    """Return the features as an array column, in the model's feature index order."""
    return array(*FEATURES)


def with_base_score(nodes: DataFrame, base_score: float) -> DataFrame:
    """Add an initial single-leaf tree with the log-odds of ``base_score`` to imported ``nodes``.

    Boosting starts from the base score, but tree dumps do not include it.
    """
    if not 0 < base_score < 1:
        raise ValueError(
            f"the base score must lie strictly between 0 and 1, not at {base_score}"
        )
    if base_score == NEUTRAL_BASE_SCORE:
        return nodes
    leaf = (-1, -1, 0, LEAF, math.log(base_score / (1 - base_score)), -1, -1)
    return nodes.unionByName(create_literal_df(nodes.sparkSession, [leaf], MODEL_NODES))


def score_propensity(
    df: DataFrame,
    nodes: DataFrame,
    output_col: str = "prediction",
    max_compiled_nodes: int = MAX_COMPILED_NODES,
) -> DataFrame:
    """Add the predicted booking probability as ``output_col``. ``FEATURES`` must be non-null."""
    fetched = nodes.limit(max_compiled_nodes + 1).collect()
    within_depth_limit = all(node.node_depth <= MAX_COMPILED_DEPTH for node in fetched)
    if len(fetched) <= max_compiled_nodes and within_depth_limit:
        scored = df.withColumn(
            "_margin", _compile_trees({node.node_id: node for node in fetched})
        )
    elif arrays := TreeArrays.fetch(nodes):
        scored = df.withColumn("_margin", arrays.margin())
    else:
        scored = _descend(df, nodes)
    return scored.select(
        *df.columns, (1 / (1 + exp(-col("_margin")))).alias(output_col)
    )


def compute_node_stats(feature_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the number of ``pairs`` that reach each node, and their ``mean_prediction``.

    ``feature_counts`` holds the number of ``pairs`` for each distinct ``FEATURES`` vector.
    """
    arrays = TreeArrays.fetch(nodes)
    visits = (
        arrays.visits(feature_counts)
        if arrays
        else _visits_by_joins(feature_counts, nodes)
    )
    mean = expr("sum(predicted) / sum(pairs) AS mean_prediction")
    node_stats = visits.groupBy("node_id").agg(F.sum("pairs").alias("pairs"), mean)
    return nodes.join(node_stats, "node_id", "left").fillna({"pairs": 0})


def _visits_by_joins(feature_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node_id, pairs, predicted) per input row and visited node, joining once per level."""
    roots = nodes.filter("node_depth = 0").agg(collect_list("node_id")).scalar()
    scored = stage(score_propensity(feature_counts.select(*FEATURES, "pairs"), nodes))
    frontier = scored.withColumn("roots", roots).withColumn("node_id", explode("roots"))
    levels, has_splits = [], True
    while has_splits:
        joined, metrics = stage_and_measure(
            lookup(frontier.select(*scored.columns, "node_id"), nodes, ["node_id"]),
            splits=count_if(col("feature_index") != LEAF),
        )
        levels.append(joined)
        frontier = joined.filter(col("feature_index") != LEAF).withColumn(
            "node_id", _next_node()
        )
        has_splits = metrics["splits"] > 0
    visits = reduce(DataFrame.unionByName, levels)
    return visits.selectExpr("node_id", "pairs", "pairs * prediction AS predicted")


def _next_node() -> Column:
    """Return the next node id for a row of ``FEATURES`` joined to its current node."""
    below = get(assemble_features(), col("feature_index")) < col("node_value")
    return when(below, col("yes_id")).otherwise(col("no_id"))


def _compile_trees(nodes: Mapping[int, Row]) -> Column:
    """Build the margin expression as nested conditionals, which Spark compiles to JVM code."""

    def to_sql(node: Row) -> str:
        if node.feature_index == LEAF:
            return f"{node.node_value!r}D"
        condition = f"{FEATURES[node.feature_index]} < {node.node_value!r}D"
        return f"if({condition}, {to_sql(nodes[node.yes_id])}, {to_sql(nodes[node.no_id])})"

    tree_exprs = [
        to_sql(node) for _, node in sorted(nodes.items()) if node.node_depth == 0
    ]
    return unfused(_balanced_sum(tree_exprs))


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum of logarithmic depth, so many trees cannot overflow the planner's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def _descend(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``_margin`` by traversing all trees per distinct feature vector, one join per level."""
    df = stage(df)
    roots = nodes.filter("node_depth = 0").agg(collect_list("node_id")).scalar()
    frontier = df.select(*FEATURES).distinct().withColumn("roots", roots)
    frontier = frontier.select(*FEATURES, explode("roots").alias("node_id"))

    next_node_id = _next_node().alias("node_id")
    has_splits = True
    while has_splits:
        for _ in range(_LEVELS_PER_STAGE):
            joined = lookup(frontier.select(*FEATURES, "node_id"), nodes, ["node_id"])
            frontier = joined.select(
                *FEATURES, next_node_id, "feature_index", "node_value"
            )
        frontier, metrics = stage_and_measure(
            frontier, splits=count_if(col("feature_index") != LEAF)
        )
        has_splits = metrics["splits"] > 0
    margins = frontier.groupBy(*FEATURES).agg(F.sum("node_value").alias("_margin"))
    return lookup(df, margins, FEATURES, "left")
