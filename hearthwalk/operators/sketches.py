"""Approximate traffic metrics using fixed-size sketches that are built per task and merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    create_map,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from hearthwalk.operators.graph import CLIENT_SIDE, ITEM_SIDE
from hearthwalk.operators.ordering import number_rows

# Sketches have 2^14 buckets, for a standard error of under 1%.
SKETCH_BITS = 14

# Frequency sketches are pre-merged in this many groups, so no single task merges all of them.
_MERGE_GROUPS = 256


def daily_reach_sketches(daily_clicks: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of clients per (country, session_date), at most 16 kB each."""
    # Hash the ids first: the sketch ignores empty strings, but an empty id is a valid client.
    sketch = hll_sketch_agg(xxhash64("client_id"), SKETCH_BITS).alias("sketch")
    return daily_clicks.groupBy("country", "session_date").agg(sketch)


def rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate ``daily_clients`` and trailing ``weekly_clients`` for each day with a sketch."""
    contributions = sketches.withColumn("lag", explode(sequence(lit(0), lit(days - 1))))
    daily_estimate = when(col("lag") == 0, hll_sketch_estimate("sketch"))
    return (
        contributions.groupBy(
            "country", date_add("session_date", "lag").alias("session_date")
        )
        .agg(
            F.max(daily_estimate).alias("daily_clients"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_clients"),
        )
        .filter("daily_clients IS NOT NULL")
        .withColumn("weekly_clients", greatest("daily_clients", "weekly_clients"))
    )


def country_overlap(clicks: DataFrame) -> DataFrame:
    """Estimate ``shared_clients`` (intersection) and ``either_clients`` (union) per country pair.

    Clicks are aggregated into one theta sketch per country and only the sketches are combined, so
    the cost per output row is constant regardless of how many countries a client clicks in.
    """
    sketch = theta_sketch_agg(xxhash64("client_id"), SKETCH_BITS).alias("sketch")
    numbered = number_rows(clicks.groupBy("country").agg(sketch), ["country"], "number")
    left = numbered.selectExpr("country AS country_a", "sketch AS a", "number")
    right = numbered.filter("number > 1").selectExpr(
        "country AS country_b",
        "sketch AS b",
        "explode(sequence(1, number - 1)) AS number",
    )
    union = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    overlap = least(theta_sketch_estimate(theta_intersection("a", "b")), union)
    return left.join(right, "number").select(
        "country_a",
        "country_b",
        overlap.alias("shared_clients"),
        union.alias("either_clients"),
    )


def score_quantiles(
    edges: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return percentiles as (country, percent, score, edges), with rank error 1 / ``accuracy``."""
    fractions = [percent / 100 for percent in percents]
    summary = edges.groupBy("country").agg(
        percentile_approx("score", fractions, accuracy).alias("score"),
        count("*").alias("edges"),
    )
    quantiles = arrays_zip(lit(list(percents)).alias("percent"), "score")
    return summary.select("country", inline(quantiles), "edges")


def find_heavy_hitters(entries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find clients and items with at least ``min_share`` of the (client_id, item_id) ``entries``.

    Uses frequent-items sketches in a single pass, without shuffling raw ids. The estimation error
    is below ``min_share`` / 8 in either direction, so a threshold of 0.75 * ``min_share`` returns
    every heavy hitter and no node with a share below ``min_share`` / 2.
    """
    max_tracked = math.ceil(24 / min_share)
    k = math.ceil(2 / min_share)
    ids_by_side = create_map(lit(CLIENT_SIDE), "client_id", lit(ITEM_SIDE), "item_id")
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
    sketches = (
        entries.select(merge_group, explode(ids_by_side).alias("node_side", "node_id"))
        .groupBy("node_side", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(node_id, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("node_side")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("total_entries"),
        )
    )
    estimates = expr(
        f"inline(approx_top_k_estimate(sketch, {k})) AS (node_id, entries)"
    )
    candidates = sketches.select("node_side", estimates, "total_entries")
    return candidates.filter(col("entries") >= 0.75 * min_share * col("total_entries"))
