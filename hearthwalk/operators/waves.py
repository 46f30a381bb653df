"""Run transforms in batches (waves) when intermediate data far exceeds the input and output."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthwalk.operators.joins import ROWS_PER_TASK
from hearthwalk.sources.scratch import stage_with_shuffle_cleanup

# Spark session config key for the target number of intermediate rows per wave.
ROWS_PER_WAVE_KEY = "spark.hearthwalk.rowsPerWave"

Transform = Callable[[DataFrame], DataFrame]


def estimate_wave_count(
    df: DataFrame, rows: int, shared_rows: int, copies: int = 1
) -> int:
    """Estimate the number of waves for a transform that expands ``df`` to ``rows`` rows.

    Unless ``ROWS_PER_WAVE_KEY`` is set, a wave keeps one full task's rows on disk per core,
    counting all ``copies`` of a row stored at the same time. This default is never smaller than
    the ``shared_rows`` that every wave re-reads, so the total cost stays linear.
    """
    spark = df.sparkSession
    default = max(
        spark.sparkContext.defaultParallelism * ROWS_PER_TASK // copies, shared_rows
    )
    return max(
        1, math.ceil(rows / int(spark.conf.get(ROWS_PER_WAVE_KEY, None) or default))
    )


def run_in_waves(
    rows: DataFrame, key: str, wave_count: int, func: Transform
) -> DataFrame:
    """Hash-partition staged ``rows`` by ``key``, apply ``func`` per wave and union the results."""
    if wave_count == 1:
        return func(rows)
    results = [
        run_wave(filter_to_wave(rows, key, i, wave_count), func)
        for i in range(wave_count)
    ]
    return reduce(DataFrame.unionByName, results)


def filter_to_wave(
    rows: DataFrame, key: str, wave_index: int, wave_count: int
) -> DataFrame:
    """Return the ``rows`` whose ``key`` hashes to the zero-based ``wave_index``."""
    return rows.filter(pmod(xxhash64(key), lit(wave_count)) == wave_index)


def run_wave(rows: DataFrame, func: Transform) -> DataFrame:
    """Stage ``func(rows)``, then clean up its shuffle files and intermediate staged tables."""
    return stage_with_shuffle_cleanup(rows.sparkSession, lambda: func(rows))
