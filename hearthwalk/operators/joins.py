"""Join helpers for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hearthwalk.sources.scratch import stage, stage_and_measure

# Session config key: the broadcast threshold, in bytes, for tables of known size.
BROADCAST_LIMIT = "spark.hearthwalk.maxBroadcastBytes"
_BROADCAST_HEAP_SHARE = 1 / 16
_BROADCAST_CEILING_BYTES = 2**30

# Number of narrow rows that fit comfortably in one task's hash table.
ROWS_PER_TASK = 1_000_000

ROWS_PER_SALT = 10_000

# Estimated size of a hash table entry: a key and a few numeric fields, plus headers and pointers.
_LOOKUP_ROW_BYTES = 96


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether ``df`` can be broadcast, given its in-memory size or an upper bound on it.

    Unless ``BROADCAST_LIMIT`` is set, the threshold is 1/16 of the smaller of the driver and
    executor heaps, capped at 1 GiB.
    """
    spark = df.sparkSession
    configured_limit = spark.conf.get(BROADCAST_LIMIT, None)
    if configured_limit is not None:
        return size_bytes <= int(configured_limit)
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    sc = spark._jsc.sc()
    if not sc.isLocal():
        heap_bytes = min(heap_bytes, sc.executorMemory() * 2**20)
    return size_bytes <= min(
        heap_bytes * _BROADCAST_HEAP_SHARE, _BROADCAST_CEILING_BYTES
    )


def parallelism(spark: SparkSession) -> int:
    """Return the target parallelism, allowing for a cluster to scale beyond its initial cores."""
    sc = spark.sparkContext
    if spark._jsc.sc().isLocal():
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def task_count(df: DataFrame, rows: int, max_tasks_per_core: float = math.inf) -> int:
    """Return a partition count for a small ``df`` whose growth to ``rows`` Spark cannot predict."""
    cores = parallelism(df.sparkSession)
    return cores * min(
        max(1, math.ceil(rows / ROWS_PER_TASK / cores)), max_tasks_per_core
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` with ``table`` using a plan eligible for skew join optimization.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small at runtime, and otherwise
    splits skewed partitions of ``rows`` across tasks. Splitting requires that both inputs come
    directly from a shuffle and that no later step reuses the join's partitioning. This rules out
    the common case where ``table`` is an aggregate on the same keys. Adding the keys' hash to
    the join condition forces dedicated shuffles and provides a cheap sort prefix.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    for key in keys:
        # Equal numbers of different types hash differently, and would silently fail to match.
        if dict(rows.dtypes)[key] != dict(table.dtypes)[key]:
            raise TypeError(f"the key {key} must have the same type on both sides")
    aliases = {key: f"_lookup_{key}" for key in keys}
    hash_condition = (
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    )
    key_conditions = [f"{key} = {alias}" for key, alias in aliases.items()]
    condition = expr(" AND ".join([hash_condition, *key_conditions]))
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def sized_lookup(
    rows: DataFrame,
    table: DataFrame,
    size_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``lookup``, broadcasting ``table`` if ``size_bytes`` allows, to avoid shuffling ``rows``.

    AQE detects a small table only after it has shuffled both sides.
    """
    can_broadcast = fits_broadcast(table, size_bytes)
    return lookup(rows, broadcast(table) if can_broadcast else table, keys, how)


def lookup_bytes(string_col: str) -> Column:
    """Estimate the bytes per ``lookup`` table row with ``string_col`` and a few numeric fields."""
    return _LOOKUP_ROW_BYTES + 2 * coalesce(octet_length(string_col), lit(0))


class SaltedTable:
    """A table whose hot keys are salted once, for repeated or high fan-out joins.

    AQE detects skew from a join's input size, so it misses keys whose rows each have hundreds of
    matches. Salting limits each join key to roughly ``rows_per_salt`` rows, and the other side
    is replicated for the hot keys only. ``rows`` is read twice, so pass a staged table.
    """

    def __init__(
        self, rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
    ) -> None:
        salt_count = ceil(count("*") / rows_per_salt).alias("_salts")
        hot_keys, stats = stage_and_measure(
            rows.groupBy(key).agg(salt_count).filter("_salts > 1"), keys=count("*")
        )
        self._key = key
        self._hot = hot_keys if stats["keys"] else None
        self._rows = rows
        if self._hot is not None:
            salt = pmod(xxhash64(*rows.columns), "_salts")
            self._rows = stage(
                self._with_salts(rows).select(*rows.columns, salt.alias("_salt"))
            )

    def join(self, other: DataFrame) -> DataFrame:
        """Inner-join the table with ``other`` on the join key."""
        if self._hot is None:
            return self._rows.join(other, self._key)
        exploded_salts = expr("explode(sequence(0L, _salts - 1)) AS _salt")
        replicated = self._with_salts(other).select(*other.columns, exploded_salts)
        return self._rows.join(replicated, [self._key, "_salt"]).drop("_salt")

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return lookup(rows, self._hot, [self._key], "left").fillna({"_salts": 1})
