"""Apply selection decisions computed on narrow rows to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import top_k
from hearthwalk.sources.scratch import stage_and_measure

_COPIES_PER_PART = 1000


def row_key(*columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``columns``; ids may be null or duplicated."""
    return struct("doc_id", xxhash64(*map(xxhash64, columns)).alias("content"))


def replicate_rows(
    docs: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Replicate each row of ``docs``, with all columns, by its ``times`` value in ``decisions``.

    ``decisions`` has one (key, rows, times) row per key, where ``rows`` is the number of documents
    with that key. Documents without a decision are dropped. Documents that share a key are treated
    as interchangeable, and a single representative is chosen deterministically.
    """
    return explode_row_copies(docs, join_key, decisions).select("row.*")


def explode_row_copies(
    docs: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Like ``replicate_rows``, but return a ``row`` struct, its decision and a 1-based ``copy``."""
    selected_df, metrics = stage_and_measure(
        decisions.filter("times > 0"), shared=count_if(col("rows") > 1)
    )
    # A shuffle hash join built on the narrow decisions avoids sorting the texts at any scale.
    selected_df = selected_df.hint("shuffle_hash")
    keyed_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    unique_df = lookup(keyed_df, selected_df.filter("rows = 1"), ["key"])
    copies_df = unique_df.selectExpr(
        "row", *decisions.columns, "explode(sequence(1, times)) AS copy"
    )
    if not metrics["shared"]:
        return copies_df
    duplicates_df = lookup(keyed_df, selected_df.filter("rows > 1"), ["key"])
    duplicates_df = duplicates_df.withColumn(
        "variant", xxhash64(col("row").cast("string"))
    )
    representative_copies_df = _split_skewed_rows(
        top_k(duplicates_df, ["key"], ["variant"], 1, "place")
    )
    return copies_df.unionByName(representative_copies_df.select(*copies_df.columns))


def _split_skewed_rows(df: DataFrame) -> DataFrame:
    """Explode rows into copies, splitting large ``times`` values across tasks to avoid skew."""
    copy_offset = explode(sequence(lit(0), col("times") - 1, lit(_COPIES_PER_PART)))
    chunks_df = df.withColumn("done", copy_offset).repartition("key", "done")
    copy_numbers_sql = f"sequence(done + 1, least(done + {_COPIES_PER_PART}, times))"
    return chunks_df.withColumn("copy", explode(expr(copy_numbers_sql)))
