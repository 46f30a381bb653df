"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and consumes the previous stage's full output. All
but the last preserve their input columns, including any extra ones. See each operator's docstring
for how it handles nulls, ties and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from hearthwalk.llm import queries
from hearthwalk.llm.packing import assemble_sequences
from hearthwalk.llm.quality_rules import filter_by_quality, fit_language_references
from hearthwalk.llm.secret_examples import starter_forest
from hearthwalk.llm.secret_scan import redact_secrets
from hearthwalk.llm.simhash import drop_near_duplicates
from hearthwalk.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or match no language in the corpus."""
    return filter_by_quality(docs, fit_language_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates: the document with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and adjust ``n_chars``. No rows are dropped."""
    return _apply_text_transform(
        docs, lambda df: redact_secrets(df, starter_forest(spark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each document zero to three times.

    Each source's last copy may be truncated, in which case its ``n_chars`` is adjusted.
    """
    return _apply_text_transform(
        docs, lambda df: queries.reweight_sources(df).documents()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    return queries.pack_with_defaults(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in ``sf_dir``, storing each result as Parquet."""
    return _apply(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write the training sequences to the new Parquet directory ``output``.

    Each row is (sequence_id, ids, doc_ids, offsets), following the layout that ``run`` returns.
    """
    chunks = queries.pack_with_defaults(
        _apply(STAGES[:-1], spark, sf_dir), with_ids=True
    )
    assemble_sequences(chunks).write.parquet(output)


def _apply(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and adjust ``n_chars`` by the change in text length."""
    text_length = coalesce(length("text"), lit(0))
    transformed = transform(docs.withColumn("n_chars", col("n_chars") - text_length))
    return transformed.withColumn("n_chars", col("n_chars") + text_length)
