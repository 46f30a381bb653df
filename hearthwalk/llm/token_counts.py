"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator after each document. Tasks scan
blocks independently, so a single large file is read in parallel across the cluster. Only the start
offset of a block's first document depends on other blocks, and a prefix scan computes it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import running_sum
from hearthwalk.sources.files import resolve_arrow_path
from hearthwalk.sources.scratch import stage, stage_and_measure

BLOCK_TOKENS = 2**22

_BLOCKS_PER_TASK = 8
_DOCUMENT_SPANS_SCHEMA = "file string, block bigint, place bigint, start bigint, end bigint, terminated boolean"


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List (file, n_bytes) for a file, directory or glob ``path`` without opening any files."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr("path AS file", "length AS n_bytes")


def count_document_tokens(
    files_df: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (file, ordinal, start, n_tokens, terminated) for each document in the given files.

    ``files_df`` has columns (file, n_bytes), and ``id_type`` is the NumPy dtype of a token id.
    ``ordinal`` is the document's zero-based index in its file, ``start`` is its token offset, and
    ``n_tokens`` excludes the separator.

    Consecutive separators produce an empty document, and a document may span any number of blocks.
    Tokens after a file's last separator form a document with ``terminated`` set to false; trailing
    bytes that do not form a complete id are ignored. Empty files and rows with nulls are skipped,
    and duplicate file entries are counted once.
    """
    if block_tokens < 1 or not 0 <= separator <= np.iinfo(id_type).max:
        raise ValueError(
            f"block_tokens must be positive, and separator an id of type {id_type}"
        )
    file_sizes_df = files_df.groupBy("file").agg(
        expr(f"max(n_bytes) div {np.dtype(id_type).itemsize} AS file_tokens")
    )
    blocks_df, metrics = stage_and_measure(
        file_sizes_df.filter("file IS NOT NULL AND file_tokens > 0").selectExpr(
            "*", f"explode(sequence(0L, (file_tokens - 1) div {block_tokens})) AS block"
        ),
        blocks=count("*"),
    )
    find_spans = partial(
        _find_document_spans,
        separator=separator,
        id_type=id_type,
        block_tokens=block_tokens,
    )
    n_partitions = 1 + metrics["blocks"] // _BLOCKS_PER_TASK
    spans_df = stage(
        blocks_df.repartition(n_partitions).mapInArrow(
            find_spans, _DOCUMENT_SPANS_SCHEMA
        )
    )
    start = coalesce("start", "carried_start", lit(0))
    return lookup(spans_df, _compute_block_offsets(spans_df), ["file", "block"]).select(
        "file",
        (col("documents_before") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        "terminated",
    )


def _compute_block_offsets(spans_df: DataFrame) -> DataFrame:
    """Return each block's preceding document count and the start offset of its first document.

    Only blocks in which a document ends are included.
    """
    blocks_df = spans_df.groupBy("file", "block").agg(
        count("*").alias("documents"), F.max("end").alias("last_end")
    )
    blocks_df = stage(
        running_sum(blocks_df, ["file"], ["block"], col("documents"), "so_far")
    )
    next_starts_df = blocks_df.selectExpr(
        "file", "so_far AS documents_before", "last_end + 1 AS carried_start"
    )
    prior_counts_df = blocks_df.selectExpr(
        "file", "block", "so_far - documents AS documents_before"
    )
    return prior_counts_df.join(next_starts_df, ["file", "documents_before"], "left")


def _find_document_spans(
    batches: Iterable[pa.RecordBatch], separator: int, id_type: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of documents ending in each block. The first span's ``start`` is null."""
    itemsize = np.dtype(id_type).itemsize
    for row in (row for batch in batches for row in batch.to_pylist()):
        start = row["block"] * block_tokens
        end = min(start + block_tokens, row["file_tokens"])
        file_system, path = resolve_arrow_path(row["file"])
        with file_system.open_input_file(path) as source:
            ids = np.frombuffer(
                source.read_at((end - start) * itemsize, start * itemsize), id_type
            )
        if len(ids) != end - start:
            raise OSError(f"{row['file']} is shorter than when it was listed")
        doc_ends = start + np.flatnonzero(ids == separator)
        if end == row["file_tokens"] and ids[-1] != separator:
            doc_ends = np.append(doc_ends, end)
        doc_indices = np.arange(len(doc_ends))
        yield pa.record_batch(
            {
                "file": pa.repeat(row["file"], len(doc_ends)),
                "block": pa.repeat(row["block"], len(doc_ends)),
                "place": doc_indices,
                "start": pa.array(np.roll(doc_ends, 1) + 1, mask=doc_indices == 0),
                "end": doc_ends,
                "terminated": doc_ends < end,
            }
        )
