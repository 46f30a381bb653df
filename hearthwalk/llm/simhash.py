"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a trie self-join."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, struct

from hearthwalk.llm.hamming_trie import find_hamming_pairs
from hearthwalk.llm.selection import row_key, replicate_rows
from hearthwalk.llm.texts import (
    owners,
    apply_text_kernel,
    run_offsets,
    positions_in_runs,
    split_words,
    sum_over_chunks,
    get_utf8_buffers,
    word_boundary_pattern,
)
from hearthwalk.operators.components import connected_components
from hearthwalk.operators.joins import lookup
from hearthwalk.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed integer.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Every
    occurrence is counted. A shorter text is a single shingle, and a text without words hashes to 0.
    A bit is 1 if it is set in the XXH64 of more than half the shingles, so ties give 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of (doc_id, text) ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest non-null id in the connected component, or null if there is
    none. Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate
    rows are preserved.
    """
    return _assign_representatives(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, keeping all columns.

    Keeps the row with the smallest id, with nulls last. Ties are broken by content hash, and exact
    duplicates are reduced to a single row.
    """
    representatives_df = _assign_representatives(
        docs, shingle_words, max_distance
    ).filter("key = leader")
    decisions_df = representatives_df.groupBy("key").agg(
        count("*").alias("rows"), lit(1).alias("times")
    )
    return replicate_rows(docs, row_key("text"), decisions_df)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, leader) per document; ``leader`` is the key of its group's first row.

    Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.
    """
    fingerprints_df = stage(
        docs.select(
            row_key("text").alias("key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias("first")
    distinct_df = stage(fingerprints_df.groupBy("fingerprint").agg(min_key))
    edges_df = stage(find_hamming_pairs(distinct_df, max_distance, spanning=True))
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    # A fingerprint with no edges forms a singleton group.
    group_key = expr("struct(level, coalesce(label, fingerprint) AS label)")
    grouped_df = stage(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "group", group_key
        )
    )
    representatives_df = grouped_df.groupBy("group").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments_df = lookup(grouped_df, representatives_df, ["group"]).select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints_df, assignments_df, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    # This overlap ensures each shingle of a long text is fully contained in exactly one chunk.
    boundary_pattern = word_boundary_pattern(overlap_words=shingle_words - 1)
    votes = sum_over_chunks(
        partial(_compute_bit_votes, shingle_words=shingle_words),
        texts,
        boundary_pattern,
    )
    return pa.array(np.packbits(votes > 0).view(">i8").astype(np.int64))


def _compute_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Sum shingle votes (+1 if set, -1 if unset) per text and bit, most significant bit first."""
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    # Building a histogram of byte values first takes an eighth of the work of counting bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = 256 * owners(shingle_counts)
    set_bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.T
    ]
    return 2 * np.hstack(set_bit_counts) - shingle_counts[:, None]


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash as eight big-endian bytes, and the shingle count per text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    data, offsets = get_utf8_buffers(words)
    joined_words = np.insert(data, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))

    word_counts = np.bincount(text_indices, minlength=len(texts))
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word_indices = np.repeat(
        run_offsets(word_counts)[:-1], shingle_counts
    ) + positions_in_runs(shingle_counts)
    spans = zip(
        word_starts[first_word_indices].tolist(),
        (
            word_starts[first_word_indices + np.repeat(shingle_sizes, shingle_counts)]
            - 1
        ).tolist(),
    )
    hash_fn = xxhash.xxh64_digest
    digests = b"".join(
        [hash_fn(joined_words[start:end], HASH_SEED) for start, end in spans]
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, 8), shingle_counts
