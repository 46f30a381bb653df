"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so bin packing runs on the histogram of chunk lengths,
which has at most ``capacity`` rows for any corpus. Spark then ranks the chunks of each length and
assigns them to the slots of that length. Packing the corpus globally avoids the underfilled
sequences that per-shard packing produces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from hearthwalk.llm.texts import (
    lists,
    apply_text_kernel,
    run_offsets,
    positions_in_runs,
    to_struct_array,
)
from hearthwalk.llm.tokenizer import DocumentEncoder
from hearthwalk.operators.ordering import running_sum
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import create_literal_df

SEQUENCE_LENGTH = 2048

_CHUNK_FIELDS = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
# Chunks of a given length with a rank in [first_rank, end_rank) are assigned, per_sequence at a
# time, to consecutive sequences from first_sequence, starting at first_offset in each.
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize (doc_id, text) ``docs`` and assign their chunks to sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Returns
    (doc_id, piece, start, length, ids_crc32, sequence_id, offset), plus the chunk's token ``ids``
    if ``with_ids`` is set. The checksum is computed over the ids as little-endian 32-bit integers.

    A null or empty text yields one chunk containing only the end token. Every row is packed,
    including duplicates and rows with a null id. Chunks of equal length are assigned in hash order,
    which shuffles the corpus deterministically.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    fields = f"{_CHUNK_FIELDS}, ids: array<int>" if with_ids else _CHUNK_FIELDS
    chunk_fn = partial(
        _tokenize_and_chunk, encoder=encoder, capacity=capacity, with_ids=with_ids
    )
    chunks = stage(
        docs.select(
            "doc_id", inline(apply_text_kernel(chunk_fn, f"array<struct<{fields}>>"))
        )
    )
    return assign_chunks_to_sequences(chunks, capacity)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged (doc_id, piece, length, ids_crc32) rows."""
    histogram = dict(chunks.groupBy("length").count().collect())
    if not histogram:
        return chunks.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    # Each bin pattern at least halves the remaining count of some length, so slots are bounded too.
    slots = broadcast(
        create_literal_df(
            chunks.sparkSession, _slots(histogram, capacity), _SLOT_SCHEMA
        )
    )
    order = [xxhash64("doc_id", "piece", "ids_crc32"), "doc_id"]
    ranked = running_sum(chunks, ["length"], order, lit(1), "rank")
    return (
        ranked.join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build (sequence_id, ids, doc_ids, offsets) rows from chunks packed using ``with_ids``.

    ``offsets`` holds the start position of each document, for building attention masks.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a ``histogram`` of item lengths, yielding (item counts by length, number of bins).

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the best-fitting pair of remaining items, if that leaves less unused space. The resulting
    pattern is repeated for as long as enough items remain.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available, free_space, pattern = remaining.copy(), capacity, Counter()
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            length = int(candidate_lengths[-1])
            pattern[length] = min(int(available[length]), free_space // length)
            available[length] -= pattern[length]
            free_space -= length * pattern[length]
        shortest = min(pattern)
        # Skip the swap for a single-item bin, since that item would still need its own bin later.
        if free_space and pattern.total() > 1:
            pair = _find_best_pair(available, free_space + shortest)
            if sum(pair) > shortest:
                pattern = pattern - Counter([shortest]) + Counter(pair)
        n_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
        yield pattern, n_bins


def _find_best_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the lengths of the two available items that best fill ``free_space``, or ``()``.

    Ties go to the most balanced pair, which saves short items for later bins.
    """
    lengths = np.flatnonzero(available)
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    totals = np.where(
        (shorter < longer) | (available[shorter] > 1), shorter + longer, 0
    )
    return (
        (int(shorter[totals.argmax()]), int(longer[totals.argmax()]))
        if totals.any()
        else ()
    )


def _slots(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    slots = []
    next_rank = dict.fromkeys(histogram, 1)
    sequence_id = 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank = next_rank[length]
            next_rank[length] += n_bins * count
            slots.append((length, rank, next_rank[length], count, sequence_id, offset))
            offset += length * count
        sequence_id += n_bins
    return slots


def _tokenize_and_chunk(
    texts: pa.Array, encoder: DocumentEncoder, capacity: int, with_ids: bool
) -> pa.ListArray:
    ids, token_counts = encoder(texts)
    ids = ids.astype("<u4", copy=False)
    chunk_counts = (token_counts + capacity - 1) // capacity
    chunk_indices = positions_in_runs(chunk_counts)
    lengths = np.minimum(
        np.repeat(token_counts, chunk_counts) - capacity * chunk_indices, capacity
    )
    checksums = [
        zlib.crc32(ids[start:end]) for start, end in pairwise(run_offsets(lengths))
    ]
    fields = {
        "piece": chunk_indices.astype(np.int32),
        "start": capacity * chunk_indices,
        "length": lengths,
        "ids_crc32": np.array(checksums, np.int64),
    }
    if with_ids:
        fields["ids"] = lists(lengths, pa.array(ids, pa.int32()))
    return lists(chunk_counts, to_struct_array(**fields))
