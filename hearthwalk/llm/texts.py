"""Utilities for applying NumPy and Arrow kernels to a text column in size-bounded slices."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WHITE_SPACE = " \t\n\v\f\r"

# Intermediate arrays use tens of bytes of memory per input byte in a slice.
SLICE_BYTES = 2**22
# Per-row overhead added to each text's length, so slices of very short texts also stay small.
_ROW_BYTES = 1024
# Longer texts are split into chunks of roughly this size to compute additive counts.
PASSAGE_BYTES = 2**20

# A boundary pattern ends one chunk at the end of its match and starts the next at its capture
# group. This one splits after a word or, within a very long word, between two characters.
CHUNK_BOUNDARY_PATTERN = re.compile(rb"\S{0,1000}()(?![\x80-\xbf])")


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def apply_text_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *extra_cols: Column
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF.

    The kernel receives slices of complete, non-null texts and the matching rows of ``extra_cols``.
    """

    def apply_to_slices(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in slice_by_bytes(texts):
            results.append(
                kernel(batch, *(column.slice(offset, len(batch)) for column in columns))
            )
            offset += len(batch)
        return pa.concat_arrays(results)

    return arrow_udf(apply_to_slices, result_type)(sanitize_text(), *extra_cols)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each within ``max_bytes`` excluding its last text."""
    byte_offsets = get_utf8_buffers(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
    split_points = np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts.slice(start, end - start)


def word_boundary_pattern(overlap_words: int = 0) -> re.Pattern:
    """Build a pattern that splits chunks between words.

    Adjacent chunks overlap by ``overlap_words``, and each has at least one additional word.
    """
    return re.compile(rb"\S((?:\s+\S+){%d})(?=\s+\S)" % overlap_words)


def sum_over_chunks(
    kernel: Callable[[pa.Array], np.ndarray], texts: pa.Array, boundary: re.Pattern
) -> np.ndarray:
    """Compute a row of counts per text with ``kernel``, summing over the chunks of long texts.

    No text is truncated, and the kernel's memory use does not grow with the longest text.
    """
    short_texts, chunks_by_row = split_long_texts(texts, boundary)
    totals = kernel(short_texts)
    for row, chunks in chunks_by_row.items():
        for chunk in chunks:
            totals[row] += kernel(chunk)[0]
    return totals


def split_long_texts(
    texts: pa.Array, boundary: re.Pattern
) -> tuple[pa.Array, dict[int, list[pa.Array]]]:
    """Return ``texts`` with long texts blanked, and their chunks (one-element arrays) by row."""
    data, offsets = get_utf8_buffers(texts)
    is_long = np.diff(offsets) > PASSAGE_BYTES
    rows = np.flatnonzero(is_long).tolist()
    chunks = {
        row: list(_iter_chunks(data[offsets[row] : offsets[row + 1]], boundary))
        for row in rows
    }
    return pc.if_else(is_long, "", texts), chunks


def _iter_chunks(text: np.ndarray, boundary: re.Pattern) -> Iterator[pa.Array]:
    while len(text) > PASSAGE_BYTES and (match := boundary.search(text, PASSAGE_BYTES)):
        yield pa.array([text[: match.end()].tobytes()], pa.string())
        text = text[match.start(1) :]
    yield pa.array([text.tobytes()], pa.string())


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their byte offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 ``data`` into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning all words in order and each word's row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        owners(word_lists.value_lengths().to_numpy())[is_nonempty],
    )


def encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(values, value_set.cast(values.type))
        .fill_null(len(value_set))
        .to_numpy()
    )


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)


def word_count() -> Column:
    """Count the words in the ``text`` column."""

    def count_words(texts: pa.Array) -> np.ndarray:
        return np.bincount(split_words(texts)[1], minlength=len(texts))

    return apply_text_kernel(
        lambda texts: pa.array(
            sum_over_chunks(count_words, texts, word_boundary_pattern())
        ),
        "bigint",
    )
