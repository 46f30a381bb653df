"""Pre-tokenization for byte pair encoding (BPE): split texts into words that merges cannot cross."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hearthwalk.llm.texts import code_points, encode, get_utf8_buffers

# The GPT-2 pattern used by 50,000-token byte-level vocabularies. It matches English contraction
# suffixes and runs of letters, digits, other characters or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _WHITE_SPACE, _LETTER, _NUMBER = range(4)

# Number of words materialized as Python strings at a time.
_WORDS_PER_CHUNK = 2**16


def split_by_pattern(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` in ``texts`` as bytes, and the match count per text."""
    if pattern == SPLIT_PATTERN:
        return _split_by_char_class(texts)
    counts = np.zeros(len(texts), np.int64)
    chunks = []
    for row, text in enumerate(texts):
        matches = regex.finditer(pattern, text.as_py())
        while words := [match[0] for match in islice(matches, _WORDS_PER_CHUNK)]:
            chunks.append(pa.array(words, pa.large_binary()))
            counts[row] += len(words)
    return pa.chunked_array(chunks, pa.large_binary()).combine_chunks(), counts


def _split_by_char_class(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Match ``SPLIT_PATTERN`` with vectorized byte operations, many times faster than the regex."""
    data, text_offsets = get_utf8_buffers(texts)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, attach it to the word.
    after_space = 1 + np.flatnonzero(
        (classes == _WHITE_SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    last_space = after_space - 1
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_start[last_space], is_start[after_space] = True, data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for shift, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + shift]]
            matches = matches[data[matches + shift] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.diff(offsets.searchsorted(text_offsets))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(range(256)).tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    unique_points, codes = encode(pa.array(code_points(data[non_ascii])))
    char_indices = codes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    classes[non_ascii] = _classify_code_points(unique_points.to_pylist())[char_indices]
    return classes


def _classify_code_points(points: Iterable[int]) -> np.ndarray:
    characters = pa.array(map(chr, points), pa.string())
    is_space = pc.match_substring_regex(characters, r"[\t-\r\x85\pZ]")
    masks = map(
        np.asarray,
        (is_space, pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters)),
    )
    return np.select(list(masks), [_WHITE_SPACE, _LETTER, _NUMBER], _OTHER).astype(
        np.uint8
    )
