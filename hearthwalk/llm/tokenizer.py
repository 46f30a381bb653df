"""Encode texts as token ids in Spark tasks using a pretrained tokenizer."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthwalk.llm.texts import (
    encode,
    lists,
    lookup_indices,
    run_offsets,
    split_words,
    get_utf8_buffers,
)

# A task's word cache is cleared once it exceeds this many entries.
REMEMBERED_WORDS = 1_000_000

_STRINGS_PER_CALL = 128
_PUNCTUATION_MARKS = ".,;:!?#$%&*"
# Covers each letter case, trailing punctuation mark and kind of whitespace.
_PROBE_TEXT = (
    " One two,  it's\t3\n\n4.\v(five)\f-\r\n\u0301six SEVEN. a; b: c!? d# e$ f% g& h* "
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass the folder of the vocabularies, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class DocumentEncoder:
    """Encodes each text with the ``tokenizers`` file at ``path``, and appends ``end_id``.

    The file is read on the driver and serialized with the tasks. With ``special_tokens_as_text``,
    special token strings in the input are encoded as ordinary text.

    If the tokenizer discards whitespace, a word's ids do not depend on its position, so each
    distinct word is encoded only once. If it is also case-insensitive or splits off punctuation,
    variants of a word share a cache entry. A probe text determines which of these optimizations
    preserve the ids; together they make encoding several times faster.
    """

    def __init__(
        self, path: str, end_id: int, special_tokens_as_text: bool = False
    ) -> None:
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        self._vocabulary: _CachedTokenizer | None = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        if self._vocabulary is None:
            self._vocabulary = _CachedTokenizer(
                self._definition, self._special_tokens_as_text
            )
        ids = self._vocabulary.encode_texts(texts)
        counts = ids.value_lengths().to_numpy().astype(np.int64)
        return (
            np.insert(ids.flatten().to_numpy(), run_offsets(counts)[1:], self.end_id),
            counts + 1,
        )

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_vocabulary": None}


class _CachedTokenizer:
    """A per-task tokenizer that caches token ids by word."""

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool) -> None:
        # Spark gives a task one core; the library would otherwise start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        words = split_words(probe)[0]
        expected_ids = self._encode(probe).flatten()
        self._ignores_spacing = self._encode(words).flatten() == expected_ids
        self._shortcuts = [
            normalize
            for normalize in (_lower_plain_words, _detach_punctuation)
            if self._encode(normalize(words)).flatten() == expected_ids
        ]

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return (
            _encode_by_word(texts, self._encode_words)
            if self._ignores_spacing
            else self._encode(texts)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        for normalize in self._shortcuts:
            words = normalize(words)
        return _encode_by_word(words, self._recall)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        indices = lookup_indices(words, self._words)
        is_miss = indices == len(self._words)
        new_words = words.filter(is_miss).cast(pa.string())
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode(new_words)])
        return self._word_ids.take(
            np.where(is_miss, indices + np.cumsum(is_miss) - 1, indices)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, strings: pa.Array) -> pa.ListArray:
        results = [self._word_ids[:0]]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings.slice(start, _STRINGS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            results.append(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        return pa.concat_arrays(results)


def _encode_by_word(
    strings: pa.Array, encoder: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode the distinct words with ``encoder``, then assemble each string's token ids."""
    words, rows = split_words(strings)
    distinct, codes = encode(words)
    ids = encoder(distinct).take(codes)
    counts = np.bincount(rows, ids.value_lengths().to_numpy(), len(strings))
    return lists(counts.astype(np.int64), ids.flatten())


def _lower_plain_words(words: pa.Array) -> pa.Array:
    is_alpha = pc.ascii_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION_MARKS))
    return pc.if_else(is_alpha, pc.ascii_lower(words), words)


def _detach_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a punctuation mark that follows it."""
    data, offsets = get_utf8_buffers(words)
    after_letter = np.isin(data[:-1], list(string.ascii_letters.encode()))
    positions = 1 + np.flatnonzero(
        after_letter & np.isin(data[1:], list(_PUNCTUATION_MARKS.encode()))
    )
    offsets_buffer = pa.py_buffer(offsets + np.searchsorted(positions, offsets))
    data_buffer = pa.py_buffer(np.insert(data, positions, ord(" ")))
    return pa.LargeStringArray.from_buffers(len(words), offsets_buffer, data_buffer)
