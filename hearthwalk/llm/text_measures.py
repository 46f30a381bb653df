"""Text quality metrics for a batch of texts: character classes, scripts, words and repetition."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthwalk.llm.texts import (
    WHITE_SPACE,
    code_points,
    encode,
    lists,
    owners,
    run_offsets,
    split_words,
    get_utf8_buffers,
)

CLASSES = LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, MARKUP, SYMBOL, OTHER = range(8)

MARKUP_CHARACTERS = "#*$%&|<>"
# Characters stripped from both ends of a word before computing word frequencies.
WORD_PUNCTUATION = ".,;:!?'\"()[]«»“”„‘’¿¡…"
# Length thresholds for function words: short in any language, with the most frequent shorter still.
SHORT_WORD_LETTERS, TINY_WORD_LETTERS = 4, 3
# The penalty per long-word repeat is this weight times the tiny-word vocabulary ratio, capped at 1.
LONG_REPEAT_WEIGHT = 3

_CATEGORY_CLASSES = {
    "L": LETTER,
    "M": LETTER,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
}
_ALPHABETIC_WORD_PATTERN = r"^\pL[\pL\pM'’]*$"


class TextMetrics:
    """Per-text metrics for a batch of ``texts``.

    ``classes`` holds the character count for each of the ``CLASSES``. ``scripts`` holds the
    dominant script, with ties broken alphabetically, or an empty string if there are no letters.

    ``function_share`` is a language-agnostic estimate of the function word ratio. Prose mostly
    repeats very short words, whereas a list has no repeats or repeats long words just as often.
    The estimate therefore counts repeats of very short words, minus a long-word repeat penalty.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        words, self._rows = split_words(texts)
        self._spellings, self._codes = encode(words)
        self.n_words = self._per_text(self._rows)
        self.classes, self.scripts = _classes_and_scripts(texts)

        vocab, rows, codes, counts = self._uses_of_lettered_words()
        lengths = pc.utf8_length(vocab).to_numpy()[codes]
        is_short = lengths <= SHORT_WORD_LETTERS
        is_tiny = lengths <= TINY_WORD_LETTERS
        self._n_short = self._per_text(rows[is_short])
        self._short_uses = counts[is_short]
        self._short_words = vocab.take(codes[is_short])
        tiny_repeats, long_repeats = (
            self._per_text(rows[mask], counts[mask] - 1)
            for mask in (is_tiny, ~is_short)
        )
        tiny_ratio = self._per_text(rows[is_tiny]) / np.maximum(self._per_text(rows), 1)
        excess_repeats = np.maximum(
            tiny_repeats
            - long_repeats * np.minimum(LONG_REPEAT_WEIGHT * tiny_ratio, 1),
            0,
        )
        self.function_share = excess_repeats / np.maximum(self.n_words, 1)

    def short_word_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's distinct lowercased short words and their frequencies."""
        counts = pa.array(self._short_uses, pa.int32())
        return lists(self._n_short, self._short_words), lists(self._n_short, counts)

    def short_word_uses(self) -> Iterator[dict[str, int]]:
        """Yield ``short_word_lists`` as one word-to-frequency dict per text."""
        distinct, codes = encode(self._short_words)
        words = distinct.to_numpy(zero_copy_only=False)[codes].tolist()
        counts = self._short_uses.tolist()
        for start, end in pairwise(run_offsets(self._n_short).tolist()):
            yield dict(zip(words[start:end], counts[start:end]))

    def in_repeated_windows(self, ngram_size: int) -> np.ndarray:
        """Count the words covered by duplicate n-grams in each text, compared by 64-bit hash."""
        n_ngrams = max(len(self._codes) - ngram_size + 1, 0)
        random_uint64 = np.random.default_rng(0).bit_generator.random_raw
        word_hashes = random_uint64(len(self._spellings))[self._codes]
        hashes = random_uint64(len(self._texts))[self._rows[:n_ngrams]]
        for shift, factor in enumerate(random_uint64(ngram_size) | 1):
            hashes += factor * word_hashes[shift : shift + n_ngrams]
        starts = np.flatnonzero(self._rows[:n_ngrams] == self._rows[ngram_size - 1 :])
        starts = starts[np.argsort(hashes[starts])]
        duplicates = np.flatnonzero(np.diff(hashes[starts]) == 0)
        duplicate_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
        is_covered = np.zeros(len(self._codes), bool)
        for shift in range(ngram_size):
            is_covered[duplicate_starts + shift] = True
        return self._per_text(self._rows[is_covered])

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line."""
        lines = pc.split_pattern(self._texts, "\n")
        distinct, codes = encode(lines.flatten())
        is_nonblank = (
            pc.binary_length(pc.ascii_trim_whitespace(distinct)).to_numpy() > 0
        )[codes]
        rows = owners(lines.value_lengths().to_numpy())
        keys = np.sort((rows * len(distinct) + codes)[is_nonblank])
        return self._per_text(keys[1:][np.diff(keys) == 0] // max(len(distinct), 1))

    def _uses_of_lettered_words(
        self,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized vocabulary and (row, code, count) arrays for alphabetic words."""
        vocab, vocab_codes = encode(
            pc.utf8_lower(pc.utf8_trim(self._spellings, WORD_PUNCTUATION))
        )
        keys = (self._rows << 32) + vocab_codes[self._codes]
        keys, counts = np.unique(keys, return_counts=True)
        rows, codes = np.divmod(keys, 2**32)
        is_alpha = np.asarray(
            pc.match_substring_regex(vocab, _ALPHABETIC_WORD_PATTERN), bool
        )[codes]
        return vocab, rows[is_alpha], codes[is_alpha], counts[is_alpha]

    def _per_text(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(self._texts))


def _character_class(code_point: int) -> int:
    character = chr(code_point)
    if character in WHITE_SPACE:
        return SPACE
    if character in MARKUP_CHARACTERS:
        return MARKUP
    category = unicodedata.category(character)
    return CAPITAL if category == "Lu" else _CATEGORY_CLASSES.get(category[0], OTHER)


def _script(code_point: int) -> str:
    """Return the first word of a letter's Unicode name (e.g. LATIN, CJK); empty for non-letters."""
    character = chr(code_point)
    return (
        re.match(r"\w*", unicodedata.name(character, ""))[0]
        if character.isalpha()
        else ""
    )


def _classes_and_scripts(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Return the character class counts and dominant script of each text.

    Each character is counted at its leading byte. Only non-ASCII characters need decoding.
    """
    data, offsets = get_utf8_buffers(texts)
    n_classes = len(CLASSES)
    byte_to_class = bytes([*map(_character_class, range(128)), *[n_classes] * 128])
    ascii_classes = np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    class_counts = np.zeros((len(texts), n_classes), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets)):
        class_counts[row] = np.bincount(ascii_classes[start:end], minlength=n_classes)[
            :n_classes
        ]

    distinct, codes = encode(pa.array(code_points(data[data >= 0x80])))
    rows = owners(np.diff(np.flatnonzero(data >= 0xC0).searchsorted(offsets)))

    def count_by_category(categories: list[int], n_categories: int) -> np.ndarray:
        bins = rows * n_categories + np.array(categories, np.int64)[codes]
        return np.bincount(bins, minlength=len(texts) * n_categories).reshape(
            -1, n_categories
        )

    scripts = list(map(_script, distinct.to_pylist()))
    names = sorted({"", "LATIN", *scripts})
    script_counts = count_by_category(list(map(names.index, scripts)), len(names))
    script_counts[:, 0] = 0
    script_counts[:, names.index("LATIN")] += (
        class_counts[:, LETTER] + class_counts[:, CAPITAL]
    )
    class_counts += count_by_category(
        list(map(_character_class, distinct.to_pylist())), n_classes
    )
    return class_counts, [names[column] for column in script_counts.argmax(axis=1)]
