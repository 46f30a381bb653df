"""Identify the language of each word in code-switched text and aggregate the results by document.

Each text is modeled as one CRF chain regardless of length. To bound memory, very long texts are
split into passages: a backward pass computes the message each passage sends to its predecessor,
and a forward pass produces the predictions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from hearthwalk.llm.texts import (
    CHUNK_BOUNDARY_PATTERN,
    encode,
    lists,
    owners,
    apply_text_kernel,
    run_offsets,
    positions_in_runs,
    split_long_texts,
    split_words,
    to_struct_array,
)
from hearthwalk.llm.training import Adam, LabelSample, SampleBounds, sample_texts
from hearthwalk.llm.word_crf import (
    NO_MESSAGES,
    Messages,
    WordCrf,
    compute_outgoing_messages,
)

UNDETERMINED = "und"
STEPS = 120
LEXICON_WORDS = 1000

_LEARNING_RATE = 0.06
_TRAINING_CHAINS = 64
_TRAINING_CHAIN_WORDS = 32
_MEAN_SPAN_WORDS = 8


def train_language_model(
    docs: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    steps: int = STEPS,
    seed: int = 0,
) -> WordCrf:
    """Fit a model to a sample of (doc_id, text, lang) ``docs``, limited by ``bounds``.

    Rows with a null id or language are ignored, as are languages whose texts contain no letters.
    With no usable training data, the model predicts ``UNDETERMINED`` for every text.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return train_crf(sample_texts(docs, labels, bounds, seed), steps, seed)


def identify_languages(docs: DataFrame, model: WordCrf) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each (doc_id, text) row of ``docs``, without a shuffle.

    ``lang_pred`` is the language with the highest expected share of the text's words, with ties
    broken by code point order, and ``score`` is that share. Words with no letters are ignored. A
    text that is null or has no letters is labeled ``UNDETERMINED`` with a score of 0.
    """
    prediction = apply_text_kernel(
        partial(_predict_dominant_languages, model=model),
        "lang_pred string, score double",
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def language_spans(docs: DataFrame, model: WordCrf) -> DataFrame:
    """Return (doc_id, first_word, last_word, lang, score) for each single-language span of words.

    Words are indexed from 0 and assigned their most likely language. ``score`` is the mean
    probability over the span. Words with no letters never start or end a span, so a text that is
    null or has no letters produces no rows.
    """
    spans_schema = "array<struct<first_word: bigint, last_word: bigint, lang: string, score: double>>"
    return docs.select(
        "doc_id",
        inline(apply_text_kernel(partial(_predict_spans, model=model), spans_schema)),
    )


def train_crf(samples: Mapping[str, LabelSample], steps: int, seed: int) -> WordCrf:
    """Train a CRF on synthetic code-switched chains built from short spans of the sampled texts.

    Document-level labels contain no language switches. Synthetic chains have a label for every
    word, so transition weights can be learned together with the features. A span can start anywhere
    in a text, and texts are sampled independently of their length.
    """
    words_by_lang, text_sizes = {}, []
    for language, sample in samples.items():
        vocab, codes, rows, _ = _tokenize_words(sample.texts)
        if len(codes):
            words_by_lang[language] = vocab.take(codes)
            text_sizes.append(np.unique(rows, return_counts=True)[1])
    model = WordCrf(
        list(words_by_lang), [_lexicon(words) for words in words_by_lang.values()]
    )
    if len(words_by_lang) < 2:
        return model

    rng = np.random.default_rng(seed)
    optimizer = Adam(model.weights, _LEARNING_RATE, steps)
    words = pa.concat_arrays(list(words_by_lang.values()))
    n_texts = np.array(list(map(len, text_sizes)))
    sizes = np.concatenate(text_sizes)
    batch_words = _TRAINING_CHAINS * _TRAINING_CHAIN_WORDS
    for _ in range(steps):
        span_ids = owners(rng.geometric(1 / _MEAN_SPAN_WORDS, batch_words))[
            :batch_words
        ]
        labels = rng.integers(len(words_by_lang), size=batch_words)[span_ids]
        text_draws, offsets = rng.integers(2**62, size=(2, batch_words))[:, span_ids]
        text_ids = run_offsets(n_texts)[labels] + text_draws % n_texts[labels]
        word_indices = (
            run_offsets(sizes)[text_ids]
            + (offsets + np.arange(batch_words)) % sizes[text_ids]
        )
        chain_labels = labels.reshape(_TRAINING_CHAINS, _TRAINING_CHAIN_WORDS)
        optimizer.descend(
            model.gradients(*encode(words.take(word_indices)), chain_labels)
        )
    return model


def _lexicon(words: pa.Array) -> list[str]:
    """Return the most frequent words, excluding those seen only once to avoid overfitting."""
    top_words = Counter(words.to_pylist()).most_common(LEXICON_WORDS)
    return [word for word, count in top_words if count > 1]


def _tokenize_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercase, letters-only vocabulary and each word's code, row and position."""
    words, rows = split_words(texts)
    raw_vocab, codes = encode(words)
    # Keep combining marks only when they follow a letter.
    letters = pc.replace_substring_regex(raw_vocab, r"^\PL+|[^\pL\pM]\PL*", "")
    vocab, normalized_codes = encode(pc.utf8_lower(letters))
    has_letters = (pc.binary_length(letters).to_numpy() > 0)[codes]
    positions = positions_in_runs(np.bincount(rows, minlength=len(texts)))
    return (
        vocab,
        normalized_codes[codes[has_letters]],
        rows[has_letters],
        positions[has_letters],
    )


class _WordPredictions(NamedTuple):
    """Per-language probabilities, row indices and positions for words that contain a letter."""

    probabilities: np.ndarray
    rows: np.ndarray
    numbers: np.ndarray


class _LanguageRuns(NamedTuple):
    """Single-language runs, with their word counts (``sizes``) and probability ``sums``."""

    rows: np.ndarray
    langs: np.ndarray
    first_words: np.ndarray
    last_words: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray

    def merged(self) -> _LanguageRuns:
        is_run_start = (np.diff(self.rows, prepend=-1) != 0) | (
            np.diff(self.langs, prepend=-1) != 0
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        return _LanguageRuns(
            self.rows[run_starts],
            self.langs[run_starts],
            self.first_words[run_starts],
            self.last_words[run_starts + np.bincount(run_ids) - 1],
            np.bincount(run_ids, self.sums),
            np.bincount(run_ids, self.sizes),
        )


def _predict_words(
    texts: pa.Array, model: WordCrf, messages: Messages = NO_MESSAGES
) -> _WordPredictions:
    vocab, codes, rows, positions = _tokenize_words(texts)
    if not model.languages or not len(codes):
        return _WordPredictions(
            np.zeros((max(len(model.languages), 1), 0)), rows[:0], positions[:0]
        )
    lengths = np.bincount(rows)
    probabilities = model.marginals(vocab, codes, lengths[lengths > 0], messages)
    return _WordPredictions(probabilities, rows, positions)


def _predict_passages(
    passages: Sequence[pa.Array], row: int, model: WordCrf
) -> Iterator[_WordPredictions]:
    """Label a text's ``passages`` as one chain. Only oversized words are split and count twice."""
    transitions = model.weights["transitions"]
    backward_msgs = [1.0]
    for passage in passages[:0:-1]:
        first_probs = _predict_words(
            passage, model, Messages(1.0, backward_msgs[-1])
        ).probabilities[:, :1]
        backward_msgs.append(
            compute_outgoing_messages(first_probs, 1.0, transitions.T)
            if first_probs.size
            else backward_msgs[-1]
        )
    forward_msg, word_offset = 1.0, 0
    for passage, backward_msg in zip(passages, reversed(backward_msgs)):
        probabilities, rows, positions = _predict_words(
            passage, model, Messages(forward_msg, backward_msg)
        )
        yield _WordPredictions(probabilities, rows + row, positions + word_offset)
        word_offset += len(split_words(passage)[1])
        if len(rows):
            forward_msg = compute_outgoing_messages(
                probabilities[:, -1:], backward_msg, transitions
            )


def _predict_texts(texts: pa.Array, model: WordCrf) -> Iterator[_WordPredictions]:
    short_texts, passages_by_row = split_long_texts(texts, CHUNK_BOUNDARY_PATTERN)
    yield _predict_words(short_texts, model)
    for row, passages in passages_by_row.items():
        yield from _predict_passages(passages, row, model)


def _predict_dominant_languages(texts: pa.Array, model: WordCrf) -> pa.StructArray:
    totals = sum(
        np.array(
            [
                np.bincount(rows, weights, len(texts))
                for weights in (*probabilities, None)
            ]
        )
        for probabilities, rows, _ in _predict_texts(texts, model)
    )
    expected_counts = totals[:-1]
    word_counts = totals[-1]
    best_langs = np.where(
        word_counts > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best_langs),
        score=np.minimum(expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1),
    )


def _predict_spans(texts: pa.Array, model: WordCrf) -> pa.ListArray:
    partial_runs = []
    for probabilities, rows, positions in _predict_texts(texts, model):
        langs = probabilities.argmax(axis=0)
        confidences = probabilities.max(axis=0)
        partial_runs.append(
            _LanguageRuns(
                rows, langs, positions, positions, confidences, np.ones(len(rows))
            ).merged()
        )
    runs = _LanguageRuns(*map(np.concatenate, zip(*partial_runs))).merged()
    spans = to_struct_array(
        first_word=runs.first_words,
        last_word=runs.last_words,
        lang=pa.array(model.languages, pa.string()).take(runs.langs),
        score=np.minimum(runs.sums / runs.sizes, 1),
    )
    sorted_spans = spans.take(runs.rows.argsort(kind="stable"))
    return lists(np.bincount(runs.rows, minlength=len(texts)), sorted_spans)
