"""Test that processing long texts in chunks (passages) neither drops nor double-counts data."""

import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from hearthwalk.llm import texts
from hearthwalk.llm.language_id import train_crf, identify_languages, language_spans
from hearthwalk.llm.simhash import fingerprint
from hearthwalk.llm.training import LabelSample
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, prose, table, split_words

_draw = random.Random(0)
# Random strings with short words and whitespace runs at arbitrary offsets.
VARIABLE_LENGTH_TEXTS = [
    "".join(_draw.choices("abé中😀 \n\v", k=_draw.randrange(40))) for _ in range(500)
]


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("passage_bytes", [1, 7])
def test_every_shingle_is_in_exactly_one_chunk(monkeypatch, width, passage_bytes):
    def sum_shingle_hashes(text):
        words = split_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        return sum(
            zlib.crc32(" ".join(words[start : start + width]).encode())
            for start in starts
        )

    def compute_checksums(batch):
        return np.array([sum_shingle_hashes(text) for text in batch.to_pylist()])

    monkeypatch.setattr(texts, "PASSAGE_BYTES", passage_bytes)
    actual = texts.sum_over_chunks(
        compute_checksums,
        pa.array(VARIABLE_LENGTH_TEXTS)[1:],
        texts.word_boundary_pattern(width - 1),
    )
    assert actual.tolist() == [
        sum_shingle_hashes(text) for text in VARIABLE_LENGTH_TEXTS[1:]
    ]


def test_oversized_word_is_split_on_character_boundaries():
    long_word, chunks = "a中😀" * 400_000, []

    def record_and_measure(batch):
        chunks.extend(batch.to_pylist())
        return np.array([len(text) for text in batch.to_pylist()])

    assert texts.sum_over_chunks(
        record_and_measure, pa.array([long_word]), texts.CHUNK_BOUNDARY_PATTERN
    ) == [len(long_word)]
    assert "".join(chunks) == long_word
    assert max(len(chunk.encode()) for chunk in chunks) < 1.01 * texts.PASSAGE_BYTES


def test_fingerprints_and_word_counts_are_independent_of_chunk_size(spark, monkeypatch):
    docs = table(
        spark,
        EDGE_CASE_DOCUMENTS
        + [document(n, text) for n, text in enumerate(VARIABLE_LENGTH_TEXTS)],
    )
    expected = docs.select("doc_id", fingerprint(), texts.word_count()).collect()
    monkeypatch.setattr(texts, "PASSAGE_BYTES", 40)
    assert_rows(docs.select("doc_id", fingerprint(), texts.word_count()), expected)


def test_language_prediction_includes_trailing_chunks(spark):
    samples = {
        lang: LabelSample(1, pa.array([prose(0, 3000, lang)])) for lang in ("de", "en")
    }
    mixed_text = f"{prose(1, 1000)} " * 200 + f"{prose(2, 1000, 'de')} " * 300
    assert len(mixed_text) > 3 * texts.PASSAGE_BYTES
    docs = table(spark, [document(1, mixed_text), document(2, "12 " * 400_000)])
    predictions = (
        identify_languages(docs, train_crf(samples, steps=30, seed=0))
        .orderBy("doc_id")
        .collect()
    )
    assert predictions == [(1, "de", pytest.approx(0.6, abs=0.02)), (2, "und", 0)]


def test_language_predictions_match_full_chain_for_any_chunk_size(spark, monkeypatch):
    samples = {
        lang: LabelSample(1, pa.array([prose(0, 3000, lang)])) for lang in ("de", "en")
    }
    model = train_crf(samples, steps=10, seed=0)
    # "in" exists in both languages, so the labels for a run of it depend on words in other chunks.
    parts = [
        prose(n, 1 + n % 7, ("en", "de")[n % 3 % 2]) + " in" * (n % 13)
        for n in range(500)
    ]
    text = " ".join([*parts[:9], "12 " * 40, *parts[9:]])
    words_by_position = {
        n: word.strip(".").lower()
        for n, word in enumerate(text.split())
        if word != "12"
    }

    emissions = np.exp(
        model.word_scores(pa.array(words_by_position.values())).T.astype(float)
    )
    transitions = np.exp(model.weights["transitions"].astype(float))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for n in range(1, len(emissions)):
        forward[n] *= forward[n - 1] @ transitions / forward[n - 1].sum()
        backward[-n - 1] = (
            transitions @ (emissions[-n] * backward[-n]) / backward[-n].sum()
        )
    marginals = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    expected_spans = []
    for lang, run in groupby(
        zip(words_by_position, marginals), lambda pair: pair[1].argmax()
    ):
        positions, probabilities = zip(*run)
        score = pytest.approx(np.mean(probabilities, axis=0)[lang], abs=1e-5)
        expected_spans.append(
            (1, positions[0], positions[-1], model.languages[lang], score)
        )

    docs = table(spark, [document(2, None), document(1, text)]).coalesce(1)
    for passage_bytes in (texts.PASSAGE_BYTES, 9000, 30):
        monkeypatch.setattr(texts, "PASSAGE_BYTES", passage_bytes)
        assert sorted(language_spans(docs, model).collect()) == expected_spans
        prediction = identify_languages(docs, model).filter("doc_id = 1").first()
        assert prediction.score == pytest.approx(marginals.mean(axis=0).max(), abs=1e-5)
