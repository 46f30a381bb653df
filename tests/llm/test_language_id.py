"""Test forward-backward against brute-force enumeration, and accuracy on held-out text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from hearthwalk.llm import queries
from hearthwalk.llm.language_id import (
    identify_languages,
    language_spans,
    train_language_model,
)
from hearthwalk.llm.word_crf import WordCrf, forward_backward, segmented_marginals
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, prose, sample_rows, table

LABELLED_DOCS = [
    document(n, prose(n, lang=lang), lang) for n, lang in enumerate(["en", "de"] * 10)
]


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(6, size=lengths.sum())

    marginals = np.zeros((3, len(word_ids)))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        emission_scores = scores[paths, word_ids[start:end]].sum(axis=1)
        weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, np.arange(start, end)] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    actual_marginals, actual_counts = forward_backward(
        scores, word_ids, lengths, transitions
    )
    assert actual_marginals == pytest.approx(marginals)
    assert actual_counts == pytest.approx(transition_counts)


@pytest.mark.parametrize("stickiness", [1, 12])
def test_segmented_marginals_match_full_chain(stickiness):
    # With weak emissions and strong self-transitions, a word still affects marginals
    # thousands of positions away.
    rng = np.random.default_rng(0)
    lengths = np.array([3, 5000, 1, 513, 512, 1100])
    scores = rng.normal(size=(3, 4000)) / stickiness**2
    transitions = stickiness * np.eye(3) + np.triu(rng.normal(size=(3, 3)), 1)
    word_ids = rng.integers(4000, size=lengths.sum())
    expected, _ = forward_backward(scores, word_ids, lengths, transitions)
    assert (
        np.abs(
            segmented_marginals(scores, word_ids, lengths, transitions) - expected
        ).max()
        < 1e-11
    )


def test_word_scores_sum_affix_ngram_and_lexicon_features():
    lexicons = [["in", "the"], ["in", "für"]]
    model = WordCrf(["en", "de"], lexicons)
    lexicon_words = ["für", "in", "the"]
    weights = model.weights["features"]
    weights[:] = np.random.default_rng(0).normal(size=weights.shape)

    def hash_feature(*values):
        key = 0
        for value in values:
            key = (key + value) * 0x9E3779B1 % 2**32
        return key >> 16

    def reference_score(word):
        sizes = range(1, min(len(word), 4) + 1)
        ngrams = [
            (word[i : i + n], 0) for n in sizes[:3] for i in range(len(word) - n + 1)
        ]
        ngrams += [(word[:n], 1) for n in sizes] + [(word[-n:], 2) for n in sizes]
        features = [
            hash_feature(1 + ord(text[0]), *map(ord, text[1:]), kind)
            for text, kind in ngrams
        ]
        features.append(
            hash_feature(
                lexicon_words.index(word)
                if word in lexicon_words
                else len(lexicon_words)
            )
        )
        features += [2**16 + n for n, words in enumerate(lexicons) if word in words]
        return weights[:, features].sum(axis=1)

    words = ["a", "in", "für", "the", "aaaaaa", "größenwahn", "中文"]
    expected = np.array(list(map(reference_score, words))).T
    assert model.word_scores(pa.array(words)) == pytest.approx(expected, abs=1e-4)


def test_handles_code_switched_and_edge_case_documents(spark):
    model = train_language_model(
        table(spark, [*LABELLED_DOCS, *EDGE_CASE_DOCUMENTS]), steps=40
    )
    assert model.languages == ["de", "en"]
    assert (model.weights["transitions"].argmax(axis=1) == [0, 1]).all()

    code_switched = f"{prose(50, 600)} 42 {prose(51, 24, 'de')} {prose(52, 12)}"
    # The word "in" exists in both languages, so its label depends on the surrounding words.
    texts = [code_switched, "the in that", "der in und", "12 + 3 = ½ \u0301 😀", "中"]
    docs = table(
        spark,
        [document(n, text, "xx") for n, text in enumerate(texts)] + EDGE_CASE_DOCUMENTS,
    )
    spans = sorted(
        row[:4] for row in language_spans(docs, model).filter("doc_id >= -3").collect()
    )
    assert spans[:-1] == [
        (0, 0, 599, "en"),
        (0, 601, 624, "de"),
        (0, 625, 636, "en"),
        (1, 0, 2, "en"),
        (2, 0, 2, "de"),
    ]

    rows = identify_languages(docs, model).collect()
    predictions = {row.doc_id: row[1:] for row in rows}
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert predictions[0] == ("en", pytest.approx(612 / 636, abs=0.01))
    assert predictions[-7] == ("en", pytest.approx(1, abs=0.01))
    assert (
        predictions[-1]
        == predictions[-2]
        == predictions[-3]
        == predictions[3]
        == ("und", 0)
    )
    assert predictions[4][0] in model.languages


def test_learns_rare_languages_among_many_labels(spark):
    rng = np.random.default_rng(0)
    # Synthetic languages of 20 words each; the last 30 have half as many documents.
    letters = rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (130, 20, 6))
    words_by_lang = {
        f"l{n:03}": list(map("".join, chars)) for n, chars in enumerate(letters)
    }
    langs = list(words_by_lang)

    def make_docs(doc_langs):
        texts = [" ".join(rng.choice(words_by_lang[lang], 60)) for lang in doc_langs]
        return table(
            spark, list(map(document, range(len(doc_langs)), texts, doc_langs))
        )

    model = train_language_model(make_docs(langs + langs[:100]))
    predictions = identify_languages(make_docs(langs), model).collect()
    assert sum(row.lang_pred == langs[row.doc_id] for row in predictions) == len(langs)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), (LABELLED_DOCS[:1], ("en", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(table(spark, rows))
    assert (
        identify_languages(table(spark, LABELLED_DOCS[1:2]), model).first()[1:]
        == expected
    )
    assert language_spans(table(spark, []), model).collect() == []


def test_query_predicts_held_out_languages(spark, small_folder):
    rows = queries.document_languages(spark, small_folder).collect()
    labels = {
        row["doc_id"]: row["lang"] for row in sample_rows(small_folder, "documents")
    }
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    relabelled = [
        document(
            doc_id, text, "xx" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang, "other"
        )
        for doc_id, text, lang, *_ in LABELLED_DOCS
    ]
    results = []
    for name, rows in {"given": LABELLED_DOCS, "relabelled": relabelled}.items():
        table(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append(
            queries.document_languages(spark, f"{tmp_path}/{name}").collect()
        )
    assert any(row.held_out for row in results[0])
    assert_rows(*results)
