"""Tests for the byte network's forward pass, gradients and training on synthetic and sample data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from hearthwalk.llm import queries
from hearthwalk.llm.byte_network import (
    FILTER_BYTES,
    PADDING_ID,
    ByteNetwork,
    chunk_texts,
)
from hearthwalk.llm.quality_classifier import score_quality, train_quality_network
from hearthwalk.llm.training import SampleBounds, sample_texts
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, prose, sample_rows, table

LABELS_SCHEMA = "doc_id long, label int"


def sliding_windows(values):
    return {
        tuple(values[i : i + FILTER_BYTES])
        for i in range(len(values) - FILTER_BYTES + 1)
    }


@pytest.mark.parametrize("length", [0, 3, 255, 256, 257, 496, 497, 5000])
def test_chunking_preserves_sliding_windows(length):
    text = "".join(map(chr, np.random.default_rng(0).integers(128, size=length)))
    chunks, counts = chunk_texts(pa.array(["before", text, "after"]))
    assert counts.sum() == len(chunks) and counts[1] >= 1
    windows = [
        sliding_windows(chunk[chunk != PADDING_ID].tolist()) for chunk in chunks[1:-1]
    ]
    assert set().union(*windows) == sliding_windows(text.encode())


def test_probabilities_match_reference_forward_pass():
    rng = np.random.default_rng(0)
    network = ByteNetwork(rng)
    network.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in network.weights.items()
    }
    embedding, filters, hidden, hidden_bias, output, output_bias = (
        network.weights.values()
    )

    def reference_probability(text):
        byte_ids = [*text.encode(), *[PADDING_ID] * (256 - len(text.encode()))]
        log_odds = []
        for start in [*range(0, len(byte_ids) - 256, 240), len(byte_ids) - 256]:
            offsets = range(start, start + 256 - FILTER_BYTES + 1)
            embedded = [
                embedding[byte_ids[i : i + FILTER_BYTES]].ravel() for i in offsets
            ]
            pooled = [
                max(window @ weights for window in embedded) for weights in filters.T
            ]
            log_odds.append(
                np.tanh(pooled @ hidden + hidden_bias) @ output + output_bias[0]
            )
        return 1 / (1 + np.exp(-np.mean(log_odds)))

    texts = [
        "",
        "é",
        *(prose(1)[:length] for length in (256, 257, 496, 497)),
        prose(2, 400, "de"),
    ]
    expected = list(map(reference_probability, texts))
    assert network.probabilities(pa.array(texts)) == pytest.approx(expected, abs=1e-12)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(rng)
    network.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in network.weights.items()
    }
    texts = pa.array([prose(1)[:400], prose(2)[:400].upper()])
    labels = np.array([1, 0])
    gradients = network.gradients(chunk_texts(texts)[0].reshape(2, 2, -1), labels)

    def perturbed_loss(name, delta):
        network.weights[name] += delta
        loss = -np.log(abs(1 - labels - network.probabilities(texts))).mean()
        network.weights[name] -= delta
        return loss

    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            perturbed_loss(name, step) - perturbed_loss(name, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_sampling_respects_bounds_and_ignores_invalid_labels(large):
    docs = table(
        large, [document(n, f"{n} " * 50) for n in [*range(300), *[0] * 100, None]]
    )
    rows = [(n, int(n % 50 == 0)) for n in range(300)] + [
        (50, 0),
        (None, 1),
        (0, None),
        (999, 1),
    ]
    labels = table(large, rows, LABELS_SCHEMA)
    bounds = SampleBounds(max_texts=40)
    sample = sample_texts(docs, labels, bounds, seed=0)
    assert (sample[0].documents, sample[1].documents) == (294, 5)
    assert (len(sample[0].texts), len(sample[1].texts)) == (35, 5)
    assert {len(text.split()) for text in sample[0].texts.to_pylist()} == {50}
    assert sample == sample_texts(docs.coalesce(1), labels.coalesce(1), bounds, seed=0)


def test_sampled_texts_are_shortened_only_above_max_chars(spark):
    texts = [prose(1), prose(2, 5000), " ".join(map(str, range(100_000)))]
    docs = table(spark, list(map(document, range(3), texts)))
    labels = table(spark, [(n, n) for n in range(3)], LABELS_SCHEMA)

    def sample_with_bounds(**bounds):
        sample = sample_texts(docs, labels, SampleBounds(**bounds), seed=0)
        return [label_sample.texts[0].as_py() for label_sample in sample.values()]

    assert sample_with_bounds() == texts
    *full_texts, shortened = sample_with_bounds(max_chars=120_000)
    assert (
        full_texts == texts[:2]
        and 119_900 < len("".join(full_texts) + shortened) <= 120_000
    )
    assert shortened.startswith("0 1 2 ") and shortened.endswith(" 99998 99999")
    with pytest.raises(ValueError, match="labels"):
        sample_with_bounds(max_labels=2)


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    # The negative examples are deliberately corrupted prose.
    rows = [
        document(n, prose(n).replace(" ", " " if n % 2 else "$$ ")) for n in range(40)
    ]
    labels = table(
        spark,
        [(n, n % 2) for n in range(40)] + [(-1, 1), (-2, 0), (-7, 2)],
        LABELS_SCHEMA,
    )
    network = train_quality_network(
        table(spark, rows + EDGE_CASE_DOCUMENTS), labels, steps=80
    )

    good = prose(100, 300)
    bad = prose(101, 3000).replace(" ", "$$ ")
    test_rows = [
        document(1, good),
        document(2, good + bad),
        document(3, good, "de", "other"),
    ]
    scores = score_quality(
        table(spark, test_rows + EDGE_CASE_DOCUMENTS), network
    ).collect()
    assert len(scores) == 3 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scores
    )
    score_by_id = dict(scores)
    assert score_by_id[1] > 0.9 and score_by_id[2] < 0.1
    assert score_by_id[3] == pytest.approx(score_by_id[1]) and score_by_id[
        -1
    ] == pytest.approx(score_by_id[-2])


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(-4, 1), (-5, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    docs = table(spark, EDGE_CASE_DOCUMENTS)
    network = train_quality_network(docs, table(spark, labels, LABELS_SCHEMA))
    assert network.probabilities(pa.array(["", prose(1)])) == pytest.approx(
        [expected] * 2
    )
    assert score_quality(table(spark, []), network).collect() == []


def test_quality_scores_query_predicts_held_out_labels(spark, medium_folder):
    rows = queries.quality_scores(spark, medium_folder).collect()
    assert len(rows) == len(sample_rows(medium_folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    label_by_id = {
        row["doc_id"]: row["quality"] for row in sample_rows(medium_folder, "labels")
    }
    for label in (0, 1):
        test_rows = [
            row for row in rows if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in test_rows]) > 0.9


@pytest.mark.parametrize("taught", [True, False])
def test_held_out_labels_do_not_leak_and_ties_predict_positive(spark, tmp_path, taught):
    held_out = {n for n in range(30) if zlib.crc32(b"%d" % n) % 3 == 1}
    docs = table(
        spark, [document(n, prose(n) if n % 2 else prose(n).upper()) for n in range(30)]
    )
    results = []
    for label in (0, 1):
        labels = {n: n % 2 for n in range(30) if taught} | dict.fromkeys(
            held_out, label
        )
        docs.write.parquet(f"{tmp_path}/{label}/documents.parquet")
        table(spark, labels.items(), "doc_id long, quality int").write.parquet(
            f"{tmp_path}/{label}/labels.parquet"
        )
        results.append(queries.quality_scores(spark, f"{tmp_path}/{label}").collect())
    assert_rows(*results)
    assert taught or {(row.score, row.predicted) for row in results[0]} == {(0.5, 1)}
