"""Score document quality with a byte-level network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthwalk.llm.byte_network import (
    CHUNK_BYTES,
    PADDING_ID,
    ByteNetwork,
    chunk_texts,
)
from hearthwalk.llm.texts import apply_text_kernel, run_offsets
from hearthwalk.llm.training import Adam, LabelSample, SampleBounds, sample_texts

STEPS = 300

_LEARNING_RATE = 0.02
_TEXTS_PER_LABEL_AND_STEP = 16
_CHUNKS_PER_TEXT = 2
_TRUNCATED_FRACTION = 0.2


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    steps: int = STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on (doc_id, text) ``docs`` and binary (doc_id, label) ``labels``.

    Training uses a sample limited by ``bounds``. Labels other than 0 or 1, null ids and ids with
    conflicting labels are ignored. If either class is missing, the network gives every text the
    same score: the smoothed prior of label 1.
    """
    binary_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    return fit_network(sample_texts(docs, binary_labels, bounds, seed), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return (doc_id, score) for each row of ``docs``, where score is the probability of label 1.

    The score depends only on ``text``, which is not truncated. A null or empty text is scored as
    one chunk of padding. The network is shipped in the task closure, and no shuffle is needed.
    """
    score = apply_text_kernel(
        lambda texts: pa.array(network.probabilities(texts)), "double"
    )
    return docs.select("doc_id", score.alias("score"))


def fit_network(
    samples: Mapping[int, LabelSample], steps: int, seed: int
) -> ByteNetwork:
    """Train on class-balanced batches, then correct the output bias for the true class prior."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(rng)
    chunks_by_label = [
        chunk_texts(sample.texts)
        for _, sample in sorted(samples.items())
        if sample.texts
    ]
    if len(chunks_by_label) == 2:
        optimiser = Adam(network.weights, _LEARNING_RATE, steps)
        labels = np.repeat([0, 1], _TEXTS_PER_LABEL_AND_STEP)
        for _ in range(steps):
            batch = np.concatenate(
                [_draw(*label_chunks, rng) for label_chunks in chunks_by_label]
            )
            optimiser.descend(network.gradients(batch, labels))
    n_negative, n_positive = (
        samples[label].documents if label in samples else 0 for label in (0, 1)
    )
    network.weights["output_bias"] += np.log((n_positive + 1) / (n_negative + 1))
    return network


def _draw(
    chunks: np.ndarray, chunk_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a batch of texts, then a fixed number of chunks from each, with replacement.

    Some texts are randomly truncated, because very short texts are otherwise underrepresented.
    """
    text_indices = rng.integers(len(chunk_counts), size=(_TEXTS_PER_LABEL_AND_STEP, 1))
    chunk_indices = rng.integers(
        chunk_counts[text_indices], size=(len(text_indices), _CHUNKS_PER_TEXT)
    )
    is_truncated = rng.random(len(text_indices)) < _TRUNCATED_FRACTION
    lengths = CHUNK_BYTES ** np.where(is_truncated, rng.random(len(text_indices)), 1)
    keep_mask = np.arange(CHUNK_BYTES) < lengths[:, None, None]
    return np.where(
        keep_mask,
        chunks[run_offsets(chunk_counts)[text_indices] + chunk_indices],
        PADDING_ID,
    )
