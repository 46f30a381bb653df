"""Shared training utilities: bounded stratified sampling of labelled texts, and an optimizer."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from hearthwalk.llm.texts import sanitize_text
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import top_k
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import create_literal_df

_PASSAGES_PER_TEXT = 64


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for the training sample. They do not apply to scoring.

    ``max_texts`` is split evenly across labels, and the unused quota of rare labels is
    redistributed. No label is dropped. Model size grows with the number of labels, so exceeding
    ``max_labels`` is an error.

    Sampled texts are kept intact unless their total length exceeds ``max_chars``. That budget is
    then allocated the same way, and the longest texts are reduced to evenly spaced passages.
    """

    max_texts: int = 2000
    max_chars: int = 2**25
    max_labels: int = 500


class LabelSample(NamedTuple):
    """The sampled ``texts`` for one label, and the total number of ``documents`` with it."""

    documents: int
    texts: pa.Array


def sample_texts(
    docs_df: DataFrame, labels_df: DataFrame, bounds: SampleBounds, seed: int
) -> dict[object, LabelSample]:
    """Sample ``docs_df`` (doc_id, text), stratified by ``labels_df`` (doc_id, label).

    Null ids, null labels and ids with conflicting labels are ignored. Texts that share an id are
    deduplicated by keeping the maximum. The sample depends only on ``seed`` and the labelled rows,
    not on their order or partitioning.
    """
    docs_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    valid_labels_df = (
        labels_df.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
    )
    matched_df = stage(
        lookup(
            valid_labels_df,
            docs_df.select("doc_id").distinct(),
            ["doc_id"],
            "left_semi",
        )
    )
    counts_df = matched_df.groupBy("label").count()
    max_labels = min(bounds.max_labels, bounds.max_texts)
    counts = counts_df.limit(max_labels + 1).collect()
    if len(counts) > max_labels:
        raise ValueError(
            f"there are over {max_labels} labels; clean them, or raise the bounds"
        )
    if not counts:
        return {}

    quota = _max_min_fair_share([count for _, count in counts], bounds.max_texts)
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), "count")
    candidates_df = matched_df.join(
        broadcast(create_literal_df(docs_df.sparkSession, counts, counts_df.schema)),
        "label",
    )
    # Pre-filter to avoid sorting every row of a frequent label.
    selected_df = top_k(
        candidates_df.filter(sample_key < 2 * quota + 50),
        ["label"],
        [sample_key, "doc_id"],
        quota,
        "place",
    )
    sampled_df = stage(
        docs_df.join(broadcast(selected_df), "doc_id")
        .groupBy("label", "place")
        .agg(F.max("text").alias("text"))
    )
    lengths = [length for (length,) in sampled_df.select(F.length("text")).collect()]
    capped_df = sampled_df.withColumn(
        "text", _sample_passages(_max_min_fair_share(lengths, bounds.max_chars))
    )
    texts_by_label = {label: [] for label, _ in counts}
    for label, _, text in sorted(capped_df.collect()):
        texts_by_label[label].append(text)
    return {
        label: LabelSample(n_docs, pa.array(texts_by_label[label], pa.string()))
        for label, n_docs in sorted(counts)
    }


def _max_min_fair_share(demands: Collection[int], budget: int) -> int:
    """Return the max-min fair cap on ``demands``; demands below the cap are met in full."""
    for n_satisfied, demand in enumerate(sorted(demands)):
        if demand * (len(demands) - n_satisfied) > budget:
            return budget // (len(demands) - n_satisfied)
        budget -= demand
    return max(demands)


def _sample_passages(max_chars: int) -> Column:
    """Limit ``text`` to ``max_chars``, sampling evenly spaced passages if it is longer."""
    size = max_chars // _PASSAGES_PER_TEXT
    start = f"int(1 + n * (length(text) - {size}) div {_PASSAGES_PER_TEXT - 1})"
    indices = f"sequence(0L, {_PASSAGES_PER_TEXT - 1})"
    passages = f"transform({indices}, n -> substr(text, {start}, {size}))"
    return expr(f"if(length(text) <= {max_chars}, text, array_join({passages}, ''))")


class Adam:
    """Gradient descent with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(
        self, weights: dict[str, np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._rates = enumerate(
            np.linspace(learning_rate, learning_rate / 10, steps), start=1
        )
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def descend(self, gradients: dict[str, np.ndarray]) -> None:
        """Run one optimization step, updating the weights in place."""
        step, learning_rate = next(self._rates)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            self._weights[name] -= (
                learning_rate / (1 - 0.9**step) * first_moment / scale
            )
