"""Rule-based quality filtering that compares each document with typical prose in its language.

After the base length and repetition checks, a document's character-class and common-word histograms
are compared with a language reference using Jensen-Shannon distance. Symbol spam, all-caps text and
tables fail the character check; keyword lists and menus fail the word check.

References are fitted on the corpus itself, using only texts that pass the generic prose checks so
that low-quality text cannot contaminate the baseline. Languages with very few function words have
no common words to fit, so word-role distributions are used to distinguish their prose from lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from hearthwalk.llm.language_references import (
    UNSPACED_SCRIPT_DISTRIBUTIONS,
    LanguageReference,
    ReferenceIndex,
)
from hearthwalk.llm.sentence_roles import DEFAULT_ROLE_DISTRIBUTION, count_roles
from hearthwalk.llm.text_measures import CLASSES, MARKUP, SPACE, TextMetrics
from hearthwalk.llm.texts import lists, apply_text_kernel, to_struct_array
from hearthwalk.operators.ordering import top_k
from hearthwalk.sources.scratch import release, stage

COMMON_WORDS = 31
# Minimum fraction of a language's evaluated texts that must be prose, to rule out chance passes.
MIN_PROSE_SHARE = 0.25
# Exceeds the number of real languages. Caps the data sent to tasks if ``lang`` has many bad values.
MAX_LANGUAGES = 10_000

# Approximate characters per independent sample, since digits and uppercase letters occur in runs.
_CLASS_RUN_CHARS = 10
# Frequencies are summed and ranked as scaled integers so references do not depend on row order.
_DOCUMENT_WEIGHT = 2**24

_LANGUAGE_KEY = ["lang", "script"]
_PROFILE_SCHEMA = (
    "script string, prose boolean, n_chars bigint, classes array<bigint>,"
    " n_words bigint, words array<string>, uses array<int>"
)
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, script string, reference string,"
    " char_distance double, word_distance double, chars_failed boolean, words_failed boolean,"
    " role_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality checks.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated windows of ``repeat_window`` words. The character and word checks apply to texts with
    at least ``min_judged_chars`` characters and ``min_judged_words`` words, respectively. Short
    texts are noisy, so each distance threshold is relaxed by the expected sampling divergence.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_judged_chars: int = 100
    max_char_distance: float = 0.17
    min_judged_words: int = 40
    max_word_distance: float = 0.24

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of texts that are too short or too repetitive."""
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive


def fit_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = COMMON_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageReference]:
    """Fit a reference for each language and script with prose in ``docs`` (text, lang).

    A text counts as prose if it is long enough to evaluate and passes the character and function
    word checks against the generic reference. Texts are deduplicated and weighted equally regardless
    of length, and a single text is sufficient. Common words are the most frequent short words. Rows
    with a null ``lang`` are ignored. Only the ``max_languages`` largest languages are fitted; texts
    in the remaining languages still get both checks, as do texts with a null ``lang``.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        _lang().alias("lang"),
        xxhash64("text").alias("content"),
        apply_text_kernel(partial(_profile_batch, rules=rules), _PROFILE_SCHEMA).alias(
            "profile"
        ),
    )
    profiles = stage(
        labelled.dropDuplicates(["lang", "content"]).select("lang", "profile.*")
    )

    def sum_frequencies(count_expr: str, total_expr: str) -> Column:
        return expr(
            f"sum({_DOCUMENT_WEIGHT}L * {count_expr} div {total_expr}) FILTER (WHERE prose)"
        )

    class_weights = array(
        [sum_frequencies(f"classes[{n}]", "n_chars") for n in CLASSES]
    )
    languages = stage(
        profiles.groupBy(_LANGUAGE_KEY)
        .agg(
            count_if("prose").alias("texts"),
            count("prose").alias("judged"),
            class_weights.alias("class_weights"),
        )
        .filter(f"texts > 0 AND texts >= {MIN_PROSE_SHARE} * judged")
        .orderBy(desc("texts"), *_LANGUAGE_KEY)
        .limit(max_languages)
    )
    word_weights = (
        profiles.filter(
            col("prose") & ~col("script").isin(*UNSPACED_SCRIPT_DISTRIBUTIONS)
        )
        .selectExpr(
            *_LANGUAGE_KEY,
            "prose",
            "n_words",
            "inline(arrays_zip(words, uses)) AS (word, n)",
        )
        .groupBy(*_LANGUAGE_KEY, "word")
        .agg(sum_frequencies("n", "n_words").alias("weight"))
    )
    top_words = (
        top_k(
            word_weights,
            _LANGUAGE_KEY,
            [desc("weight"), "word"],
            num_common_words,
            "place",
        )
        .groupBy(_LANGUAGE_KEY)
        .agg(
            sort_array(collect_list(struct("place", "word", "weight"))).alias("common")
        )
    )
    language_stats = languages.join(top_words, _LANGUAGE_KEY, "left").collect()
    release(profiles)
    return [
        _build_reference(row)
        for row in sorted(language_stats, key=lambda row: (row.lang, row.script))
    ]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute metrics and check results for ``docs`` (doc_id, text, lang) without a shuffle.

    ``word_chars`` counts characters in words, ``n_symbols`` counts markup characters, and
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. Both distances
    use the ``reference`` selected by ``ReferenceIndex.choose``, which is null for generic prose.
    A wrong ``lang`` therefore does not penalize prose in a fitted language, and a null ``lang``
    does not penalize any prose.

    A text with too few function words for generic prose may be in a language that has none. Only
    these texts get a ``role_distance``, measured against ``DEFAULT_ROLE_DISTRIBUTION``, which then
    determines the result of the word check.

    Distances are null for texts too short to evaluate. The word distance is also null for scripts
    in ``UNSPACED_SCRIPT_DISTRIBUTIONS``. A distance equal to its threshold passes. Null and empty
    texts fail the base rules.
    """
    assessed = docs.select(
        "doc_id", _assessment_column(references, rules).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return docs.filter(_assessment_column(references, rules)["kept"])


def jensen_shannon(distributions: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jensen-Shannon divergence (the squared distance) in bits."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    mixture_entropy = entropy((distributions + reference) / 2)
    return np.clip(
        mixture_entropy - (entropy(distributions) + entropy(reference)) / 2, 0, 1
    )


class _HistogramComparison:
    """Compares (observed, reference) histograms per text, adjusting for sample size. Skips None."""

    def __init__(
        self,
        pairs: Sequence[tuple | None],
        sample_sizes: np.ndarray,
        max_distance: float,
    ) -> None:
        n_bins = np.array([len(pair[0]) if pair else 0 for pair in pairs], np.int64)
        histograms = np.zeros((2, len(pairs), n_bins.max(initial=0)))
        for row in np.flatnonzero(n_bins):
            histograms[:, row, : n_bins[row]] = pairs[row]
        divergence = jensen_shannon(*histograms)
        self.judged = n_bins > 0
        # Expected divergence between a sample of this size and its source distribution.
        sampling_bias = (n_bins - 1) / (
            8 * np.log(2) * np.where(self.judged, sample_sizes, 1)
        )
        self.failed = self.judged & (divergence > max_distance**2 + sampling_bias)
        self.distances = pa.array(np.sqrt(divergence), mask=~self.judged)


class _RuleResults:
    """Per-text results of the base rules and the checks against the corresponding reference."""

    def __init__(
        self,
        metrics: TextMetrics,
        references: Sequence[LanguageReference],
        rules: QualityRules,
    ) -> None:
        n_chars = metrics.classes.sum(axis=1)
        n_words = metrics.n_words
        char_pairs = [None] * len(references)
        word_pairs = [None] * len(references)
        for row, (reference, word_counts) in enumerate(
            zip(references, metrics.short_word_uses())
        ):
            if n_chars[row] >= max(rules.min_judged_chars, 1):
                char_pairs[row] = (
                    metrics.classes[row] / n_chars[row],
                    reference.class_shares,
                )
            is_spaced = reference.script not in UNSPACED_SCRIPT_DISTRIBUTIONS
            if is_spaced and n_words[row] >= max(rules.min_judged_words, 1):
                function_share = metrics.function_share[row]
                word_pairs[row] = reference.word_histograms(
                    word_counts, int(n_words[row]), function_share
                )
        self.chars = _HistogramComparison(
            char_pairs, n_chars / _CLASS_RUN_CHARS, rules.max_char_distance
        )
        self.words = _HistogramComparison(word_pairs, n_words, rules.max_word_distance)
        self.n_repeat_words = metrics.in_repeated_windows(rules.repeat_window)
        self.base_failed = rules.base_failed(n_words, self.n_repeat_words)
        self.kept = ~(self.base_failed | self.chars.failed | self.words.failed)


def _lang() -> Column:
    return make_valid_utf8(col("lang").cast("string"))


def _assessment_column(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    assess = partial(_assess_batch, index=ReferenceIndex(references), rules=rules)
    return apply_text_kernel(assess, _ASSESSMENT_SCHEMA, _lang())


def _assess_batch(
    texts: pa.Array, langs: pa.Array, index: ReferenceIndex, rules: QualityRules
) -> pa.StructArray:
    metrics = TextMetrics(texts)
    language_features = (
        metrics.scripts,
        metrics.short_word_uses(),
        metrics.n_words.tolist(),
    )
    references = list(map(index.choose, langs.to_pylist(), *language_features))
    results = _RuleResults(metrics, references, rules)
    is_generic = np.array([reference.lang is None for reference in references], bool)
    role_results = _compare_roles(
        texts, is_generic & results.words.failed, metrics.n_words, rules
    )
    words_failed = np.where(
        role_results.judged, role_results.failed, results.words.failed
    )
    return to_struct_array(
        n_words=metrics.n_words,
        word_chars=metrics.classes.sum(axis=1) - metrics.classes[:, SPACE],
        n_symbols=metrics.classes[:, MARKUP],
        n_dup_lines=metrics.duplicate_lines(),
        n_repeat_words=results.n_repeat_words,
        base_failed=results.base_failed,
        kept=~(results.base_failed | results.chars.failed | words_failed),
        script=pa.array(metrics.scripts, pa.string()),
        reference=pa.array([reference.lang for reference in references], pa.string()),
        char_distance=results.chars.distances,
        word_distance=results.words.distances,
        chars_failed=results.chars.failed,
        words_failed=words_failed,
        role_distance=role_results.distances,
    )


def _compare_roles(
    texts: pa.Array, mask: np.ndarray, n_words: np.ndarray, rules: QualityRules
) -> _HistogramComparison:
    """Compare the word-role distributions of the texts selected by ``mask`` with typical prose."""
    pairs = [None] * len(texts)
    if mask.any():
        for row, counts in zip(np.flatnonzero(mask), count_roles(texts.filter(mask))):
            pairs[row] = counts / n_words[row], DEFAULT_ROLE_DISTRIBUTION
    return _HistogramComparison(pairs, n_words, rules.max_word_distance)


def _profile_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    """Compute per-text statistics for fitting references. ``prose`` is null if undetermined."""
    metrics = TextMetrics(texts)
    results = _RuleResults(
        metrics, list(map(LanguageReference.generic, metrics.scripts)), rules
    )
    is_unspaced = np.array(
        [script in UNSPACED_SCRIPT_DISTRIBUTIONS for script in metrics.scripts], bool
    )
    is_evaluated = (
        ~results.base_failed
        & results.chars.judged
        & (results.words.judged | is_unspaced)
    )
    words, word_counts = metrics.short_word_lists()
    return to_struct_array(
        script=pa.array(metrics.scripts, pa.string()),
        prose=pa.array(results.kept, mask=~is_evaluated),
        n_chars=metrics.classes.sum(axis=1),
        classes=lists(
            np.full(len(texts), len(CLASSES)), pa.array(metrics.classes.ravel())
        ),
        n_words=metrics.n_words,
        words=words,
        uses=word_counts,
    )


def _build_reference(stats: Row) -> LanguageReference:
    return LanguageReference(
        stats.lang,
        stats.script,
        tuple(weight / sum(stats.class_weights) for weight in stats.class_weights),
        {
            entry.word: entry.weight / (stats.texts * _DOCUMENT_WEIGHT)
            for entry in stats.common or ()
        },
    )
