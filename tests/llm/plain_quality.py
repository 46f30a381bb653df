"""Pure-Python reference implementation of the quality filters, with default thresholds."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache

import regex

from hearthwalk.llm.language_references import (
    UNSPACED_SCRIPT_DISTRIBUTIONS,
    DEFAULT_CHAR_DISTRIBUTION,
)
from hearthwalk.llm.sentence_roles import DEFAULT_ROLE_DISTRIBUTION
from hearthwalk.llm.text_measures import WORD_PUNCTUATION
from tests.llm.corpus import split_words

_CLASS_PATTERNS = [
    r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"[\x20\x09-\x0D]",
    r"(?![#*%&])\p{P}",
    r"[#*$%&|<>]",
    r"(?![$|<>])\p{S}",
]
_ITEM = r"^\p{P}*\p{Lu}|^\P{L}*$|[,;:،؛፣]$"
_WEIGHT = 2**24


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    """Return the document id, the five count metrics, and whether the base rules fail."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(8)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeated,
        failed,
    )


def expected_reference_profiles(rows: list[tuple]) -> dict[tuple, tuple]:
    """Compute character class and word frequencies per (script, lang) from (doc_id, text, lang)."""
    groups = defaultdict(list)
    for text, lang in {(row[1] or "", row[2]) for row in rows if row[2] is not None}:
        assessment = expected_assessment(0, text, None, {}, by_roles=False)
        _, n_words, *_, failed, kept, script, _, char_distance, _ = assessment
        if (
            not failed
            and char_distance is not None
            and (n_words >= 40 or script in UNSPACED_SCRIPT_DISTRIBUTIONS)
        ):
            groups[script, lang].append(kept and text)
    profiles = {}
    for (script, lang), results in groups.items():
        texts, class_weights, word_weights = (
            list(filter(None, results)),
            Counter(),
            Counter(),
        )
        for text in texts:
            word_count = len(split_words(text))
            class_weights.update(
                {
                    i: _WEIGHT * c // len(text)
                    for i, c in enumerate(_count_char_classes(text))
                }
            )
            word_weights.update(
                {
                    w: _WEIGHT * c // word_count
                    for w, c in _count_words(text).items()
                    if len(w) <= 4
                }
            )
        if 4 * len(texts) >= len(results):
            ranked = sorted(word_weights, key=lambda word: (-word_weights[word], word))
            top_words = [] if script in UNSPACED_SCRIPT_DISTRIBUTIONS else ranked[:31]
            profiles[script, lang] = (
                [weight / class_weights.total() for weight in class_weights.values()],
                {word: word_weights[word] / _WEIGHT / len(texts) for word in top_words},
            )
    return profiles


def expected_assessment(
    doc_id: int | None,
    text: str | None,
    lang: str | None,
    profiles: dict,
    by_roles: bool = True,
) -> tuple:
    """Return the metrics followed by (kept, script, reference, char_distance, word_distance)."""
    text, metrics = text or "", expected_metrics(doc_id, text)
    n_words = metrics[1]
    script = _dominant_script(text)
    word_counts = _count_words(text)
    candidates = {
        name: freqs
        for (ref_script, name), (_, freqs) in profiles.items()
        if ref_script == script
    }
    bands = {
        name: _bands(word_counts, n_words, freqs) for name, freqs in candidates.items()
    }
    overlap = {
        name: round((observed & expected).total(), 12)
        for name, (observed, expected) in bands.items()
    }
    matches = [
        name
        for name, (_, expected) in bands.items()
        if 2 * overlap[name] >= expected.total() and (name == lang or overlap[name])
    ]
    matches.sort(key=lambda name: (name != lang, -overlap[name], name))
    ref_lang = matches[0] if matches else lang if lang in candidates else None
    class_freqs, word_freqs = profiles.get(
        (script, ref_lang),
        (UNSPACED_SCRIPT_DISTRIBUTIONS.get(script, DEFAULT_CHAR_DISTRIBUTION), {}),
    )

    failed = metrics[-1]
    char_distance = None
    word_distance = None
    if len(text) >= 100:
        char_distance = _distribution_distance(
            [count / len(text) for count in _count_char_classes(text)], class_freqs
        )
        failed |= char_distance**2 > 0.17**2 + 7 / (8 * math.log(2) * len(text) / 10)
    if n_words >= 40 and script not in UNSPACED_SCRIPT_DISTRIBUTIONS:
        observed, expected = _bands(word_counts, n_words, word_freqs)
        if not word_freqs:
            observed[0], expected[0] = (
                min(_estimate_function_words(word_counts) / n_words, 0.25),
                0.25,
            )
        word_distance = _distribution_distance(
            *([*bins.values(), 1 - bins.total()] for bins in (observed, expected))
        )
        is_outlier = word_distance**2 > 0.24**2 + len(expected) / (
            8 * math.log(2) * n_words
        )
        if is_outlier and by_roles and ref_lang is None:
            role_distance = _distribution_distance(
                [count / n_words for count in plain_roles(text)],
                DEFAULT_ROLE_DISTRIBUTION,
            )
            is_outlier = role_distance**2 > 0.24**2 + 3 / (8 * math.log(2) * n_words)
        failed |= is_outlier
    return *metrics, not failed, script, ref_lang, char_distance, word_distance


def plain_roles(text: str) -> list[int]:
    """Count words by role: complete sentence, fragment, enumeration and recent repetition."""
    words, roles, sentence = split_words(text), [], []
    closing_marks = "'\")]»«”“’"

    def starts_lowercase(word: str) -> bool:
        return bool(regex.match(r"\p{P}*\p{Ll}", word)) and not regex.search(
            r"\p{Georgian}", word
        )

    sentence_ends = set()
    for i, (word, next_word) in enumerate(zip(words, [*words[1:], ""])):
        sentence.append(word)
        is_ambiguous = word[-1] in closing_marks or regex.search(
            r"(?<!\p{L}{4})\.$", word
        )
        has_terminator = word.rstrip(closing_marks).endswith(tuple(".!?…؟۔।։።"))
        if not next_word or (
            has_terminator and not (is_ambiguous and starts_lowercase(next_word))
        ):
            is_complete = (
                has_terminator
                and not starts_lowercase(sentence[0])
                and not starts_lowercase(next_word)
            )
            n_items = sum(bool(regex.search(_ITEM, token)) for token in sentence[1:])
            role = (
                2 * (2 * n_items >= len(sentence))
                if is_complete and 3 <= len(sentence) < 40
                else 1
            )
            roles, sentence = roles + [role] * len(sentence), []
            sentence_ends.add(i)

    normalized = [word.strip(WORD_PUNCTUATION).lower() for word in words]
    run_start = 0
    for i, word in enumerate(words):
        if i in sentence_ends or len(normalized[i]) <= 4 or word[-1] in ",;:،؛፣":
            if i - run_start >= 14:
                roles[run_start : i + 1] = [2] * (i + 1 - run_start)
            run_start = i + 1
    roles = [
        3 if normalized[i] in normalized[max(i - 40, 0) : i] else word_role
        for i, word_role in enumerate(roles)
    ]
    return [roles.count(role) for role in range(4)]


def _bands(
    word_counts: Counter, n_words: int, word_freqs: dict[str, float]
) -> tuple[Counter, Counter]:
    observed, expected = Counter(), Counter()
    for rank, (word, freq) in enumerate(word_freqs.items(), 1):
        observed[int(math.log2(rank))] += word_counts[word] / max(n_words, 1)
        expected[int(math.log2(rank))] += freq
    return observed, expected


@cache
def _count_char_classes(text: str) -> list[int]:
    counts = [len(regex.findall(pattern, text)) for pattern in _CLASS_PATTERNS]
    return [*counts, len(text) - sum(counts)]


def _dominant_script(text: str) -> str:
    script_counts = Counter()
    for character, count in Counter(filter(str.isalpha, text)).items():
        script_counts[re.split("[ -]", unicodedata.name(character))[0]] += count
    return min(
        script_counts, key=lambda script: (-script_counts[script], script), default=""
    )


@cache
def _count_words(text: str) -> Counter:
    normalized = (word.strip(WORD_PUNCTUATION).lower() for word in split_words(text))
    return Counter(filter(regex.compile(r"\p{L}[\p{L}\p{M}'’]*").fullmatch, normalized))


def _estimate_function_words(word_counts: Counter) -> float:
    short_repeats = [count - 1 for word, count in word_counts.items() if len(word) <= 3]
    long_repeats = [count - 1 for word, count in word_counts.items() if len(word) > 4]
    return max(
        sum(short_repeats)
        - sum(long_repeats) * min(3 * len(short_repeats) / max(len(word_counts), 1), 1),
        0,
    )


def _distribution_distance(observed: list[float], expected: list[float]) -> float:
    terms = [
        p * math.log2(2 * p / (a + b))
        for a, b in zip(observed, expected)
        for p in (a, b)
        if p > 0
    ]
    return math.sqrt(max(sum(terms) / 2, 0))
