"""Per-language character and word distributions, and selection of the reference for a text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

# Expected shares of lowercase letters, uppercase letters, digits, whitespace, punctuation, markup,
# symbols and other characters in prose.
DEFAULT_CHAR_DISTRIBUTION = (0.775, 0.025, 0.005, 0.165, 0.03, 0, 0, 0)
# Overrides for scripts whose function words are not space-delimited. Their words are not scored.
UNSPACED_SCRIPT_DISTRIBUTIONS = {
    script: shares
    for scripts, shares in [
        ("CJK HIRAGANA KATAKANA", (0.88, 0.005, 0.01, 0.025, 0.08, 0, 0, 0)),
        ("KHMER LAO MYANMAR THAI", (0.925, 0, 0.005, 0.06, 0.01, 0, 0, 0)),
        ("KANNADA MALAYALAM TAMIL TELUGU", (0.86, 0, 0.01, 0.11, 0.02, 0, 0, 0)),
        ("TIBETAN", (0.72, 0, 0.005, 0.02, 0.255, 0, 0, 0)),
    ]
    for script in scripts.split()
}
# Expected share of function words in all other scripts.
FUNCTION_WORD_SHARE = 0.25
# Minimum share of a reference's common-word histogram that a text must cover to match it.
MIN_MATCH_SHARE = 0.5


@dataclass(frozen=True)
class LanguageReference:
    """Expected character-class and common-word frequencies for a language in one script.

    A generic reference has no ``lang`` and no words, and applies to any language in its script.
    """

    lang: str | None
    script: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]

    @classmethod
    def generic(cls, script: str) -> LanguageReference:
        """Return the fallback reference for prose in an unknown language."""
        return cls(
            None,
            script,
            UNSPACED_SCRIPT_DISTRIBUTIONS.get(script, DEFAULT_CHAR_DISTRIBUTION),
            {},
        )

    def overlap(self, word_counts: Mapping[str, int], n_words: int) -> float:
        """Return a text's share of common words, capping each bin at its expected share."""
        expected_counts = (share * n_words for share in self._usual)
        return sum(map(min, self._counts(word_counts), expected_counts)) / max(
            n_words, 1
        )

    def fits(self, word_counts: Mapping[str, int], n_words: int) -> bool:
        """Return whether a text's counts of short words are consistent with this language."""
        return self.overlap(word_counts, n_words) >= self.fitting_overlap

    @cached_property
    def fitting_overlap(self) -> float:
        """The minimum ``overlap`` required for a match."""
        return MIN_MATCH_SHARE * sum(self.word_shares.values())

    def word_histograms(
        self, word_counts: Mapping[str, int], n_words: int, function_share: float
    ) -> tuple[list[float], list[float]]:
        """Return the observed and expected word distributions over the same bins.

        Bins double in size by frequency rank (1, 2, 4, ... words), and the last bin holds all other
        words. One bin per word would be too noisy for short texts. If the reference has no words,
        the text's function words form a single bin, capped so that an excess is not penalised.
        """
        if not self.word_shares:
            return _append_remainder(
                [min(function_share, FUNCTION_WORD_SHARE)]
            ), _append_remainder([FUNCTION_WORD_SHARE])
        return (
            _append_remainder([count / n_words for count in self._counts(word_counts)]),
            self._usual,
        )

    def _counts(self, word_counts: Mapping[str, int]) -> list[int]:
        return [
            sum([word_counts[word] for word in bin_words if word in word_counts])
            for bin_words in self._bands
        ]

    @cached_property
    def _bands(self) -> list[list[str]]:
        ranked = sorted(
            self.word_shares, key=lambda word: (-self.word_shares[word], word)
        )
        return [
            ranked[2**n - 1 : 2 ** (n + 1) - 1] for n in range(len(ranked).bit_length())
        ]

    @cached_property
    def _usual(self) -> list[float]:
        return _append_remainder(
            [sum(map(self.word_shares.get, bin_words)) for bin_words in self._bands]
        )


class ReferenceIndex:
    """Index of ``references`` by language and word, to compare a text only with relevant ones."""

    def __init__(self, references: Sequence[LanguageReference]) -> None:
        self._named = {
            (reference.script, reference.lang): reference for reference in references
        }
        self._users: dict[tuple[str, str], list[str]] = {}
        for reference in references:
            for word in reference.word_shares:
                self._users.setdefault((reference.script, word), []).append(
                    reference.lang
                )

    def choose(
        self,
        lang: str | None,
        script: str,
        word_counts: Mapping[str, int],
        n_words: int,
    ) -> LanguageReference:
        """Select a single reference in ``script`` for a text's character and word histograms.

        Prefer the declared ``lang`` if the text matches it, then the match with the highest
        overlap, breaking ties by name. If nothing matches, fall back to ``lang``, or to the generic
        reference if ``lang`` has none. This keeps low-quality text from getting a lenient one.
        """
        declared_ref = self._named.get((script, lang))
        if declared_ref and declared_ref.fits(word_counts, n_words):
            return declared_ref
        hits_by_lang = Counter()
        for word, count in word_counts.items():
            for candidate_lang in self._users.get((script, word), ()):
                hits_by_lang[candidate_lang] += count
        candidates = (
            self._named[script, candidate_lang]
            for candidate_lang in sorted(hits_by_lang)
        )
        matches = [
            candidate
            for candidate in candidates
            if hits_by_lang[candidate.lang] >= candidate.fitting_overlap * n_words
            and candidate.fits(word_counts, n_words)
        ]
        best = max(
            matches,
            key=lambda ref: ref.overlap(word_counts, n_words),
            default=declared_ref,
        )
        return best or LanguageReference.generic(script)


def _append_remainder(shares: list[float]) -> list[float]:
    return [*shares, max(1 - sum(shares), 0)]
