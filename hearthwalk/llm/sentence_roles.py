"""Classify words by sentence role, for any language that separates words with spaces.

Turkish, Korean and Zulu use affixes where English uses short words, so function word metrics make
them look like keyword lists. Their prose can instead be recognised because nearly all its words
belong to complete sentences that are neither enumerations nor repetitions of the same few words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthwalk.llm.text_measures import SHORT_WORD_LETTERS, WORD_PUNCTUATION
from hearthwalk.llm.texts import encode, run_offsets, split_words

ROLES = IN_SENTENCE, IN_FRAGMENT, IN_ENUMERATION, ECHO = range(4)
# Typical proportion of each role in prose.
DEFAULT_ROLE_DISTRIBUTION = (0.94, 0.01, 0.01, 0.04)

MIN_SENTENCE_WORDS, MAX_SENTENCE_WORDS = 3, 39
# Prose rarely has more consecutive long words than this without punctuation or a short word.
MAX_WORD_RUN = 14
# A word counts as a repeat (ECHO) if it also occurs within this many preceding words.
REPEAT_WINDOW_WORDS = 40

# Sentence terminators and list separators in Latin, Arabic, Indic, Armenian and Ethiopic scripts.
_SENTENCE_TERMINATOR = r"[.!?…؟۔।։።]['\")\]»«”“’]*$"
_SEPARATOR = r"[,;:،؛፣]$"
# An abbreviation, ordinal or closing quote, after which the sentence may continue.
_NON_FINAL_TERMINATOR = r"(?:^|\PL)\pL{0,3}\.$|\pN\.$|['\")\]»«”“’]$"


def count_roles(texts: pa.Array) -> np.ndarray:
    """Count the words in each of the ``ROLES`` for every text.

    A sentence is a fragment if it is too short or too long, has no terminator, or if it or the next
    sentence starts with a lowercase letter. It is an enumeration if over half of its words after
    the first are capitalised, contain no letters or end in a separator. A run of more than
    ``MAX_WORD_RUN`` long words is also an enumeration. ``ECHO`` overrides every other role.
    """
    words, text_indices = split_words(texts)
    vocabulary, word_ids = encode(words)

    def match_words(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(vocabulary, pattern), bool)[word_ids]

    # Unicode classifies Georgian letters as lowercase, but Georgian sentences also start with them.
    starts_lowercase = match_words(r"^\pP*\p{Ll}") & ~match_words(r"\p{Georgian}")
    is_last_word = np.diff(text_indices, append=-1) != 0
    precedes_lowercase = np.roll(starts_lowercase, -1) & ~is_last_word
    has_terminator = match_words(_SENTENCE_TERMINATOR) & ~(
        precedes_lowercase & match_words(_NON_FINAL_TERMINATOR)
    )
    is_sentence_end = has_terminator | is_last_word
    sentence_ids = _runs(is_sentence_end)
    sentence_lengths = np.bincount(sentence_ids)
    sentence_starts = run_offsets(sentence_lengths)[:-1]

    is_list_item = match_words(rf"^\pP*\p{{Lu}}|^\PL*$|{_SEPARATOR}")
    is_list_item[sentence_starts] = False
    is_enumeration = 2 * np.bincount(sentence_ids, is_list_item) > sentence_lengths - 1
    is_complete = (
        ~starts_lowercase[sentence_starts]
        & (has_terminator & ~precedes_lowercase)[is_sentence_end]
    )
    is_complete &= (sentence_lengths >= MIN_SENTENCE_WORDS) & (
        sentence_lengths <= MAX_SENTENCE_WORDS
    )
    roles = np.select(
        [~is_complete, is_enumeration], [IN_FRAGMENT, IN_ENUMERATION], IN_SENTENCE
    )[sentence_ids]

    normalized_vocabulary = pc.utf8_lower(pc.utf8_trim(vocabulary, WORD_PUNCTUATION))
    is_short = (pc.utf8_length(normalized_vocabulary).to_numpy() <= SHORT_WORD_LETTERS)[
        word_ids
    ]
    run_ids = _runs(is_sentence_end | is_short | match_words(_SEPARATOR))
    roles[np.bincount(run_ids)[run_ids] > MAX_WORD_RUN] = IN_ENUMERATION
    roles[
        _find_nearby_repeats(
            (text_indices << 32) + encode(normalized_vocabulary)[1][word_ids]
        )
    ] = ECHO
    role_counts = np.bincount(
        text_indices * len(ROLES) + roles, minlength=len(texts) * len(ROLES)
    )
    return role_counts.reshape(-1, len(ROLES))


def _runs(is_run_end: np.ndarray) -> np.ndarray:
    """Return each word's run index, given a mask of the last word in each run."""
    return np.cumsum(is_run_end) - is_run_end


def _find_nearby_repeats(keys: np.ndarray) -> np.ndarray:
    """Return the indices whose key also occurs in the previous ``REPEAT_WINDOW_WORDS`` positions."""
    sorted_indices = np.argsort(keys, kind="stable")
    return sorted_indices[1:][
        (np.diff(keys[sorted_indices]) == 0)
        & (np.diff(sorted_indices) <= REPEAT_WINDOW_WORDS)
    ]
