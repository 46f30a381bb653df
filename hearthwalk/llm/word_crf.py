"""A linear-chain conditional random field (CRF) for word-level language identification, in NumPy.

A word's emission score for a language sums the weights of its affix, character n-gram and lexicon
features; a learned transition score is added between adjacent words (Lafferty, McCallum and
Pereira, 2001). Score arrays have one row per language.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthwalk.llm.texts import (
    code_points,
    owners,
    lookup_indices,
    run_offsets,
    positions_in_runs,
    get_utf8_buffers,
)

MAX_NGRAM = 3
MAX_AFFIX = 4
# Longer chains are split into equal-length segments that are processed as one batch.
SEGMENT_WORDS = 512

_HASH_BITS = 16
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_NGRAM, _PREFIX, _SUFFIX = range(3)


class Features(NamedTuple):
    """Sparse features of distinct words: word indices (``words``) and feature ids (``numbers``)."""

    words: np.ndarray
    numbers: np.ndarray


class Messages(NamedTuple):
    """Boundary messages: label weights for each chain's first and last word from outside context."""

    from_left: np.ndarray | float
    from_right: np.ndarray | float


NO_MESSAGES = Messages(1.0, 1.0)


class WordCrf:
    """A word-level CRF over ``languages``, with one lexicon per language."""

    def __init__(
        self, languages: Sequence[str], lexicons: Sequence[Sequence[str]]
    ) -> None:
        self.languages = list(languages)
        self._lexicon = pa.array(sorted(set().union(*lexicons)), pa.string())
        # The last row represents out-of-vocabulary words.
        self._listed = np.zeros((len(self._lexicon) + 1, len(languages)), bool)
        for language, words in enumerate(lexicons):
            self._listed[
                lookup_indices(pa.array(words, pa.string()), self._lexicon), language
            ] = True
        n_features = 2**_HASH_BITS + len(languages)
        self.weights = {
            "features": np.zeros((len(languages), n_features), np.float32),
            "transitions": np.zeros((len(languages), len(languages)), np.float32),
        }

    def marginals(
        self,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        messages: Messages = NO_MESSAGES,
    ) -> np.ndarray:
        """Return per-word language probabilities for concatenated chains of the given ``lengths``.

        ``word_ids`` index into ``vocabulary``, so each distinct word is scored only once.
        """
        scores = self.word_scores(vocabulary)
        transitions = self.weights["transitions"]
        return segmented_marginals(scores, word_ids, lengths, transitions, messages)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return emission scores: the sum of each word's feature weights, per language."""
        return self._scores(self._features(words), len(words))

    def gradients(
        self, vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the negative log-likelihood gradients. ``labels`` has one row per chain."""
        features = self._features(vocabulary)
        lengths = np.full(len(labels), labels.shape[1])
        score_grads, transition_grads = forward_backward(
            self._scores(features, len(vocabulary)),
            word_ids,
            lengths,
            self.weights["transitions"],
        )
        score_grads[labels.ravel(), np.arange(labels.size)] -= 1
        np.subtract.at(transition_grads, (labels[:, :-1], labels[:, 1:]), 1)
        feature_grads = np.zeros_like(self.weights["features"])
        for row, language_grads in zip(feature_grads, score_grads):
            word_grads = np.bincount(word_ids, language_grads, len(vocabulary))
            row += np.bincount(features.numbers, word_grads[features.words], len(row))
        return {"features": feature_grads, "transitions": transition_grads}

    def _scores(self, features: Features, n_words: int) -> np.ndarray:
        weights = self.weights["features"]
        sums = [
            np.bincount(features.words, row[features.numbers], n_words)
            for row in weights
        ]
        return np.array(sums, weights.dtype)

    def _features(self, words: pa.Array) -> Features:
        characters = code_points(get_utf8_buffers(words)[0])
        lengths = pc.utf8_length(words).to_numpy()
        word_ids = owners(lengths)
        positions = positions_in_runs(lengths)
        remaining = lengths[word_ids] - positions

        chunks = []
        hashes = np.ones(len(characters), np.uint32)
        for size in range(1, MAX_AFFIX + 1):
            hashes = (hashes + np.roll(characters, 1 - size)) * _HASH_FACTOR
            starts = {
                _PREFIX: (positions == 0) & (remaining >= size),
                _SUFFIX: remaining == size,
            }
            if size <= MAX_NGRAM:
                starts[_NGRAM] = remaining >= size
            chunks += [
                (word_ids[mask], _hash_keys(hashes[mask] + kind))
                for kind, mask in starts.items()
            ]

        lexicon_ids = lookup_indices(words, self._lexicon)
        chunks.append(
            (np.arange(len(words)), _hash_keys(lexicon_ids.astype(np.uint32)))
        )
        known_word_ids, language_ids = np.nonzero(self._listed[lexicon_ids])
        chunks.append((known_word_ids, 2**_HASH_BITS + language_ids))
        return Features(*map(np.concatenate, zip(*chunks)))


def segmented_marginals(
    scores: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    messages: Messages = NO_MESSAGES,
) -> np.ndarray:
    """Compute ``forward_backward`` marginals by segment, so steps do not grow with chain length.

    Adjacent segments exchange messages, and a segment is recomputed while an incoming message
    changes by more than rounding error. Messages fully propagate after as many sweeps as a chain
    has segments, but their influence decays so quickly that two sweeps are nearly always enough.
    """
    n_segments = (lengths + SEGMENT_WORDS - 1) // SEGMENT_WORDS
    sizes = (
        np.repeat(lengths, n_segments) + positions_in_runs(n_segments)
    ) // np.repeat(n_segments, n_segments)
    from_left, from_right = np.ones((2, len(scores), len(sizes)), scores.dtype)
    (
        from_left[:, run_offsets(n_segments)[:-1]],
        from_right[:, run_offsets(n_segments)[1:] - 1],
    ) = messages
    right = np.flatnonzero(positions_in_runs(n_segments))
    left = right - 1
    boundaries = run_offsets(sizes)[right]
    rtol = 100 * np.finfo(scores.dtype).eps

    marginals = np.empty((len(scores), len(word_ids)), scores.dtype)
    stale = np.ones(len(sizes), bool)
    for _ in range(n_segments.max()):
        mask = np.repeat(stale, sizes)
        incoming = Messages(from_left[:, stale], from_right[:, stale])
        recomputed, _ = forward_backward(
            scores, word_ids[mask], sizes[stale], transitions, incoming
        )
        marginals[:, mask] = recomputed
        rightward = compute_outgoing_messages(
            marginals[:, boundaries - 1], from_right[:, left], transitions
        )
        leftward = compute_outgoing_messages(
            marginals[:, boundaries], from_left[:, right], transitions.T
        )
        stale[:] = False
        for current, idx, updated in (
            (from_left, right, rightward),
            (from_right, left, leftward),
        ):
            stale[idx] |= (np.abs(updated - current[:, idx]) > rtol * updated).any(
                axis=0
            )
            current[:, idx] = updated
        if not stale.any():
            break
    return marginals


def compute_outgoing_messages(
    marginals: np.ndarray, incoming: np.ndarray | float, transitions: np.ndarray
) -> np.ndarray:
    """Return each word's message to the next, dividing out the message ``incoming`` from it.

    Pass transposed ``transitions`` to get the message to the previous word.
    """
    message = np.exp(transitions - transitions.max()).T @ (marginals / incoming)
    return message / message.sum(axis=0)


def forward_backward(
    scores: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    messages: Messages = NO_MESSAGES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    ``word_ids`` selects a column of ``scores`` for each position in concatenated chains of the
    given ``lengths``. Chains are batched longest first, so each step is one matrix product over
    the chains that are still active.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = run_offsets(n_active)
    positions = run_offsets(lengths)[
        longest_first[positions_in_runs(n_active)]
    ] + owners(n_active)
    emissions = np.exp(scores - scores.max(axis=0)).take(word_ids[positions], axis=1)
    chain_ranks = longest_first.argsort()
    emissions[:, chain_ranks] *= messages.from_left
    emissions[:, offsets[lengths - 1] + chain_ranks] *= messages.from_right
    exp_transitions = np.exp(transitions - transitions.max())

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current column slices of the chains active at ``step``."""
        start = offsets[step - 1]
        return slice(start, start + n_active[step]), slice(
            offsets[step], offsets[step + 1]
        )

    forward = emissions / emissions.sum(axis=0)
    backward = np.ones_like(emissions)
    for previous, current in map(get_step_slices, range(1, len(n_active))):
        predicted = exp_transitions.T @ forward[:, previous]
        emissions[:, current] /= (predicted * emissions[:, current]).sum(axis=0)
        forward[:, current] = predicted * emissions[:, current]
    expected = np.zeros_like(exp_transitions)
    for previous, current in map(get_step_slices, range(len(n_active) - 1, 0, -1)):
        weighted_backward = emissions[:, current] * backward[:, current]
        backward[:, previous] = exp_transitions @ weighted_backward
        expected += forward[:, previous] @ weighted_backward.T

    marginals = np.empty_like(forward)
    marginals[:, positions] = forward * backward
    return marginals, expected * exp_transitions


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return (keys * _HASH_FACTOR) >> (32 - _HASH_BITS)
