"""Vectorised byte-pair encoding (BPE) that applies a vocabulary's merges in rank order.

All words are concatenated into one linked list of tokens. An inverted index maps each mergeable
pair to its positions, so a merge is applied to all words in one step, and only the pairs adjacent
to a new token are looked up again. The cost scales with the number of merges applied rather than
with the number of words times the vocabulary size.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from hearthwalk.llm.texts import lists, positions_in_runs, get_utf8_buffers

# Sentinel tokens: a word separator, and a tombstone for the right token of a merged pair.
_GAP, _ABSORBED = -1, -2
# Sentinel ranks: a pair that cannot merge, and a pair with a pending lookup.
_NO_MERGE, _CHANGED = -1, -2
_PAIRS_PER_LOOKUP = 2**18


class MergeTable:
    """Lookup table from a pair of token ids to the merged token. A token's rank is also its id.

    Rank files list tokens rather than pairs. A token only forms if no earlier merge crosses its
    boundaries, so its pair is recovered by encoding it in isolation until two parts remain.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = {rank: _find_merge_pair(token, ranks) for token, rank in ranks.items()}
        merges = sorted(
            (*map(ranks.get, pair), rank) for rank, pair in pairs.items() if pair
        )
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self._merged = np.append(merged, np.int32(_NO_MERGE))
        # Merges of two identical tokens, whose occurrences can overlap.
        self.twins = set(merged[left == right].tolist())
        # Tokens ranked after a token they merge into. A trained vocabulary has none.
        self.out_of_order = set(
            left[left > merged].tolist() + right[right > merged].tolist()
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or a negative value if it cannot merge."""
        keys = _pair_keys(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], _NO_MERGE)


def replay_merges(words: pa.Array, table: MergeTable) -> pa.ListArray:
    """Return each word's token ids, as if repeatedly merging its leftmost lowest-ranked pair."""
    state = _MergeState(words, table)
    while state.waiting:
        state.apply_next_merge()
    remaining = state.tokens[state.tokens != _ABSORBED]
    counts = np.diff(np.flatnonzero(remaining == _GAP)) - 1
    return lists(counts, pa.array(remaining[remaining != _GAP]))


class _MergeState:
    """Linked list of tokens, with an inverted index from merge rank to pair start positions.

    The index uses lazy deletion: an entry remains after its pair is invalidated. ``_due`` holds the
    current merge rank at each position and is used to filter out stale entries.
    """

    def __init__(self, words: pa.Array, table: MergeTable) -> None:
        data, offsets = get_utf8_buffers(words)
        self._table = table
        self._gaps = offsets + np.arange(len(offsets))
        self.tokens = np.insert(table.byte_ids[data], offsets, _GAP)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._due = np.full(len(positions), _NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        for start in range(0, len(positions), _PAIRS_PER_LOOKUP):
            self._look_up(positions[:-1][start : start + _PAIRS_PER_LOOKUP])

    def apply_next_merge(self) -> None:
        rank = heapq.heappop(self.waiting)
        positions = np.concatenate(self._index.pop(rank))
        positions = positions[self._due[positions] == rank]
        if not len(positions):
            return
        if rank in self._table.out_of_order:
            positions = self._first_of_each_word(np.sort(positions), rank)
        elif rank in self._table.twins:
            positions = self._without_overlaps(np.sort(positions))

        removed = self._next[positions]
        following = self._next[removed]
        self.tokens[positions], self.tokens[removed] = rank, _ABSORBED
        self._due[positions], self._due[removed] = _CHANGED, _NO_MERGE
        self._next[positions], self._previous[following] = following, positions
        preceding = self._previous[positions]
        self._look_up(
            np.concatenate([positions, preceding[self._due[preceding] != _CHANGED]])
        )

    def _look_up(self, positions: np.ndarray) -> None:
        """Look up the pairs starting at ``positions`` and index the mergeable ones."""
        ranks = self._table.ranks_of(
            self.tokens[positions], self.tokens[self._next[positions]]
        )
        self._due[positions] = ranks
        mergeable = np.flatnonzero(ranks >= 0)
        if len(mergeable):
            mergeable = mergeable[ranks[mergeable].argsort()]
            positions = positions[mergeable]
            ranks = ranks[mergeable]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for rank, (start, end) in zip(
                ranks[starts].tolist(), pairwise([*starts, None])
            ):
                self._enter(rank, positions[start:end])

    def _enter(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._index:
            heapq.heappush(self.waiting, rank)
        self._index.setdefault(rank, []).append(positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting from the left."""
        starts = np.flatnonzero(self._next[positions[:-1]] != positions[1:]) + 1
        return positions[
            positions_in_runs(np.diff(starts, prepend=0, append=len(positions))) % 2
            == 0
        ]

    def _first_of_each_word(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the first position in each word and requeue the rest.

        The new token may enable a lower-ranked merge that invalidates the later positions.
        """
        is_first = np.diff(self._gaps.searchsorted(positions), prepend=-1) > 0
        self._enter(rank, positions[~is_first])
        return positions[is_first]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the two parts that merge into ``token``, or None if no merge produces it."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == inf:
            return None
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts if len(parts) == 2 else None
