"""Test encoding against the reference tokenizer, and packing by round trip and lower bound."""

import math
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthwalk.llm import queries, tokenizer
from hearthwalk.llm.packing import assemble_sequences, best_two_fit, pack_documents
from hearthwalk.llm.tokenizer import DocumentEncoder, vocabulary_path
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, prose, sample_rows, table

FRAGMENTS = [
    *"aZs' .,;!#$&*|<1\t\n\x85\xa0\u0301\u030cΣİßé中😀",
    *["It", "'ll", "J", "word", "<|endoftext|>", "<|ENDOFTEXT|>"],
]


def reference_pieces(rows, capacity):
    """Yield (doc_id, piece, start, length, checksum) and the token IDs for each piece."""
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(queries.VOCABULARY_FILE))
    for doc_id, text, *_ in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            checksum = zlib.crc32(np.array(piece, "<u4").tobytes())
            yield (doc_id, start // capacity, start, len(piece), checksum), piece


def count_contiguous_sequences(pieces, capacity):
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(sorted_pieces, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_encoder_fast_paths_match_reference_tokenizer(monkeypatch, name, as_text):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 1500)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    reference_tokenizer.encode_special_tokens = as_text
    encoder = DocumentEncoder(vocabulary_path(name), 7, as_text)
    rng = np.random.default_rng(0)
    for batch_size in (500, 0, 500, 500, 500):
        texts = [
            "".join(rng.choice(FRAGMENTS, rng.integers(16))) for _ in range(batch_size)
        ]
        expected = [
            [*reference_tokenizer.encode(t, add_special_tokens=False).ids, 7]
            for t in texts
        ]
        ids, counts = encoder(pa.array(texts, pa.string()))
        assert [
            ids[a:b].tolist() for a, b in pairwise([0, *counts.cumsum()])
        ] == expected


def reference_best_two_fit(lengths, capacity):
    pending, bins = sorted(lengths, reverse=True), []
    while pending:
        bin_items = []
        for length in list(pending):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                pending.remove(length)
        free_space = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(pending, 2)
            if bin_items[-1] < sum(pair) <= free_space
        ]
        if pairs and len(bin_items) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            pending = sorted(
                (Counter([*pending, bin_items.pop()]) - Counter(pair)).elements()
            )[::-1]
            bin_items += pair
        bins.append(sorted(bin_items))
        while Counter(bin_items) <= Counter(pending):
            pending = sorted((Counter(pending) - Counter(bin_items)).elements())[::-1]
            bins.append(sorted(bin_items))
    return bins


@pytest.mark.parametrize("seed", range(12))
def test_histogram_packing_matches_item_by_item_packing(seed):
    lengths = (
        np.random.default_rng(seed).integers(1 + seed, 30 + 6 * seed, size=150).tolist()
    )
    packed = best_two_fit(Counter(lengths), 100)
    bins = [
        sorted(pattern.elements())
        for pattern, num_bins in packed
        for _ in range(num_bins)
    ]
    assert bins == reference_best_two_fit(lengths, 100)


def test_replacing_smallest_item_with_pair_saves_a_bin_over_greedy():
    bins = list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert bins == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


@pytest.mark.parametrize("seed", range(5))
def test_every_item_is_packed_once_within_capacity(seed):
    rng = np.random.default_rng(seed)
    histogram = {n: int(rng.choice([1, 2, 7, 10**12])) for n in range(1 + 5 * seed, 65)}
    packed = Counter()
    for pattern, num_bins in best_two_fit(histogram, 64):
        assert (
            num_bins > 0
            and sum(length * count for length, count in pattern.items()) <= 64
        )
        packed.update({length: count * num_bins for length, count in pattern.items()})
    assert packed == histogram


def test_edge_case_documents_round_trip_through_packing(large):
    rows = [*EDGE_CASE_DOCUMENTS, *(document(n, prose(n, n)) for n in range(1, 30))]
    rows += [
        document(50, "a " * 63),
        document(51, "a " * 64),
        *[document(52, "a b")] * 100,
    ]
    encoder = DocumentEncoder(vocabulary_path(queries.VOCABULARY_FILE), 0)
    pieces = pack_documents(table(large, rows), encoder, capacity=64, with_ids=True)
    expected = list(reference_pieces(rows, 64))
    actual = pieces.collect()
    assert_rows([row[:5] for row in actual], [piece for piece, _ in expected])
    count_contiguous_sequences(actual, 64)
    unpacked = [
        (doc_id, row.ids[start:end])
        for row in assemble_sequences(pieces).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.ids)])
        )
    ]
    assert_rows(unpacked, [(piece[0], ids) for piece, ids in expected])


def test_empty_input_returns_no_pieces(spark):
    pieces = queries.pack_with_defaults(table(spark, []))
    assert pieces.collect() == [] and pieces.columns[-2:] == ["sequence_id", "offset"]


def test_query_packs_sample_documents_near_lower_bound(spark, small_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in sample_rows(small_folder, "documents")
    ]
    pieces = queries.packed_sequences(spark, small_folder).collect()
    assert_rows(
        [row[:5] for row in pieces],
        [piece for piece, _ in reference_pieces(rows, 2048)],
    )
    min_sequences = math.ceil(sum(row.length for row in pieces) / 2048)
    assert count_contiguous_sequences(pieces, 2048) <= min_sequences + 1
