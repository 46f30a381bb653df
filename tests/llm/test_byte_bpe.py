"""Tests for byte-level BPE: parity with tiktoken and round trips. All text is synthetic."""

import base64
import hashlib
import random
import struct
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from hearthwalk.llm import queries
from hearthwalk.llm.byte_bpe import (
    BytePairVocabulary,
    decode_token_ids,
    encode_documents,
)
from hearthwalk.llm.tokenizer import vocabulary_path
from hearthwalk.llm.word_split import SPLIT_PATTERN, split_by_pattern
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, sample_rows, table

BYTE_RANKS = {bytes([value]): value for value in range(256)}
FRAGMENTS = [*"aeinst AT'.!-=01\n\t\r\x00\x1c\x85\xa0\u2028\u3000é\u0301ßЖ中😀½٣"]
FRAGMENTS += ["'ll", " the", "  "]


@cache
def encoders(name):
    path = vocabulary_path(name)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return BytePairVocabulary.read(path), make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, f"(?:{SPLIT_PATTERN})"], ids=["usual", "other"]
)
def test_split_by_pattern_matches_regex_findall(pattern):
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *"''''   \n\nlrvdm", "'re", "'ve"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    words, counts = split_by_pattern(pa.array(["skipped", *texts])[1:], pattern)
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert counts.tolist() == list(map(len, expected))
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]


def test_unicode_word_boundaries_match_tiktoken():
    # These tokens reveal whether a character joins the preceding letter, digit or punctuation mark.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    assigned = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    text = "".join(f"a{c}\n1{c}\n!{c}\n" for c in assigned)
    actual = BytePairVocabulary(ranks).encode(pa.array([text])).values
    assert actual.equals(
        pa.array(make_tiktoken_encoding(ranks).encode_ordinary(text), pa.int32())
    )


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = BytePairVocabulary(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    texts = pa.array(["abc", "aab", "aaaaaaa", "", "ab ab"])
    a, space = ord("a"), ord(" ")
    expected = [[a, 256], [a, 257], [259, 258, a], [], [257, space, 257]]
    assert vocabulary.encode(texts).to_pylist() == expected


@pytest.mark.parametrize(
    "name", [queries.BYTE_PAIR_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_random_strings_match_tiktoken_and_round_trip(name):
    vocabulary, reference = encoders(name)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        fragment * count for fragment in FRAGMENTS for count in (2, 3, 7, 64, 129)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert vocabulary.decode(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_with_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)

    def generate_strings(count, max_length):
        return [
            "".join(rng.choices("aab", k=rng.randint(2, max_length)))
            for _ in range(count)
        ]

    tokens = dict.fromkeys(generate_strings(40, 6))
    ranks = BYTE_RANKS | {token.encode(): 300 + 2 * n for n, token in enumerate(tokens)}
    texts = generate_strings(300, 40)
    expected = list(map(make_tiktoken_encoding(ranks, r"\S+").encode_ordinary, texts))
    assert (
        BytePairVocabulary(ranks, r"\S+").encode(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("block_bytes", [3000, 2**25])
def test_edge_case_documents_round_trip_for_any_block_size(spark, block_bytes):
    vocabulary, reference = encoders(queries.BYTE_PAIR_RANKS_FILE)
    encoded = encode_documents(
        table(spark, EDGE_CASE_DOCUMENTS), vocabulary, block_bytes
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert_rows(
        encoded.select("*", decode_token_ids("ids", vocabulary).cast("string")),
        [(doc_id, reference.encode_ordinary(text), text) for doc_id, text in texts],
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    vocabulary, reference = encoders(queries.BYTE_PAIR_RANKS_FILE)
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert encode_documents(docs, vocabulary).first().ids == reference.encode_ordinary(
        "a\ufffdb"
    )


def test_invalid_token_ids_decode_to_null(spark):
    vocabulary = BytePairVocabulary(BYTE_RANKS | {b"ab": 257})
    cases = [([257, 0xC3], b"ab\xc3"), ([], b""), (None, None)]
    cases += [([97, invalid_id], None) for invalid_id in (None, -1, 256, 258, 2**40)]
    df = table(
        spark, [(n, ids) for n, (ids, _) in enumerate(cases)], "n long, ids array<long>"
    )
    decoded = dict(df.select("n", decode_token_ids("ids", vocabulary)).collect())
    assert decoded == {n: expected for n, (_, expected) in enumerate(cases)}


@pytest.mark.parametrize(
    "ranks, pattern",
    [({b"a": 0}, "a"), (BYTE_RANKS | {b"ab": 7}, "a"), (BYTE_RANKS, "(a)b")],
)
def test_rejects_invalid_vocabulary(ranks, pattern):
    with pytest.raises(ValueError):
        BytePairVocabulary(ranks, pattern)


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_empty_input_or_null_text_produces_no_tokens(spark, rows):
    encoded = encode_documents(table(spark, rows), BytePairVocabulary(BYTE_RANKS))
    assert encoded.collect() == [(1, [])] * len(rows)


def test_query_encodes_each_text_once_without_shuffle(spark, medium_folder):
    expected = []
    for row in sample_rows(medium_folder, "documents"):
        ids = encoders(queries.BYTE_PAIR_RANKS_FILE)[1].encode_ordinary(row["text"])
        digests = map(
            hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    result = queries.byte_pair_round_trips(spark, medium_folder)
    assert_rows(result, expected)
    plan = executed_plan(result)
    assert (
        plan.count("ArrowEvalPython") == plan.count("encode(") == 1
        and "Exchange" not in plan
    )
