"""Test SimHash fingerprints, the trie self-join and grouping against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from hearthwalk.llm import queries
from hearthwalk.llm.hamming_trie import find_hamming_pairs
from hearthwalk.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    prose,
    sample_rows,
    table,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_pairs_within_distance(values, max_distance):
    pairs = combinations(sorted(set(values)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = [value for _, value in fingerprints]
    components = find_connected_components(
        values, find_pairs_within_distance(values, 2)
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (other_id for other_id, v in rows_with_id if v in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_clustered_fingerprints():
    """Generate dense fingerprint clusters (one varying only in the low bits) and some outliers."""
    rng = random.Random(1)
    values = (
        {rng.getrandbits(64) for _ in range(100)} | set(range(40)) | {2**64 - 1, 2**63}
    )
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            )
    return [to_signed_int64(value) for value in values]


@pytest.mark.parametrize(
    "distance, subtree_size", [(0, 999), (1, 999), (2, 30), (3, 999), (5, 150)]
)
def test_trie_join_finds_each_pair_within_distance_once(spark, distance, subtree_size):
    values = make_clustered_fingerprints()
    fingerprints = table(spark, [(value,) for value in values], "fingerprint long")
    pairs = find_hamming_pairs(
        fingerprints, distance, subtree_size=subtree_size
    ).collect()
    assert sorted(tuple(sorted(pair)) for pair in pairs) == find_pairs_within_distance(
        values, distance
    )


def test_spanning_mode_preserves_components_with_fewer_edges(large):
    values = make_clustered_fingerprints()
    fingerprints = table(large, [(value,) for value in values], "fingerprint long")
    edges = find_hamming_pairs(fingerprints, 2, spanning=True).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, 2)
    )
    assert len(edges) < len(find_pairs_within_distance(values, 2))


def test_near_duplicate_groups_for_edge_case_documents(large):
    text = prose(1, words=3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(5, text),
        document(3, text.upper().replace(" ", "\n ")),
        document(4, f"{text} more"),
        document(None, text),
        document(6, "four words tie bits"),
    ]
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert {group_id for doc_id, _, group_id in expected if doc_id in (3, 4, 5)} == {3}
    assert_rows(near_duplicate_groups(table(large, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(2, prose(1)),
        document(1, prose(1)),
        document(None, prose(1)),
    ]
    docs = table(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_ids = [-3, -4, -5, -6, -7, -8, -9, -10, -10, None, 1]
    assert_rows(deduplicated.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference_on_sample_documents(
    spark, small_folder
):
    rows = [
        (row["doc_id"], row["text"]) for row in sample_rows(small_folder, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert_rows(queries.near_duplicates(spark, small_folder), expected)
