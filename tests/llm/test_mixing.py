"""Test source targets against a reference, and the mixture against fair queueing guarantees."""

import math
from collections import Counter, defaultdict, deque
from fractions import Fraction
from itertools import accumulate, cycle, takewhile

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from hearthwalk.llm import queries
from hearthwalk.llm.mixing import SizedCorpus, mix_sources, compute_source_targets
from hearthwalk.llm.selection import row_key, replicate_rows
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    prose,
    sample_rows,
    table,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
        {},
        sum(sizes.values()),
    )
    while True:
        shares = {
            s: Fraction(budget * w, sum(weights.values())) for s, w in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 3 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_fair_allocation(usage, rows):
    assert_rows(
        [row[:2] for row in usage], [(row[0], len(split_words(row[1]))) for row in rows]
    )
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    assert sum(row.taken for row in usage) == sum(sizes.values())
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert {(row.source_size, row.target) for row in group} == {
            (sizes[source], group[0].target)
        }
        assert group[0].target == pytest.approx(float(target))
        assert abs(sum(row.taken for row in group) - target) <= math.ceil(target / 100)
        assert sum(row.taken != row.times * row.size for row in group) <= 1
        repeat_counts = {row.times for row in group if row.size} or {0}
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)


def simulate_fair_queueing(queues, targets, budget):
    """Serve (doc_id, size) queues one packet at a time and count the words taken per document."""
    pending = {source: deque(queue * 3) for source, queue in queues.items()}
    served, taken = Counter(), Counter()

    def next_packet_size(source):
        return min(pending[source][0][1], math.ceil(targets[source] / 100))

    while taken.total() < budget:
        active_sources = [
            source for source in queues if served[source] < targets[source]
        ]
        source = min(
            active_sources, key=lambda s: (served[s] + next_packet_size(s)) / targets[s]
        )
        num_words = min(next_packet_size(source), budget - taken.total())
        doc_id, remaining = pending[source].popleft()
        if remaining > num_words:
            pending[source].appendleft((doc_id, remaining - num_words))
        served[source] += num_words
        taken[doc_id] += num_words
    return taken


def test_mixture_matches_fair_queueing_simulation(large):
    sizes = {n: 9000 if n % 400 == 0 else 1 + n * n % 211 for n in range(1500)}
    docs = table(
        large, [document(n, "w " * sizes[n], source="aaaabbcd"[n % 8]) for n in sizes]
    )
    corpus = SizedCorpus(docs)
    queues = defaultdict(list)
    for row in (
        docs.orderBy(xxhash64(lit(0), corpus.key)).select("doc_id", "source").collect()
    ):
        queues[row.source].append((row.doc_id, sizes[row.doc_id]))
    targets = reference_targets(
        {source: sum(dict(queue).values()) for source, queue in queues.items()}
    )
    expected = simulate_fair_queueing(queues, targets, sum(sizes.values()))
    usage = queries.reweight_sources(docs).usage()
    assert_rows(usage.select("doc_id", "taken"), [(n, expected[n]) for n in sizes])


@pytest.mark.parametrize("long_id", [1000, 1001, 1002])
@pytest.mark.parametrize("source", ["a", "c"])
def test_very_long_document_does_not_starve_any_source(spark, long_id, source):
    rows = [document(n, prose(n, 100), source="abc"[n % 3]) for n in range(300)]
    rows.append(document(long_id, "\n " + prose(long_id, 60_000), source=source))
    mixture = queries.reweight_sources(table(spark, rows))
    usage = mixture.usage().collect()
    assert_fair_allocation(usage, rows)

    emitted = Counter()
    texts = {row[0]: row[1] for row in rows}
    for row in mixture.documents().collect():
        words = split_words(row.text)
        assert texts[row.doc_id].startswith(row.text)
        assert words == split_words(texts[row.doc_id])[: len(words)]
        emitted[row.doc_id] += len(words)
    assert emitted == Counter({row.doc_id: row.taken for row in usage})


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    sizes = [
        ("a", 10),
        ("b", 100),
        ("c", 890),
        (None, 0),
        ("d", 50),
        ("e", 50),
        ("f", 50),
    ]
    weights = [
        ("a", 5),
        ("b", 2),
        ("b", 1),
        ("c", 1),
        (None, 9),
        ("d", None),
        ("e", float("nan")),
    ]
    sources = table(spark, sizes, "source string, source_size long")
    targets = compute_source_targets(
        sources, table(spark, weights, WEIGHTS_SCHEMA), budget=1000
    )
    expected = {"a": 30, "b": 300, "c": 670, None: 0, "d": 0, "e": 0, "f": 0}
    assert dict(targets.select("source", "target").collect()) == expected


def test_every_schedule_prefix_has_target_proportions(large):
    rows = [document(n, "w" * (1 + n % 7), source="aab"[n % 3]) for n in range(600)]
    corpus = SizedCorpus(table(large, rows), size=col("n_chars"))
    mixture = mix_sources(
        corpus, table(large, [("a", 1), ("b", 3)], WEIGHTS_SCHEMA), budget=2400
    )
    schedule = mixture.schedule().orderBy("offset").collect()
    *offsets, end = accumulate((row.size for row in schedule), initial=0)
    assert [row.offset for row in schedule] == offsets and end == 2400

    served, finish_times = Counter(), []
    for row in schedule:
        served[row.source] += row.size
        finish_times.append(served[row.source] / {"a": 600, "b": 1800}[row.source])
        assert abs(3 * served["a"] - served["b"]) <= 3 * 7
    # The last packet is truncated to fit the budget, so it ends before its virtual finish time.
    assert finish_times[:-1] == sorted(finish_times[:-1])
    ids = [row.doc_id for row in schedule if row.source == "a"]
    assert ids != sorted(ids) and {row.epoch for row in schedule} == {0, 1, 2}


def test_mixing_edge_case_documents_is_independent_of_partitioning(spark, large):
    rows = [
        document(n, "w " * 400, source=["Z", "é", "b", None][n % 4]) for n in range(200)
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs = table(large, rows)
    mixture = queries.reweight_sources(docs)
    usage = mixture.usage().collect()
    assert_fair_allocation(usage, rows)
    assert_rows(
        queries.reweight_sources(table(spark, rows[::-1]).coalesce(1)).usage(), usage
    )

    mixed = mixture.documents()
    assert mixed.dtypes == docs.dtypes
    expected = [(row.doc_id, row.source) for row in usage for _ in range(row.times)]
    assert_rows(mixed.select("doc_id", "source"), expected)
    assert sum(len(split_words(row.text)) for row in mixed.collect()) == sum(
        r.taken for r in usage
    )


def test_heavily_replicated_row_is_spread_across_partitions(large):
    docs = table(large, [document(1, "same", lang) for lang in ("en", "de")])
    selected_keys = docs.limit(1).select(row_key("text").alias("key"))
    copies = replicate_rows(
        docs, row_key("text"), selected_keys.selectExpr("*", "2 rows", "9001L times")
    )
    partition_counts = copies.groupBy(spark_partition_id(), "lang").count().collect()
    assert (
        sum(row["count"] for row in partition_counts) == 9001
        and len(partition_counts) > 1
    )
    assert len({row.lang for row in partition_counts}) == 1


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS[:3]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    mixture = queries.reweight_sources(table(spark, rows))
    assert [row[1:5] for row in mixture.usage().collect()] == [(0, 0, 0, 0)] * len(rows)
    assert mixture.documents().collect() == []


def test_query_allocates_sample_documents_fairly(spark, medium_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in sample_rows(medium_folder, "documents")
    ]
    assert_fair_allocation(queries.source_mixture(spark, medium_folder).collect(), rows)


def test_only_truncated_texts_are_shuffled(spark, medium_folder):
    mixed = queries.reweight_sources(
        queries.read_table(spark, medium_folder, "documents")
    ).documents()
    _, *lines = executed_plan(mixed).partition("Union")[2].splitlines()
    untruncated_plan = "".join(
        takewhile(lambda line: line.lstrip().startswith(":"), lines)
    )
    assert (
        "BroadcastHashJoin" in untruncated_plan
        and "hashpartitioning" not in untruncated_plan
    )
