"""Test that each pipeline stage's output propagates to the next stage."""

from collections import Counter
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hearthwalk.llm.queries import VOCABULARY_FILE
from hearthwalk.llm.tokenizer import vocabulary_path
from hearthwalk.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, prose, table

# Fake credential, for testing only.
CREDENTIAL = "5d1c7e90ab34f68c20e9b7d41a3f85c6e07b92d4"
CLEAN_DOCS = [document(n, prose(n, 700), source="abc"[n % 3]) for n in range(100, 160)]
DIRTY_DOCS = [
    document(1, f'{prose(1, 300)} token = "{CREDENTIAL}"', source="a"),
    document(2, prose(2).replace(" ", "$$$ ")),
    document(200, CLEAN_DOCS[0][1].replace(" ", "  ")),
]


def assert_at_most_one_truncation_per_source(output_rows, input_rows):
    truncated_rows = [row for row in output_rows if row not in input_rows]
    assert len({row.source for row in truncated_rows}) == len(truncated_rows)
    for truncated in truncated_rows:
        texts = [row.text or "" for row in input_rows if row.doc_id == truncated.doc_id]
        assert any(text.startswith(truncated.text) for text in texts)
        assert truncated.n_chars == len(truncated.text)


def test_dirty_documents_are_handled_by_expected_stage(spark):
    docs = table(spark, CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_DOCUMENTS)
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, pieces = stage_outputs

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(filtered) == Counter(
        [*range(100, 160), 1, 200, -7, -9, -9, -9, -10, -10, None, None]
    )
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == count_ids(filtered) - Counter([200, -9, -9, None])
    )
    [changed] = [row for row in redacted if row not in deduplicated]
    assert changed.text.endswith('"[SECRET]"') and changed.n_chars == len(changed.text)
    assert_at_most_one_truncation_per_source(mixed, redacted)
    assert (
        max(count_ids(mixed).values()) > 1
        and count_ids(redacted).keys() - count_ids(mixed).keys()
    )
    assert count_ids(row for row in pieces if row.piece == 0) == count_ids(mixed)


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES[:-1])
def test_each_stage_preserves_or_drops_edge_case_rows(spark, name, function):
    docs = table(spark, EDGE_CASE_DOCUMENTS)
    input_rows = docs.collect()
    output_rows = function(spark, docs, "").collect()
    assert output_rows and (
        name == "source_mixing" or all(row in input_rows for row in output_rows)
    )
    assert_at_most_one_truncation_per_source(output_rows, input_rows)
    assert name != "secret_scan" or len(output_rows) == len(input_rows)


def test_last_stage_packs_all_edge_case_rows(spark):
    pieces = corpus_pipeline.pack(spark, table(spark, EDGE_CASE_DOCUMENTS), "")
    assert pieces.filter("piece = 0").count() == len(EDGE_CASE_DOCUMENTS)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_written_sequences_contain_only_clean_redacted_text(spark, tmp_path):
    clean = [document(n, prose(n, 200), source="a") for n in range(100, 130)]
    dirty = [*DIRTY_DOCS[:2], document(200, clean[0][1].replace(" ", "  "))]
    table(spark, clean + dirty).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.write_sequences(spark, str(tmp_path), f"{tmp_path}/sequences")

    written = []
    for row in spark.read.parquet(f"{tmp_path}/sequences").collect():
        spans = pairwise([*row.offsets, len(row.ids)])
        written += zip(row.doc_ids, (row.ids[start:end] for start, end in spans))
        assert len(row.ids) <= 2048
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    texts = {
        row[0]: row[1].replace(CREDENTIAL, "[SECRET]") for row in [dirty[0], *clean]
    }
    assert sorted(written) == [
        (doc_id, [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in texts.items()
    ]
