"""Test the block-wise separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from hearthwalk.llm.token_counts import count_document_tokens, list_token_files
from tests.comparison import assert_rows
from tests.llm.corpus import table

SEPARATOR = 0x0101
FILES = {
    "plain": [5, 6, SEPARATOR, 7, SEPARATOR],
    "empty documents": [SEPARATOR] * 9,
    "long": [*[1] * 31, SEPARATOR, SEPARATOR, *[2] * 50, SEPARATOR, 3, 3],
    "no separator": [4] * 16,
    "separator bytes astride two ids": [0x0100, 0x0001, SEPARATOR],
    "nothing": [],
    "random": np.random.default_rng(0).choice([SEPARATOR, 1, 2, 3, 4], 200).tolist(),
}


def reference_counts(file_name, token_ids):
    start, ordinal = 0, 0
    for offset, token_id in enumerate(token_ids):
        if token_id == SEPARATOR:
            yield file_name, ordinal, start, offset - start, True
            start, ordinal = offset + 1, ordinal + 1
    if start < len(token_ids):
        yield file_name, ordinal, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 8), (">u4", 7), ("<u2", 10_000)]
)
def test_counts_tokens_across_block_boundaries(large, tmp_path, id_type, block_tokens):
    for name, ids in FILES.items():
        # Append a trailing byte to simulate a truncated file.
        (tmp_path / name).write_bytes(np.array(ids, id_type).tobytes() + b"\x01")
    files = list_token_files(large, str(tmp_path))
    counts = count_document_tokens(files.union(files), SEPARATOR, id_type, block_tokens)
    actual = [(row.file.rpartition("/")[2], *row[1:]) for row in counts.collect()]
    assert_rows(
        actual,
        [row for name, ids in FILES.items() for row in reference_counts(name, ids)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, 8), ("never opened", None), ("nor this", 0)]]
)
def test_returns_no_rows_without_valid_files(spark, rows):
    files = table(spark, rows, "file string, n_bytes long")
    assert count_document_tokens(files, SEPARATOR).collect() == []


def test_rejects_separator_out_of_range_for_id_type(spark):
    with pytest.raises(ValueError, match="separator"):
        count_document_tokens(table(spark, [], "file string, n_bytes long"), 70_000)
