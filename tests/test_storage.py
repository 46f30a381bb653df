"""Tests for table and file storage: round trips, idempotent reruns and crash recovery."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthwalk.sources import files, schemas, scratch
from hearthwalk.sources.daily import overwrite_day_partitions
from hearthwalk.sources.merge_table import KeyedTable, MergeTable
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.odd_tables import EDGE_CASE_IDS

COUNTS_SCHEMA = "key string, n bigint"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))

# Synthetic IDs that are easily corrupted by a CSV round trip.
SPECIAL_CHAR_IDS = [
    *EDGE_CASE_IDS,
    " a ",
    "#a",
    '"',
    '""',
    "\\",
    "a\r\nb",
    "a\rb",
    "\t",
    "﻿a",
]
SPECIAL_CHAR_IDS += ["clientId", "NaN"]


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("max_deltas", [0, 2, 16])
def test_merged_totals_are_independent_of_compaction_frequency(
    spark, tmp_path, max_deltas
):
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, summed, max_deltas)
    assert_rows(table.read(), [])
    for batch in range(4):
        table.merge(make_df(spark, [("all", 1), (f"k{batch % 2}", 10)], COUNTS_SCHEMA))
    assert_rows(table.read(), [("all", 4), ("k0", 20), ("k1", 20)])
    assert len(table.obsolete_folders()) == (0 if max_deltas == 16 else 3)


def test_merge_is_idempotent_per_label_after_compaction(spark, tmp_path):
    for label in ("first", "second", "first", "second"):
        MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, summed, 0).merge(
            make_df(spark, [("a", 1)], COUNTS_SCHEMA), label
        )
    assert_rows(
        MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, summed).read(), [("a", 2)]
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, summed, 0)
    single_row_df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    table.merge(single_row_df)
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(4).selectExpr("'a' AS key", "1 div (id - 3) AS n"), "retried"
        )
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", lambda *_: None)
        table.merge(single_row_df, "retried")
    assert_rows(table.read(), [("a", 1)])
    table.merge(single_row_df, "retried")
    assert_rows(table.read(), [("a", 2)])


@pytest.mark.parametrize("column, bucketed", [("key", True), ("day", False)])
def test_single_key_read_and_compaction_touch_only_its_partition(
    spark, tmp_path, column, bucketed
):
    def sum_by_key_and_day(rows):
        return rows.groupBy("key", "day").agg(F.sum("n").alias("n"))

    schema = "key string, day bigint, n bigint"
    all_rows = [(f"k{n}", n % 4, 1) for n in range(40)]
    table = MergeTable(
        spark, str(tmp_path), schema, sum_by_key_and_day, 1, column, bucketed
    )
    table.merge(make_df(spark, all_rows, schema))
    files_before = set(table.read().inputFiles())
    single_row_df = make_df(spark, all_rows[:1], schema)
    partition_files = set(table.read(single_row_df.select(column)).inputFiles())
    assert len(partition_files) == len(files_before) / 4

    for _ in range(4):
        table.merge(single_row_df)
    assert_rows(table.read(), [("k0", 0, 5), *all_rows[1:]])
    files_after = set(table.read().inputFiles())
    assert files_before - files_after == partition_files and len(files_after) == len(
        files_before
    )
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 4 and not any(
        f"{folder}/" in file for folder in obsolete for file in files_after
    )


def test_sync_upserts_and_deletes_only_rows_of_specified_owners(spark, tmp_path):
    schema = "owner string, key string, n bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["owner", "key"])
    table.upsert(
        make_df(
            spark, [("a", "x", 1), ("a", "y", 2), ("b", "x", 3), ("c", "x", 4)], schema
        )
    )
    owners_df = make_df(spark, [("a",), ("c",)], "owner string")
    table.sync(owners_df, make_df(spark, [("a", "x", None), ("a", "z", 5)], schema))
    assert_rows(table.read(), [("a", "x", None), ("a", "z", 5), ("b", "x", 3)])


def test_partition_overwrite_clears_days_without_rows_and_preserves_unlisted_days(
    spark, tmp_path
):
    schema, path = "n bigint, day date", str(tmp_path)
    days = [MONDAY, TUESDAY, WEDNESDAY]
    overwrite_day_partitions(
        make_df(spark, [(1, day) for day in days], schema), path, "day", days
    )
    overwrite_day_partitions(
        make_df(spark, [(2, TUESDAY)], schema), path, "day", days[1:]
    )
    assert_rows(spark.read.parquet(path), [(1, MONDAY), (2, TUESDAY)])


def test_schema_mismatch_reports_nested_field_path():
    schemas.check_schema(schemas.SESSIONS, schemas.SESSIONS_WITHOUT_DIMENSIONS)
    with pytest.raises(
        schemas.SchemaMismatch, match="hits.custom_dimensions is missing"
    ):
        schemas.check_schema(schemas.SESSIONS_WITHOUT_DIMENSIONS, schemas.SESSIONS)


def test_staging_uses_checkpoint_folder_and_scope_drops_only_its_own_tables(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scope(spark):
        scoped_file = scratch.stage(spark.range(3)).inputFiles()[0]
    assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in scoped_file
    assert not files.exists(spark, scoped_file) and unscoped_df.count() == 3
    unscoped_file = unscoped_df.inputFiles()[0]
    scratch.release(unscoped_df)
    assert not files.exists(spark, unscoped_file)


def test_cluster_without_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
