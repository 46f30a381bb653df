"""Tests for predicate pushdown, partition pruning and nested column pruning in scans."""

import re

import pytest

from hearthwalk.jobs.ingest import ingest_session_export
from hearthwalk.operators.sessions import deduplicate_sessions
from hearthwalk.plans import clicks, features
from hearthwalk.sources.tables import Tables
from tests.builders import click, session, sessions
from tests.comparison import assert_rows, executed_plan


def get_session_scan(df):
    (scan,) = re.findall(r"FileScan parquet .*web_sessions.*", executed_plan(df))
    return scan


@pytest.mark.parametrize("query", [clicks.extract_clicks, clicks.flatten_hit_products])
def test_click_scan_prunes_custom_dimensions(spark, small_folder, query):
    scan = get_session_scan(query(spark, small_folder))
    assert "product_sku" in scan and "custom_dimensions" not in scan
    assert "LessThanOrEqual(session_date,2024-01-30)" in scan


def test_views_and_searches_share_one_scan_that_prunes_products(spark, small_folder):
    assert "product_sku" not in get_session_scan(
        features.feature_cast_failures(spark, small_folder)
    )


def test_ingested_export_scan_uses_partition_pruning(spark, odd_folder, tmp_path):
    ingest_session_export(Tables(spark, odd_folder), str(tmp_path))
    scan = get_session_scan(clicks.distinct_clicks(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-01-30", scan)


def test_deduplication_shuffles_only_sessions_with_duplicate_visit_keys(spark, large):
    duplicate, variant, unique = (
        session(client, click(item)) for client, item in ("ua", "ub", "va")
    )
    rows = [duplicate, variant, duplicate, unique, duplicate]
    for spark_session in (spark, large):
        deduplicated_df = deduplicate_sessions(sessions(spark_session, *rows))
        actual_df = deduplicated_df.selectExpr(
            "client_id", "hits[0].product[0].product_sku", "repeats"
        )
        assert_rows(actual_df, [("u", "a", 2), ("u", "b", 0), ("v", "a", 0)])
    anti_join_subplan = executed_plan(
        deduplicate_sessions(sessions(spark, *rows))
    ).split("LeftAnti")[1]
    assert "hashpartitioning" not in anti_join_subplan
