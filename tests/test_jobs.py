"""End-to-end tests for job output, reporting and rerun behavior."""

import json
import math
from argparse import Namespace
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from hearthwalk.cli import Invocation
from hearthwalk.config import DateRange
from hearthwalk.jobs import ingest, stores
from hearthwalk.plans import (
    clicks,
)
from hearthwalk.sources import schemas
from hearthwalk.sources.merge_table import MergeTable
from hearthwalk.sources.tables import Tables
from tests.builders import (
    CONFIG,
    YESTERDAY,
    click,
    make_df,
    model,
    session,
    sessions,
    view,
    write_tables,
)
from tests.comparison import assert_rows


def read_published_payloads(site_dir):
    return {
        k: v
        for path in site_dir.glob("*.json")
        for k, v in json.loads(path.read_text()).items()
    }


def test_reingesting_a_day_overwrites_only_that_partition(spark, tmp_path):
    earlier_session = session("kept", click("a"), day=CONFIG.days_ago(2))
    output_dir = str(tmp_path / "out")
    first_batch = [
        earlier_session,
        session("replaced", click("a")),
        session(None, click("a")),
    ]
    second_batch = [
        session("new", click("a")),
        session("new", click("a")),
        session("idle"),
    ]
    for name, rows in (("first", first_batch), ("second", second_batch)):
        counts_df = ingest.ingest_session_export(
            Tables(spark, write_tables(tmp_path / name, web_sessions=rows)), output_dir
        )
    assert_rows(counts_df, [(YESTERDAY, 3, 0, 1, 1, 1, 1)])
    assert_rows(
        Tables(spark, output_dir).sessions().select("client_id"), [("kept",), ("new",)]
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/rejected_sessions").select("reason"),
        [("no_hits",)],
    )
    with pytest.raises(ValueError, match="on top of itself"):
        ingest.ingest_session_export(Tables(spark, output_dir), f"{output_dir}/")


def test_imported_events_can_be_read_as_a_session_export(spark, tmp_path):
    noon = datetime(2024, 1, 30, 12)
    event_specs = [("click", '{"k": 5}'), ("view", '{"k": 6}'), ("click", "broken")]
    events = [
        (n, noon + timedelta(seconds=n), 7, *spec) for n, spec in enumerate(event_specs)
    ]
    ingest.import_events(make_df(spark, events, schemas.EVENTS), str(tmp_path))
    assert_rows(
        clicks.distinct_clicks(spark, str(tmp_path)), [("7", 1_706_616_000, "5")]
    )


def test_backfill_logs_missing_snapshots(spark, odd_folder, tmp_path, caplog):
    ingest.backfill(
        Tables(spark, odd_folder),
        DateRange(CONFIG.days_ago(5), YESTERDAY),
        str(tmp_path),
    )
    assert caplog.messages == ["the partner catalog has no snapshot for 2024-01-27"]


def test_affinity_recovers_from_crash_between_ledger_and_sums_merges(
    spark, tmp_path, monkeypatch
):
    sessions_df = sessions(spark, session("u", click("a"), click("a", time_ms=1000)))
    original_merge = MergeTable.merge

    def interrupt_sums_merge(table, batch_df):
        if "sums" in table.path.rsplit("/", 1)[-1]:
            raise InterruptedError
        original_merge(table, batch_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "merge", interrupt_sums_merge)
        stores.AffinityStore(spark, str(tmp_path), CONFIG).add(sessions_df)
    store = stores.AffinityStore(spark, str(tmp_path), CONFIG)
    store.add(sessions_df)
    assert_rows(store.read().drop("affinity"), [("u", "a", 2, 1001)])


def test_path_without_scheme_resolves_to_shared_file_system(spark):
    args = Namespace(send_to="/shared/site", headers_file=None)
    assert Invocation(args, Tables(spark, "")).sender.folder == "file:/shared/site"
