"""Test erasure requests with hand-computed results. All account and client IDs are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hearthwalk.jobs.erasure import ClientStore, erase_accounts
from hearthwalk.sources import files
from hearthwalk.sources.tables import Tables
from tests.builders import YESTERDAY, make_df, hit, session, write_tables
from tests.comparison import assert_rows

EARLIER = YESTERDAY - timedelta(days=1)


def make_signed_in_hit(*accounts):
    return hit(dimensions=[(2, account) for account in accounts])


ERASED_ROWS = {
    "web_sessions": [
        session("phone", None, make_signed_in_hit("zoe", "ann", None)),
        session("phone", day=EARLIER),
        *[session("laptop", make_signed_in_hit("ann"))] * 2,
        session(None, hit(), make_signed_in_hit("ann")),
    ],
    "push_audience": [("phone", None), ("laptop", "2024-01-01")],
    "propensity_feed": [("laptop", "h1", 0.5)],
    "pushed_lists": [("phone", "['h1']", EARLIER)],
}
RETAINED_ROWS = {
    "web_sessions": [
        *[session("tablet", make_signed_in_hit("zoe"))] * 2,
        session(
            "other", make_signed_in_hit("ann ", "Ann", None), hit(dimensions={1: "ann"})
        ),
        session(None, make_signed_in_hit("zoe")),
        (YESTERDAY, None, 1, 1000, None),
    ],
    "push_audience": [("phone ", None), (None, None), ("tablet", None)],
    "propensity_feed": [(None, "h1", 0.5)],
    "pushed_lists": [("tablet", "['h1']", YESTERDAY)],
}


def write_input_tables(base_dir):
    return write_tables(
        base_dir / "data",
        **{name: ERASED_ROWS[name] + RETAINED_ROWS[name] for name in RETAINED_ROWS}
    )


def create_populated_store(spark, base_dir):
    store = ClientStore(spark, str(base_dir / "store"))
    store.load(Tables(spark, write_input_tables(base_dir)))
    return store


def make_erasure_requests(spark):
    return make_df(spark, [("ann",), ("ann",), ("nobody",), (None,)], "account string")


def find_files_with_erased_clients(store_dir):
    return [
        path
        for path in store_dir.rglob("*.parquet")
        if {"phone", "laptop"}
        & set(pq.ParquetFile(path).read()["client_id"].to_pylist())
    ]


def assert_only_retained_rows(store):
    for name, table in store.tables.items():
        assert_rows(table.read(), RETAINED_ROWS[name])


@pytest.mark.parametrize("engine", ["broadcast", "shuffled"])
def test_erasure_deletes_rows_from_all_files_and_is_idempotent(
    engines, tmp_path, engine
):
    spark = engines[engine]
    store_dir = tmp_path / "store"
    store = create_populated_store(spark, tmp_path)
    assert_rows(
        erase_accounts(make_erasure_requests(spark), store),
        [
            ("web_sessions", EARLIER, 1, 1, 0, 0),
            ("web_sessions", YESTERDAY, 9, 4, 5, 2),
            ("push_audience", None, 5, 2, 3, 2),
            ("propensity_feed", None, 2, 1, 1, 0),
            ("pushed_lists", EARLIER, 1, 1, 0, 0),
            ("pushed_lists", YESTERDAY, 1, 0, 1, 1),
        ],
    )
    assert_only_retained_rows(store)
    stored_row_count = sum(
        pq.read_metadata(path).num_rows for path in store_dir.rglob("*.parquet")
    )
    assert stored_row_count == sum(map(len, RETAINED_ROWS.values()))
    assert store.folders_to_purge() == []

    paths_before = set(store_dir.rglob("*"))
    assert (
        not erase_accounts(make_erasure_requests(spark), store)
        .filter("rows_erased > 0")
        .collect()
    )
    assert set(store_dir.rglob("*")) == paths_before


def test_restart_completes_interrupted_erasure_and_reports_folders_to_purge(
    spark, tmp_path, monkeypatch
):
    store = create_populated_store(spark, tmp_path)
    store_dir = tmp_path / "store"
    original_touch = files.touch

    def interrupt_pushed_lists_commit(spark, path, again=False):
        if "pushed_lists/commits" in path:
            raise KeyboardInterrupt
        original_touch(spark, path, again)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "touch", interrupt_pushed_lists_commit)
        erase_accounts(make_erasure_requests(spark), store)
    restarted_store = ClientStore(spark, str(store_dir))
    paths_after_interrupt = set(store_dir.rglob("*"))
    assert [table.read().count() for table in restarted_store.tables.values()] == [
        3,
        1,
        2,
        10,
    ]

    erase_accounts(make_erasure_requests(spark), restarted_store)
    assert_only_retained_rows(restarted_store)
    assert paths_after_interrupt <= set(store_dir.rglob("*"))
    dirs_to_purge = set(map(Path, restarted_store.folders_to_purge()))
    assert all(
        dirs_to_purge & set(path.parents)
        for path in find_files_with_erased_clients(store_dir)
    )
    uncommitted_dirs = [
        path for path in dirs_to_purge if path.name.startswith("0000000001")
    ]
    assert [path.parents[1].name for path in uncommitted_dirs] == ["pushed_lists"]
