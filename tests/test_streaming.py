"""Tests for streaming jobs with out-of-order sessions and a restart before each batch."""

import json
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from hearthwalk.sources import schemas
from hearthwalk.streaming.base import read_session_stream
from hearthwalk.streaming.clicks import ClickLog, CountryInterest, TrendingItems
from hearthwalk.streaming.journeys import ClicksBeforeBooking, PlanningSpells
from tests.builders import (
    CONFIG,
    DAY,
    make_arrow_table,
    booking,
    click,
    make_df,
    model,
    search,
    session,
    view,
)
from tests.comparison import assert_rows


def make_stream_runner(spark, tmp_path):
    """Return a function that runs a streaming job on a new batch of sessions.

    Each call writes the sessions to the source directory, restarts the job, processes all
    available input and returns the job's output.
    """
    source_dir, file_ids = tmp_path / "inbox", count()
    source_dir.mkdir()

    def run_batch(job_cls, job_args, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(rows, schemas.SESSIONS),
                source_dir / f"{next(file_ids)}.parquet",
            )
        job = job_cls(spark, str(tmp_path / "job"), *job_args)
        job.drain(read_session_stream(spark, str(source_dir)))
        return job.read()

    return run_batch


def make_three_home_catalog(spark):
    rows = [("a", "NL"), ("b", "FR"), ("c", "FR"), ("c", "NL")]
    return make_df(spark, rows, "item_id string, country string")


def clicked(client, item, timestamp):
    return session(client, click(item), start=timestamp)


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_click_log_deduplicates_across_batches(engines, joins, tmp_path):
    run_batch = make_stream_runner(engines[joins], tmp_path)
    catalog_df = make_three_home_catalog(engines[joins])
    run_batch(ClickLog, [catalog_df], clicked("u", "a", 9), clicked("u", "unlisted", 9))
    clicks_df = run_batch(
        ClickLog, [catalog_df], clicked("u", "a", 9), clicked("u", "c", 1)
    )
    assert_rows(
        clicks_df, [("u", 9, "a", "NL"), ("u", 1, "c", "FR"), ("u", 1, "c", "NL")]
    )


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    run_batch = make_stream_runner(spark, tmp_path)
    catalog_df = make_three_home_catalog(spark)

    class FailAfterWriteJob(CountryInterest):
        def _apply(self, changes, label):
            super()._apply(changes, label)
            raise InterruptedError

    job_args = [catalog_df, CONFIG]
    run_batch(CountryInterest, job_args, clicked("u", "a", DAY), clicked("u", "b", 0))
    with pytest.raises(Exception, match="InterruptedError"):
        run_batch(
            FailAfterWriteJob,
            job_args,
            clicked("u", "b", 2 * DAY),
            clicked("u", "a", DAY),
        )
    expected_interest = (1 + 0.94**2) * 0.94 ** (1 / 24)
    assert_rows(
        run_batch(CountryInterest, job_args, clicked("u", "b", 2 * DAY)),
        [("u", "FR", expected_interest, 2)],
    )


def test_late_clicks_promote_item_from_outside_top_k(spark, tmp_path):
    run_batch = make_stream_runner(spark, tmp_path)
    catalog_df = make_three_home_catalog(spark)
    job_args = [catalog_df, 1]
    run_batch(
        TrendingItems,
        job_args,
        clicked("u", "b", 0),
        clicked("v", "b", 0),
        clicked("u", "c", 21_599),
    )
    top_items_df = run_batch(
        TrendingItems,
        job_args,
        clicked("u", "b", 0),
        clicked("v", "c", 1),
        clicked("w", "c", 2),
    )
    window_starts = (0, -21_600, -43_200, -64_800)
    assert_rows(
        top_items_df,
        [
            (start, country, 1, "c", 3)
            for start in window_starts
            for country in ("FR", "NL")
        ],
    )


def test_clicks_are_attributed_to_bookings_regardless_of_arrival_order(spark, tmp_path):
    run_batch = make_stream_runner(spark, tmp_path)
    booking_time = 10 * DAY
    lookback_start = booking_time - 7 * DAY
    run_batch(
        ClicksBeforeBooking,
        [],
        clicked("u", "a", lookback_start),
        clicked("u", "a", lookback_start - 1),
    )
    run_batch(
        ClicksBeforeBooking, [], session("u", booking("a", "b"), start=booking_time)
    )
    late_clicks = [
        clicked("u", "a", timestamp)
        for timestamp in (lookback_start, booking_time, booking_time + 1)
    ]
    assert_rows(
        run_batch(ClicksBeforeBooking, [], *late_clicks),
        [
            ("u", "a", booking_time, 2, lookback_start, booking_time),
            ("u", "b", booking_time, 0, None, None),
        ],
    )


def test_late_click_merges_two_planning_sessions(spark, tmp_path):
    run_batch = make_stream_runner(spark, tmp_path)
    unmerged_df = run_batch(
        PlanningSpells,
        [],
        clicked("u", "a", 1),
        clicked("u", "b", 3 * DAY + 1),
        clicked("v", "a", 5),
    )
    assert unmerged_df.count() == 3
    merged_df = run_batch(
        PlanningSpells, [], clicked("u", "a", 2), clicked("u", "a", 1)
    )
    assert_rows(merged_df, [("u", 1, 3 * DAY + 1, 3, 2), ("v", 5, 5, 1, 1)])
