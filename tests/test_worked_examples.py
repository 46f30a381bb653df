"""Test queries and their side outputs on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from hearthwalk.jobs import ingest, training
from hearthwalk.plans import lists, models, storage
from hearthwalk.sources.tables import Tables
from tests.builders import (
    CONFIG,
    YESTERDAY,
    booking,
    click,
    model,
    search,
    session,
    view,
    write_tables,
)
from tests.comparison import assert_rows


def january(day):
    return date(2024, 1, day)


def lines(file_name, *texts):
    return [(file_name, line_number, text) for line_number, text in enumerate(texts, 1)]


def make_catalog_rows(*items, country="NL", day=YESTERDAY):
    return [(item, country, day) for item in items]


def test_import_predictions_keeps_valid_lines_and_records_rejection_reasons(
    spark, tmp_path
):
    header = "prediction,clientId,product_id"
    # All lines except the first are intentionally invalid.
    body = [
        '5e-1,1.10,"a,b"',
        header,
        "0.5,,a",
        '"0,5",u,a',
        "1.5,u,a",
        "0.5,u",
        '0.5,u",a',
    ]
    inbox = lines("predictions_1", header, *body) + lines("audience_1", header, body[0])
    tables = Tables(spark, write_tables(tmp_path, inbox_lines=inbox))
    result_df = ingest.import_predictions(tables.inbox_lines(), f"{tmp_path}/out")

    reasons = ["header", "no_id", "bad_value", "bad_value", "malformed", "malformed"]
    rejected_rows = [
        ("predictions_1", n, reason, None, None, None)
        for n, reason in enumerate(reasons, 3)
    ]
    assert_rows(
        result_df, [("predictions_1", 2, "ok", "1.10", "a,b", 0.5), *rejected_rows]
    )
    assert_rows(
        Tables(spark, f"{tmp_path}/out").propensity_feed(), [("1.10", "a,b", 0.5)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_prediction_lines")
    assert_rows(
        rejected_df, [(*line, reason) for line, reason in zip(inbox[2:], reasons)]
    )


def test_audience_files_merge_by_column_name(spark, tmp_path):
    inbox = [
        *lines(
            "audience_1",
            "clientId,last_date",
            "a,2024-01-02",
            "b,",
            "c,2024-01-09",
            ",2024",
        ),
        *lines("audience_2", "last_date,x,clientId", "9 Jan,,a", "2024-01-09,, c"),
        *lines("audience_3", "clientId", "d"),
    ]
    tables = Tables(spark, write_tables(tmp_path, inbox_lines=inbox))
    assert_rows(
        ingest.import_audience(tables.inbox_lines(), f"{tmp_path}/out"),
        [("a", "9 Jan", 2, 1), (" c", "2024-01-09", 1, 2), ("c", "2024-01-09", 1, 3)]
        + [("b", None, 1, 4)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_audience_lines"),
        [("audience_1", 5, ",2024", "no_id"), ("audience_3", 2, "d", "malformed")],
    )


def test_archived_lists_are_migrated_upserted_and_compared_for_churn(spark, tmp_path):
    invalid_rows = [("u", "['z', 'z']"), ("v", "['a', 'b"), ("v", "[]"), ("v", None)]
    pushed_lists = [
        ("u", "['a', '007', 'c']", january(20)),
        ("u", "['a']", january(28)),
        ("u", "['c', 'a', 'd']", january(28)),
        ("u", "['e']", january(29)),
        *((*row, january(29)) for row in invalid_rows),
    ]
    data_dir = write_tables(tmp_path, pushed_lists=pushed_lists)
    assert_rows(
        ingest.migrate_archive(
            Tables(spark, data_dir).pushed_lists(), f"{tmp_path}/out"
        ),
        [("u", january(20), ["a", "007", "c"]), ("u", january(28), ["c", "a", "d"])]
        + [("u", january(29), ["e"])],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_lists")
    assert_rows(rejected_df.select("client_id", "list_text"), invalid_rows)
    serving_df = storage.upsert_serving_lists(spark, data_dir)
    assert_rows(serving_df, [("u", january(29), ["e"], january(20))])
    assert_rows(
        lists.list_churn(spark, data_dir).drop("client_id"),
        [
            (january(28), january(20), 2, 1, 1, 1.5),
            (january(29), january(28), 0, 1, 3, None),
        ],
    )


def test_stale_lists_are_shortened_or_withdrawn(spark, tmp_path):
    homes = [f"h{n}" for n in range(10)]
    lists_by_client = {
        "same": homes,
        "shorter": ["gone", *homes],
        "short": ["gone", *homes[1:]],
    }
    data_dir = write_tables(
        tmp_path,
        pushed_lists=[
            (client, repr(items), january(29))
            for client, items in lists_by_client.items()
        ],
        catalog_main=make_catalog_rows(*homes, day=january(31))
        + make_catalog_rows("gone"),
    )
    assert_rows(
        lists.repair_stale_lists(spark, data_dir).drop("list_date"),
        [("same", "unchanged", 0, homes), ("shorter", "shortened", 1, homes)]
        + [("short", "withdrawn", 1, [])],
    )


def test_upsert_view_store_ignores_late_arriving_older_views_and_expires_stale_rows(
    spark, tmp_path
):
    sessions = [
        session("u", view("kept", {66: "4"}), start=50, day=january(10)),
        session("u", view("kept", {66: "9"}), start=40, day=january(30)),
        session("u", view("updated", {66: "2"}), start=50, day=january(10), visit=2),
        session("u", view("updated", {66: "4+", 68: "3"}), start=60, day=january(31)),
        session("u", view("expired"), start=99, day=date(2023, 12, 2)),
        session("u", view("expired"), start=10, day=january(29)),
    ]
    assert_rows(
        storage.upsert_view_store(spark, write_tables(tmp_path, web_sessions=sessions)),
        [
            ("u", "kept", january(10), 50, 4, 0, 0, 0, 0, 0),
            ("u", "updated", january(31), 60, 0, 3, 0, 0, 0, 0),
        ],
    )


# Clicks are one hour before the anchor time, so each scores floor(1000 * 0.94 ** (1 / 24)) = 997.
SMALL_SITE_TABLES = {
    "web_sessions": [
        session("9", click("a", "b"), booking("a", "c")),
        session("10", click("a", "A", "old")),
        session("1.10", click("old")),
    ],
    "catalog_main": make_catalog_rows("a", "b")
    + make_catalog_rows("old", day=january(27)),
    "catalog_partner": make_catalog_rows("a", "a")
    + make_catalog_rows("c")
    + make_catalog_rows("c", country="nl"),
    "push_audience": [
        ("9", "2024-01-05"),
        ("9", None),
        ("1.10", "2024-01-05"),
        ("x", None),
    ],
    "propensity_feed": [("9", "b", 0.5), ("9", "b", 0.1), ("9", "a", 7.0)],
}


def test_viewed_homes_rank_by_prediction_and_then_by_id(spark, tmp_path):
    stars = {"b": "1", "c": "5", "a": "1"}
    views = [view(item, {68: stars[item]}, number=n) for n, item in enumerate(stars)]
    tables = {
        "web_sessions": [session("u", *views)],
        "model_nodes": model((1, 3, 0.0, 1.0)),
    }
    ranked_df = models.score_all_viewers(spark, write_tables(tmp_path, **tables))
    assert_rows(
        ranked_df.select("item_id", "item_rank"), [("c", 1), ("a", 2), ("b", 3)]
    )


def test_training_reports_holdout_metrics_for_trained_and_supplied_models(
    spark, tmp_path
):
    hits = [
        view("plain", {68: "1"}),
        view("grand", {68: "5"}, number=2),
        booking("grand"),
    ]
    sessions = [session(f"u{n}", *hits) for n in range(10)]
    tables = Tables(
        spark, write_tables(tmp_path, web_sessions=sessions, model_nodes=model(0.0))
    )
    training.run_training(tables, CONFIG, f"{tmp_path}/out", trees=2)
    report_df = spark.read.parquet(f"{tmp_path}/out/held_out_quality")
    assert_rows(
        report_df.select("model", "pairs", "bookings", "auc"),
        [("trained", 4, 2, 1.0), ("supplied", 4, 2, 0.5)],
    )


def test_point_in_time_features_exclude_data_exported_after_as_of_date(spark, tmp_path):
    sessions = [
        session("u", view("too old"), day=january(7)),
        session("u", view("a"), search({13: "2"}, number=2), day=january(8)),
        session(
            "u", search({13: "6"}), booking("a", "unseen"), start=2000, day=january(10)
        ),
    ]
    tables = Tables(spark, write_tables(tmp_path, web_sessions=sessions))
    output_dir = f"{tmp_path}/out"
    training.write_features_as_of(tables, [january(9), january(10)], 2, 1, output_dir)
    rerun_df = training.write_features_as_of(tables, [january(10)], 3, 1, output_dir)
    columns = ["as_of", "item_id", "pax", "booked_before", "booked_next"]
    expected = [(january(9), "a", 2, 0, 1), (january(10), "a", 6, 1, 0)]
    assert_rows(rerun_df.select(columns), expected[1:])
    assert_rows(
        spark.read.parquet(f"{output_dir}/features_as_of").select(columns), expected
    )
