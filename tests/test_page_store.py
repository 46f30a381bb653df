"""Tests that scoring from stored daily partitions matches a full scan of the feature window."""

from dataclasses import replace

from hearthwalk.config import DateRange
from hearthwalk.jobs.stores import PageStore
from hearthwalk.operators.features import pair_features
from hearthwalk.sources.tables import Tables
from tests.builders import CONFIG, YESTERDAY, booking, session, view, write_tables
from tests.comparison import assert_rows

STARS = 68


def create_page_store(spark, folder, export_name, *session_rows):
    tables = Tables(
        spark, write_tables(folder / export_name, web_sessions=session_rows)
    )
    return PageStore(tables, f"{folder}/pages")


def read_product_stars(store, date_range):
    return pair_features(store.read(date_range)[0]).select(
        "client_id", "item_id", "product_stars"
    )


def test_stored_day_is_reprocessed_only_on_explicit_extract(spark, tmp_path):
    two_days_ago = CONFIG.days_ago(2)
    date_range = DateRange(two_days_ago, YESTERDAY)
    original_session = session(
        "u", view("a", {STARS: "3"}), booking("a", number=2), day=two_days_ago
    )
    create_page_store(spark, tmp_path, "first", original_session).read(date_range)

    corrected_session = session("u", view("a", {STARS: "4"}), day=two_days_ago)
    store = create_page_store(
        spark,
        tmp_path,
        "second",
        corrected_session,
        session("v", view("b", {STARS: "5"})),
    )
    assert_rows(read_product_stars(store, date_range), [("u", "a", 3), ("v", "b", 5)])
    assert_rows(store.read(date_range)[1], [("u", "a")])
    store.extract([two_days_ago])
    assert_rows(read_product_stars(store, date_range), [("u", "a", 4), ("v", "b", 5)])
    assert_rows(store.read(date_range)[1], [])


def test_uses_late_arriving_view_when_latest_view_is_outside_window(spark, tmp_path):
    two_days_ago = CONFIG.days_ago(2)
    latest_session = session("u", view("a", {STARS: "5"}), start=2000, day=two_days_ago)
    late_arriving_session = session("u", view("a", {STARS: "2"}), start=1000)
    store = create_page_store(
        spark, tmp_path, "export", latest_session, late_arriving_session
    )
    assert_rows(
        read_product_stars(store, DateRange(two_days_ago, YESTERDAY)), [("u", "a", 5)]
    )
    assert_rows(read_product_stars(store, DateRange.of(YESTERDAY)), [("u", "a", 2)])


def test_empty_export_returns_no_pages_or_bookings(spark, tmp_path):
    pages_df, bookings_df = create_page_store(spark, tmp_path, "export").read(
        CONFIG.feature_window
    )
    assert pages_df.isEmpty() and bookings_df.isEmpty()
