"""Test clicks, features and edge scores with hand-computed values, independent of the SQL."""

from datetime import date

import pytest

from hearthwalk.operators import (
    affinity,
    catalog,
    clickstream,
    conversion,
    features,
    pages,
)
from tests.builders import (
    CONFIG,
    DAY,
    YESTERDAY,
    booking,
    click,
    make_df,
    search,
    session,
    sessions,
    view,
)
from tests.comparison import assert_rows

CLICKS_SCHEMA = "client_id string, hit_sec bigint, item_id string, country string"
PREDICTIONS_SCHEMA = "client_id string, item_id string, prediction double"
SNAPSHOTS_SCHEMA = (
    "catalog_name string, snapshot_date date, item_id string, country string"
)


def test_deduplicates_clicks_within_same_second(spark):
    hits = [click("a", None, time_ms=ms) for ms in (100, 900, 1000, None)] + [
        None,
        booking("b"),
    ]
    sessions_df = sessions(
        spark, session("u", *hits), session("u", *hits), session(None, *hits)
    )
    assert_rows(
        clickstream.distinct_clicks(sessions_df), [("u", 1000, "a"), ("u", 1001, "a")]
    )


def test_attach_country_emits_row_per_country_and_drops_unmatched_items(spark):
    listings = [
        ("main", "a", "NL"),
        ("main", "b", "NL"),
        ("partner", "a", "NL"),
        ("partner", "b", "FR"),
    ]
    snapshots_df = make_df(
        spark, [(name, YESTERDAY, *rest) for name, *rest in listings], SNAPSHOTS_SCHEMA
    )
    clicks_df = make_df(spark, [("a",), ("b",), ("c",)], "item_id string")
    joined_df = catalog.attach_country(clicks_df, catalog.union_catalogs(snapshots_df))
    assert_rows(joined_df, [("a", "NL"), ("b", "NL"), ("b", "FR")])


def test_listing_period_ends_on_missing_row_but_not_on_missing_snapshot(spark):
    dates = {day: date(2024, 1, day) for day in (1, 3, 4, 5)}
    rows = [
        ("main", snapshot_date, "a", None if day == 4 else "NL")
        for day, snapshot_date in dates.items()
    ]
    assert_rows(
        catalog.listing_periods(make_df(spark, rows, SNAPSHOTS_SCHEMA)),
        [
            ("main", "a", "NL", dates[1], dates[4], 2),
            ("main", "a", "NL", dates[5], None, 1),
        ],
    )


def test_duplicate_views_merge_to_lexicographic_max(spark):
    duplicates = [
        session("u", view("a", {66: pax, 68: stars}))
        for pax, stars in [("9", None), ("10", "3")]
    ]
    merged_df = pages.pivot_item_dimensions(sessions(spark, *duplicates))
    assert_rows(
        merged_df.select("product_pax", "product_bedrooms", "product_stars"),
        [("9", None, "3")],
    )


def test_latest_search_orders_by_session_then_hit_number_without_forward_fill(spark):
    sessions_df = sessions(
        spark,
        session("u", search({13: "1", 29: "1"}, number=9, time_ms=10**9), start=100),
        session(
            "u",
            search({13: "2", 29: "2"}, number=1),
            search({13: "3"}, number=2),
            start=200,
        ),
        session("u", search({27: "whirlpool"}, number=2), start=200),
    )
    latest_df = features.latest_search(
        features.searches(features.feature_hits(sessions_df))
    )
    assert_rows(
        features.search_features(latest_df).select(*features.SEARCH_FEATURES),
        [(3, 0, 0, 1)],
    )


def test_booker_label_requires_booking_a_viewed_item(spark):
    sessions_df = sessions(
        spark,
        session("u1", view("a"), view("b", number=2), booking("a")),
        session(
            "u2",
            view("a"),
            view("Not Applicable", number=2),
            booking("c", "Not Applicable"),
        ),
        session("u3", view("a")),
    )
    labeled_df = features.label_features(
        features.feature_pages(sessions_df), clickstream.distinct_bookings(sessions_df)
    )
    assert_rows(
        labeled_df.select("client_id", "item_id", "booking_flag", "booker"),
        [
            ("u1", "a", 1, True),
            ("u1", "b", 0, True),
            ("u2", "a", 0, False),
            ("u3", "a", 0, False),
        ],
    )


def test_as_of_join_matches_latest_search_at_or_before_view_second(large):
    views = [view("a", time_ms=1000 * second, number=second) for second in range(40)]
    searches = [
        search({13: str(second)}, time_ms=1000 * second + 999) for second in (3, 38)
    ]
    joined_df = features.attach_search_as_of(
        features.feature_pages(sessions(large, session("u", *views, *searches)))
    )
    actual_pax = [row.pax for row in joined_df.orderBy("view_sec").collect()]
    assert actual_pax == [None] * 3 + [3] * 35 + [38] * 2


@pytest.mark.parametrize(
    "feed, score", [([], 1935), ([0.5, 0.1, 1.5, float("nan"), None], 2385)]
)
def test_scores_are_rounded_down_once_after_blending(spark, feed, score):
    clicks_df = make_df(
        spark, [("u", 0, "a", "NL"), ("u", DAY, "a", "NL")], CLICKS_SCHEMA
    )
    predictions_df = make_df(
        spark,
        [("u", "a", value) for value in feed] + [("u", "b", 1.0)],
        PREDICTIONS_SCHEMA,
    )
    (edge,) = affinity.score_edges(clicks_df, predictions_df, CONFIG).collect()
    assert (edge.affinity, edge.score) == (
        pytest.approx(0.997425 + 0.937580, abs=1e-6),
        score,
    )


def test_dominant_country_breaks_ties_alphabetically(spark):
    rows = [("u", "NL", 1.0 + 1e-12), ("u", "BE", 1.0), ("u", "AT", 0.5)]
    country_affinity_df = make_df(
        spark, rows, "client_id string, country string, affinity double"
    )
    assert_rows(affinity.dominant_country(country_affinity_df), [("u", "BE", 1.0, 3)])


def test_decay_sums_handle_extreme_clock_skew(spark):
    seconds = [-5, 0, 1_700_000_000 - 300 * DAY, 1_700_000_000 - DAY, 1_700_000_000]
    clicks_df = make_df(
        spark, [("u", second, "a", "NL") for second in seconds], CLICKS_SCHEMA
    )
    sums_df = affinity.decay_sums(clicks_df, ["client_id"], CONFIG)
    expected_affinity = sum(
        0.94 ** ((seconds[-1] + 3600 - second) / DAY) for second in seconds
    )
    assert_rows(
        affinity.affinity_from_sums(sums_df, ["client_id"], CONFIG),
        [("u", 5, seconds[-1], expected_affinity)],
    )


def test_funnel_counts_only_steps_completed_in_order(spark):
    def make_session(client_id, sequence):
        hit_builders = {
            "s": search,
            "v": lambda **kwargs: view("a", **kwargs),
            "b": booking,
        }
        return session(
            client_id,
            *[hit_builders[step](number=n) for n, step in enumerate(sequence)],
        )

    sessions_df = sessions(
        spark,
        *[
            make_session(sequence, sequence)
            for sequence in ("svb", "vsbv", "sbv", "vs", "vb", "")
        ],
    )
    assert_rows(conversion.funnel(sessions_df), [(YESTERDAY, 6, 4, 3, 1)])
