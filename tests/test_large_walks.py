"""Tests for random walks on graphs that are too large for a single broadcast."""

from dataclasses import replace
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pytest
from pyarrow.dataset import dataset
from hearthwalk.operators import walks, waves
from hearthwalk.operators.features import feature_pages, keep_bookers
from hearthwalk.operators.graph import WeightAxis
from hearthwalk.operators.joins import BROADCAST_LIMIT
from hearthwalk.operators.recommend import recommend, walk_starts
from hearthwalk.operators.waves import ROWS_PER_WAVE_KEY, run_in_waves
from hearthwalk.plans import named_queries
from hearthwalk.sources.scratch import new_scratch_path, scope, stage
from hearthwalk.sources.tables import Tables, create_literal_df
from tests.builders import CONFIG, click, edges, model, session, view, write_tables
from tests.comparison import assert_rows, executed_plan, new_isolated_session

CLIENTS = [f"u{n}" for n in range(8)]
SHORT_WALK_CONFIG = replace(CONFIG, walk_steps=5, top_k=4, min_items=2)
NUM_WALKERS = len(CLIENTS) * SHORT_WALK_CONFIG.walks_per_client
CHAIN_SCORES = {
    (client, f"i{n + k}"): 1000 + k
    for n, client in enumerate(CLIENTS)
    for k in range(5)
}


def write_site_tables(folder):
    rng = Random(0)
    item_ids = [f"i{n}" for n in range(12)]
    days = [CONFIG.days_ago(1), CONFIG.days_ago(2)]
    return write_tables(
        folder,
        web_sessions=[
            session(client, click(*rng.sample(item_ids, 3)), day=day)
            for client in CLIENTS
            for day in days
        ],
        catalog_main=[(item_id, "NL", day) for item_id in item_ids for day in days],
        push_audience=[(client, None) for client in CLIENTS],
        model_nodes=model(0.0),
    )


def assert_walkers_not_persisted(spark, tmp_path, query_name):
    """Assert that a two-wave run matches the default run and leaves no per-walker staged table."""
    query = named_queries()[query_name]
    folder = write_site_tables(tmp_path)
    two_wave_spark = new_isolated_session(
        spark, {BROADCAST_LIMIT: 0, ROWS_PER_WAVE_KEY: NUM_WALKERS // 2}
    )
    with scope(two_wave_spark):
        rows = query(two_wave_spark, folder, SHORT_WALK_CONFIG).collect()
        scratch_dir = Path(
            new_scratch_path(two_wave_spark, "unused").removeprefix("file:")
        ).parent
        max_staged_rows = max(
            dataset(table).count_rows() for table in scratch_dir.glob("staged-*")
        )
    assert rows and max_staged_rows <= NUM_WALKERS // 8
    assert_rows(query(spark, folder, SHORT_WALK_CONFIG), rows)


def list_shuffle_files(spark):
    """Return the shuffle data files of all Spark sessions.

    Tests that call this must request the ``configure`` fixture so they run in isolation.
    """
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def assert_no_new_shuffle_files(spark, files_before):
    """Assert that no new shuffle files remain, allowing time for Spark's asynchronous cleanup."""
    deadline = monotonic() + 2
    while list_shuffle_files(spark) - files_before and monotonic() < deadline:
        sleep(0.05)
    assert not list_shuffle_files(spark) - files_before


def assert_only_lists_persisted(spark, tmp_path, query_name):
    """Assert that the walks leave only recommendations on disk, with no graph or shuffle files."""
    folder = write_site_tables(tmp_path)
    files_before = list_shuffle_files(spark)
    with scope(spark):
        recommendations_df = named_queries()[query_name](
            spark, folder, SHORT_WALK_CONFIG
        )
        assert_no_new_shuffle_files(spark, files_before)
        scratch_dir = Path(
            new_scratch_path(spark, "unused").removeprefix("file:")
        ).parent
        assert [dataset(table).count_rows() for table in scratch_dir.iterdir()] == [
            recommendations_df.count()
        ]
        assert recommendations_df.count() == len(CLIENTS) * SHORT_WALK_CONFIG.top_k


@pytest.mark.parametrize("heaviest", [50_000, 2**40])
def test_paged_broadcast_avoids_walker_shuffle_and_matches_default_walks(
    spark, heaviest
):
    rng = Random(1)
    config = replace(CONFIG, walks_per_client=30, walk_steps=2)
    pairs = [(f"u{n % 150}", f"i{int(60 * rng.random() ** 3)}") for n in range(900)]
    scores = {
        pair: rng.choice([0, 1, 2, 900, 1000] * 20 + [heaviest]) for pair in pairs
    }

    def run_walks(spark_session):
        edges_df = edges(spark_session, scores)
        return walks.random_walks(
            WeightAxis.of(edges_df), walk_starts(edges_df, None), config
        )

    paged_df = run_walks(
        new_isolated_session(spark, {BROADCAST_LIMIT: 70 * len(scores)})
    )
    assert executed_plan(paged_df).count("BroadcastHashJoin [slot") == 3
    assert_rows(paged_df, run_walks(spark).collect())


def test_run_in_waves_cleans_up_shuffle_files(spark, configure):
    configure("spark.sql.shuffle.partitions", 2)
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def count_by_id(wave_df):
        return stage(wave_df.repartition(3)).groupBy("id").count()

    files_before = get_shuffle_files()
    ids_df = stage(spark.range(50))
    assert_rows(run_in_waves(ids_df, "id", 3, count_by_id), [(n, 1) for n in range(50)])
    assert get_shuffle_files() <= files_before
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_visit_counts_are_pruned_by_rank_before_exclusion_join_shuffle(spark, large):
    def build_recommendations(spark_session):
        edges_df = edges(spark_session, CHAIN_SCORES)
        seen_df = edges_df.select("client_id", "item_id").filter("client_id != 'u3'")
        return recommend(
            edges_df,
            None,
            SHORT_WALK_CONFIG,
            exclude=seen_df.union(seen_df.filter("item_id = 'i4'")),
        )

    shuffled_df = build_recommendations(large)
    anti_join_subplan = executed_plan(shuffled_df).split("LeftAnti")[1]
    assert "row_number()" in anti_join_subplan.split("Exchange")[1]
    assert_rows(shuffled_df, build_recommendations(spark).collect())


def test_walkers_are_shuffled_only_for_countries_over_broadcast_limit(
    spark, monkeypatch
):
    edge_counts = {"A": 5, "B": 100, "C": 400, "D": 100, "E": 100}
    config = replace(SHORT_WALK_CONFIG, walk_steps=2)
    scores = {
        (f"{c}u{n % 19}", f"{c}i{n % 23}"): 900 + n
        for c in edge_counts
        for n in range(edge_counts[c])
    }
    shuffle_flags, original_walk = [], walks._walk

    def build_recommendations(spark_session):
        edges_df = edges(spark_session, scores)
        return recommend(
            edges_df.withColumn("country", edges_df.client_id.substr(1, 1)),
            None,
            config,
        )

    def walk_spy(slots, *args):
        shuffle_flags.append(slots.shuffled)
        return original_walk(slots, *args)

    expected = build_recommendations(spark).collect()
    monkeypatch.setattr(walks, "_walk", walk_spy)
    assert_rows(
        build_recommendations(new_isolated_session(spark, {BROADCAST_LIMIT: 7000})),
        expected,
    )
    assert shuffle_flags == [False, True, False, False]


def test_wave_size_accounts_for_all_walker_shuffles(spark, large, monkeypatch):
    config = replace(SHORT_WALK_CONFIG, walk_steps=4)
    wave_sizes = []
    original_walk = walks._walk

    def walk_spy(slots, origins_df, *args):
        wave_sizes.append(origins_df.count())
        return original_walk(slots, origins_df, *args)

    expected = recommend(edges(spark, CHAIN_SCORES), None, config).collect()
    # The row budget fits four copies of all walkers, but seven hops shuffle seven copies.
    rows_per_task = 4 * NUM_WALKERS // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(waves, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(walks, "_walk", walk_spy)
    assert_rows(recommend(edges(large, CHAIN_SCORES), None, config), expected)
    assert len(wave_sizes) == 2 and sum(wave_sizes) == len(CLIENTS)


def test_keep_bookers_does_not_shuffle_pages_for_small_bookings_table(
    spark, large, tmp_path
):
    folder = write_tables(
        tmp_path, web_sessions=[session(client, view("i1")) for client in CLIENTS]
    )

    def get_booker_pages(spark_session):
        pages_df = stage(feature_pages(Tables(spark_session, folder).sessions()))
        bookings = [("u1", "i1"), ("u2", "i2"), (None, "i1")]
        return keep_bookers(
            pages_df,
            create_literal_df(
                spark_session, bookings, "client_id string, item_id string"
            ),
        )

    assert "Exchange hashpartitioning" not in executed_plan(
        get_booker_pages(new_isolated_session(spark, {}))
    )
    for spark_session in (spark, large):
        assert_rows(
            get_booker_pages(spark_session).select("client_id", "product_id"),
            [("u1", "i1")],
        )
