"""Tests for importing boosted tree models from JSON."""

import json
import math

import pytest

from hearthwalk.jobs.training import import_model
from hearthwalk.models.tree_files import InvalidModel
from hearthwalk.models.trees import compute_node_stats, score_propensity
from hearthwalk.operators.features import FEATURES
from hearthwalk.sources import schemas
from tests.builders import make_df, model
from tests.comparison import assert_rows, executed_plan

TALLIES_SCHEMA = "pairs bigint, " + ", ".join(f"{name} int" for name in FEATURES)


def leaf(node_id, value=0.0):
    return {"nodeid": node_id, "leaf": value, "cover": 7}


def split(node_id, feature, threshold, yes_child, no_child):
    node = {
        "nodeid": node_id,
        "split": feature,
        "split_condition": threshold,
        "missing": 1,
    }
    return node | {
        "yes": yes_child["nodeid"],
        "no": no_child["nodeid"],
        "children": [no_child, yes_child],
    }


def imported(spark, folder, model_json, **options):
    (folder / "model.json").write_text(model_json)
    return import_model(
        spark, str(folder / "model.json"), str(folder / "model"), **options
    )


@pytest.mark.parametrize("engine", ["broadcast", "shuffled"])
def test_imported_model_scores_match_equivalent_node_table(engines, engine, tmp_path):
    spark = engines[engine]
    pax_split = split(2, "product_pax", 6, leaf(3, 0.1 + 0.2), leaf(4, 1e-300))
    trees = [split(0, "product_stars", 2.5, leaf(1, -0.6), pax_split), leaf(0, 1)]
    nodes_df = imported(spark, tmp_path, json.dumps(trees, indent=2))
    reference_df = make_df(
        spark, model((1, 2.5, -0.6, (0, 6, 0.1 + 0.2, 1e-300)), 1), schemas.MODEL_NODES
    )
    features_df = make_df(
        spark, [(n, 2 * n, n + 1, *[0] * 8) for n in (1, 2, 3)], TALLIES_SCHEMA
    )
    assert_rows(
        score_propensity(features_df, nodes_df),
        score_propensity(features_df, reference_df),
    )
    node_stats_df = (
        compute_node_stats(features_df, nodes_df)
        .orderBy("node_id")
        .select("node_value", "pairs")
    )
    assert node_stats_df.collect() == [
        (2.5, 6),
        (-0.6, 1),
        (6, 5),
        (0.1 + 0.2, 2),
        (1e-300, 3),
        (1, 6),
    ]


@pytest.mark.parametrize(
    "trees, reason",
    [
        (
            [split(0, "price", 1, leaf(1), leaf(2))],
            "tree 0, node 0: unknown feature price",
        ),
        ([split(0, "pax", 1, leaf(1), leaf(2)) | {"no": 5}], "a child is missing"),
        (
            [split(0, "pax", 1, leaf(1), leaf(2)) | {"children": None}],
            "a child is missing",
        ),
        (
            [leaf(0), split(0, "pax", 1, leaf(1), leaf(0))],
            "tree 1: the nodeid 0 is repeated",
        ),
        ([{"nodeid": 0}], "no finite leaf"),
        ([leaf(0, float("nan"))], "no finite leaf"),
        ([leaf("0"), 5], "no usable nodeid"),
        ({"trees": []}, "not a JSON array"),
    ],
)
def test_rejects_invalid_model_with_reason(spark, tmp_path, trees, reason):
    with pytest.raises(InvalidModel, match=reason):
        imported(spark, tmp_path, json.dumps(trees))
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize(
    "text", ["", '[{"nodeid": 0, "leaf": 1}', '[{"a": 0}}]', '[{"a": "}]']
)
def test_rejects_truncated_or_malformed_json(spark, tmp_path, text):
    with pytest.raises(InvalidModel, match="not a JSON array"):
        imported(spark, tmp_path, text)


@pytest.mark.parametrize("depth", [600, 20_000])
def test_deep_tree_is_imported_and_scored_without_shuffle(spark, tmp_path, depth):
    level_fragments = [
        json.dumps(
            split(2 * n, "pax", n, leaf(2 * n + 1), leaf(2 * n + 2)) | {"note": '{"[\\'}
        ).split(json.dumps(leaf(2 * n + 2)))
        for n in range(depth)
    ]
    prefixes, suffixes = zip(*level_fragments)
    model_json = "".join(
        ["[", *prefixes, json.dumps(leaf(2 * depth, 7)), *suffixes[::-1], "]"]
    )
    nodes_df = imported(spark, tmp_path, model_json)
    assert nodes_df.count() == 2 * depth + 1
    assert max(nodes_df.collect()) == (2 * depth, 0, depth, -1, 7, 2 * depth, 2 * depth)

    # Each row reaches the leaf of the first split with a threshold above its pax, or the last leaf.
    features_df = make_df(
        spark, [(1, *[-1] * 10), (2, *[299] * 10), (4, *[depth] * 10)], TALLIES_SCHEMA
    )
    scored_df = score_propensity(features_df, nodes_df)
    last_leaf_prediction = 1 / (1 + math.exp(-7))
    assert_rows(
        scored_df.select("pairs", "prediction"),
        [(1, 0.5), (2, 0.5), (4, last_leaf_prediction)],
    )
    assert "Exchange" not in executed_plan(scored_df)
    node_stats = {
        row.node_id: row for row in compute_node_stats(features_df, nodes_df).collect()
    }
    expected_path_counts = {
        2 * n: 4 + 2 * (n <= 300) + (n == 0) for n in range(depth + 1)
    }
    actual_counts = {
        node_id: row.pairs for node_id, row in node_stats.items() if row.pairs
    }
    assert actual_counts == expected_path_counts | {1: 1, 601: 2}
    assert node_stats[0].mean_prediction == pytest.approx(
        (3 * 0.5 + 4 * last_leaf_prediction) / 7
    )
    assert node_stats[3].mean_prediction is None


def test_base_score_sets_initial_prediction(spark, tmp_path):
    trees = [split(0, "pax", 1, leaf(1), leaf(2, math.log(8)))]
    nodes_df = imported(spark, tmp_path, json.dumps(trees), base_score=0.2)
    features_df = make_df(spark, [(n, *[n] * 10) for n in (0, 1)], TALLIES_SCHEMA)
    scored_df = score_propensity(features_df, nodes_df).select("pax", "prediction")
    assert_rows(scored_df, [(0, 0.2), (1, 2 / 3)])
