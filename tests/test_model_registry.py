"""Tests for model promotion and rollback, using single-leaf models with closed-form losses."""

import json
from math import log

import pytest

from hearthwalk.cli import main
from hearthwalk.jobs.model_registry import ModelRegistry, NoServingModelError
from hearthwalk.models.trees import score_propensity
from hearthwalk.operators.features import FEATURES
from hearthwalk.sources import files
from tests.builders import booking, make_df, session, view, write_tables
from tests.comparison import assert_rows

TALLIES_SCHEMA = "pairs bigint, bookings bigint, " + ", ".join(
    f"{name} int" for name in FEATURES
)
# One pair in four is booked, so the optimal base score is 0.25.
QUARTER_BOOKED_ROWS = [(4, 1, *[0] * 10)]


def write_constant_model(folder):
    (folder / "model.json").write_text(json.dumps([{"nodeid": 0, "leaf": 0}]))
    return str(folder / "model.json")


def score_with_served_model(spark, folder):
    model = ModelRegistry(spark, str(folder)).serving_model()
    return pytest.approx(
        score_propensity(
            make_df(spark, QUARTER_BOOKED_ROWS, TALLIES_SCHEMA), model
        ).first()[-1]
    )


def test_promotes_only_better_versions_and_rolls_back_in_reverse_order(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    validation_df = make_df(spark, QUARTER_BOOKED_ROWS, TALLIES_SCHEMA)
    with pytest.raises(NoServingModelError):
        registry.serving_model()
    assert registry.roll_back().serving_version is None

    base_scores = [0.5, 0.4, 0.9, 0.4 - 1e-12, 0.25]
    decisions = [
        registry.offer(write_constant_model(tmp_path), validation_df, score)
        for score in base_scores
    ]
    assert [decision.serving_version for decision in decisions] == [1, 2, 2, 2, 5]
    expected_losses = [-(log(score) + 3 * log(1 - score)) / 4 for score in base_scores]
    assert [decision.log_loss for decision in decisions] == pytest.approx(
        expected_losses
    )
    assert score_with_served_model(spark, tmp_path) == 0.25

    for version, score in [(2, 0.4), (1, 0.5), (1, 0.5)]:
        assert (registry.roll_back().serving_version, score) == (
            version,
            score_with_served_model(spark, tmp_path),
        )
    action_initials = [row.action[0] for row in sorted(registry.decisions().collect())]
    assert "".join(action_initials) == "rppddprrr"


def test_reevaluates_serving_version_and_keeps_it_on_empty_validation_data(
    spark, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    model_path = write_constant_model(tmp_path)
    empty_df = make_df(spark, [], TALLIES_SCHEMA)
    validation_df = make_df(spark, QUARTER_BOOKED_ROWS, TALLIES_SCHEMA)
    assert [registry.offer(model_path, empty_df).serving_version for _ in range(2)] == [
        1,
        1,
    ]
    decision = registry.offer(model_path, validation_df, 0.3)
    assert (decision.serving_version, decision.serving_loss) == (
        3,
        pytest.approx(log(2)),
    )


@pytest.mark.parametrize("base", [0, 1, -0.5, float("nan")])
def test_rejects_invalid_base_score_before_writing(spark, tmp_path, base):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    with pytest.raises(ValueError, match="base score"):
        registry.offer(
            write_constant_model(tmp_path),
            make_df(spark, QUARTER_BOOKED_ROWS, TALLIES_SCHEMA),
            base,
        )
    assert not (tmp_path / "models").exists()


def test_interrupted_promotion_keeps_previous_serving_version(
    spark, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    validation_df = make_df(spark, QUARTER_BOOKED_ROWS, TALLIES_SCHEMA)
    registry.offer(write_constant_model(tmp_path), validation_df, 0.6)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        registry.offer(write_constant_model(tmp_path), validation_df, 0.3)
    assert score_with_served_model(spark, tmp_path) == 0.6
    assert (
        registry.offer(
            write_constant_model(tmp_path), validation_df, 0.2
        ).serving_version
        == 2
    )
    assert score_with_served_model(spark, tmp_path) == 0.2
