"""Booking model registry: versioning, promotion and rollback of the serving model."""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, max_by

from hearthwalk.jobs.training import load_model, save_model
from hearthwalk.models.evaluation import log_loss
from hearthwalk.models.tree_files import read_trees
from hearthwalk.models.trees import (
    NEUTRAL_BASE_SCORE,
    score_propensity,
    with_base_score,
)
from hearthwalk.sources.merge_table import MergeTable
from hearthwalk.sources.tables import create_literal_df

log = logging.getLogger(__name__)

# Round losses before comparing them, so floating-point summation order cannot trigger a promotion.
LOSS_DECIMALS = 9

_DECISION_SCHEMA = (
    "number int, action string, version int, trees string, base_score double,"
    " log_loss double, serving_loss double, succession array<int>"
)


class NoServingModelError(LookupError):
    """Raised when no model version has been registered yet."""


class RegistryDecision(NamedTuple):
    """A decision log entry. ``action`` is ``promoted``, ``declined`` or ``rolled back``.

    An entry for a candidate model records its ``version``, the relative path of its ``trees``, its
    loss, and the loss of the version serving at the time. ``succession`` is the rollback stack of
    promoted versions; its last element is the serving version after this decision.
    """

    number: int
    action: str
    version: int | None
    trees: str | None
    base_score: float | None
    log_loss: float | None
    serving_loss: float | None
    succession: list[int]

    @property
    def serving_version(self) -> int | None:
        """The serving version after this decision."""
        return self.succession[-1] if self.succession else None


class ModelRegistry:
    """Stores model versions and a decision log under ``path``. Supports one writer at a time.

    Trees are written first and are immutable. A decision takes effect atomically when its log entry
    is committed, so an interrupted write leaves the previous version serving.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._folder = spark, path
        self._record = MergeTable(spark, f"{path}/decisions", _DECISION_SCHEMA)

    def decisions(self) -> DataFrame:
        """Return the decision log, with one row per ``RegistryDecision``."""
        return self._record.read()

    def serving_model(self) -> DataFrame:
        """Return the serving model's node table, including its base score."""
        if not (version_stack := self._state()[2]):
            raise NoServingModelError(f"no model has been offered to {self._folder}")
        return self._model(version_stack[-1])

    def offer(
        self,
        json_file: str,
        feature_counts: DataFrame,
        base_score: float = NEUTRAL_BASE_SCORE,
    ) -> RegistryDecision:
        """Register the trees in ``json_file`` as a new version and promote it if log loss improves.

        The candidate and the serving version are both evaluated on ``feature_counts``, the staged
        ``count_by_features`` output for labelled rows. The first version is always promoted; later
        versions are declined if there are no rows to evaluate on.
        """
        trees = read_trees(self._spark, json_file)
        loss = log_loss(
            score_propensity(feature_counts, with_base_score(trees, base_score))
        )
        n_decisions, n_versions, version_stack = self._state()
        version = n_versions + 1
        serving_loss = None
        should_promote = True
        if version_stack:
            serving_loss = log_loss(
                score_propensity(feature_counts, self._model(version_stack[-1]))
            )
            should_promote = loss is not None and (
                round(loss, LOSS_DECIMALS) < round(serving_loss, LOSS_DECIMALS)
            )
        model_dir = f"versions/{version}-{uuid.uuid4().hex[:12]}"
        save_model(trees, f"{self._folder}/{model_dir}")
        action, new_stack = (
            ("promoted", [*version_stack, version])
            if should_promote
            else ("declined", version_stack)
        )
        return self._decide(
            RegistryDecision(
                n_decisions + 1,
                action,
                version,
                model_dir,
                base_score,
                loss,
                serving_loss,
                new_stack,
            )
        )

    def roll_back(self) -> RegistryDecision:
        """Restore the previous serving version. If there is none, the first one keeps serving."""
        n_decisions, _, version_stack = self._state()
        new_stack = version_stack[:-1] or version_stack
        return self._decide(
            RegistryDecision(n_decisions + 1, "rolled back", *[None] * 5, new_stack)
        )

    def _decide(self, decision: RegistryDecision) -> RegistryDecision:
        self._record.merge(create_literal_df(self._spark, [decision], _DECISION_SCHEMA))
        log.info("%s: %s", self._folder, decision)
        return decision

    def _state(self) -> tuple[int, int, list[int]]:
        """Return the decision count, the version count and the latest rollback stack."""
        latest_stack = coalesce(max_by("succession", "number"), array())
        return self.decisions().agg(count("*"), count("version"), latest_stack).first()

    def _model(self, version: int) -> DataFrame:
        decision = self.decisions().filter(col("version") == version).first()
        trees = load_model(self._spark, f"{self._folder}/{decision.trees}")
        return with_base_score(trees, decision.base_score)
