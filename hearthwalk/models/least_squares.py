"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

The factors of each client or item solve a small linear system with one term per rating. Ratings
are partitioned into blocks by id, and each block receives the opposite-side vectors it needs once.
Spark ML does the same, but keeps all ratings of a hot key (a bot or a popular item) in one block.
This implementation salts hot keys across blocks and merges their partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from hearthwalk.models.vectors import to_lists, to_matrix
from hearthwalk.operators.joins import lookup, task_count
from hearthwalk.sources.scratch import (
    release,
    short_lived_shuffles,
    stage,
    stage_and_measure,
)

_ROWS_PER_BATCH = 2**14
_SOLUTION_SCHEMA = "id bigint, split boolean, features array<float>, sums array<double>"


@dataclass(frozen=True)
class AlsSettings:
    """ALS training settings. Each pair has a weight of ``1 + confidence * rating``.

    An id with more than ``part_ratings`` ratings is split into parts of about that size. This
    affects only where the sums are computed, not their values.
    """

    rank: int = 32
    iterations: int = 8
    regularisation: float = 0.1
    confidence: float = 40.0
    part_ratings: int = 10_000


def fit_factors(
    ratings: DataFrame, settings: AlsSettings, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit client and item factors, each (id, features), on staged (client, item, rating) rows."""
    blocks = task_count(ratings, ratings.count())
    by_item = RatingBlocks(ratings.toDF("other", "id", "rating"), blocks, settings)
    by_client = RatingBlocks(ratings.toDF("id", "other", "rating"), blocks, settings)
    clients = ratings.select(ratings.columns[0]).distinct()
    with short_lived_shuffles(ratings.sparkSession):
        item_factors = by_item.solve(
            stage(initialize_factors(clients, settings.rank, seed))
        )
        for _ in range(settings.iterations - 1):
            item_factors = by_item.solve(by_client.solve(item_factors))
        return by_client.solve(item_factors), item_factors


def initialize_factors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Generate a random ``features`` vector of roughly unit norm for each id."""
    uniform = f"pmod(xxhash64({seed}, id, n), 2001) / 1000 - 1"
    features = f"transform(sequence(1, {rank}), n -> float(({uniform}) * {math.sqrt(3 / rank)}D))"
    return ids.toDF("id").selectExpr("id", f"{features} AS features")


class RatingBlocks:
    """(id, other, rating) rows, assigned once to the blocks in which each ``id`` is solved."""

    def __init__(self, ratings: DataFrame, blocks: int, settings: AlsSettings) -> None:
        parts = ceil(count("*") / settings.part_ratings).alias("parts")
        hot_keys, metrics = stage_and_measure(
            ratings.groupBy("id").agg(parts).filter("parts > 1"), owners=count("*")
        )
        base = f"pmod(xxhash64(id), {blocks})"
        salt = "pmod(xxhash64(other), coalesce(parts, 1))"
        cols = {
            "split": isnotnull("parts"),
            "block": expr(f"({base} + {salt}) % {blocks}"),
        }
        self.ratings = stage(
            lookup(ratings, hot_keys, ["id"], "left").withColumns(cols).drop("parts")
        )
        self._needs = stage(
            self.ratings.groupBy(expr("other AS id")).agg(
                collect_set("block").alias("blocks")
            )
        )
        self._settings = settings
        self._blocks = blocks
        self._any_split = metrics["owners"] > 0
        self._staged: list[DataFrame] = []

    def solve(self, fixed_factors: DataFrame) -> DataFrame:
        """Solve for (id, features) given the other side's factors. Releases the previous result."""
        settings = self._settings
        gram = _compute_gram_matrix(fixed_factors, self._settings.rank)

        def solve_block(ratings: pa.Table, vectors: pa.Table) -> pa.Table:
            return pa.Table.from_batches(_solve_block(ratings, vectors, gram, settings))

        @arrow_udf("array<double>")
        def solve_sums(sums: pa.Array) -> pa.Array:
            return to_lists(
                _solve_normal_equations(
                    to_matrix(sums).reshape(len(sums), len(gram), -1), gram
                )
            )

        required_factors = self._needs.join(fixed_factors, "id")
        replicas = required_factors.selectExpr(
            "explode(blocks) AS block", "id", "features"
        )
        ratings, vectors = (
            df.repartition(self._blocks, "block").groupBy("block")
            for df in (self.ratings, replicas)
        )
        solved = stage(
            ratings.cogroup(vectors).applyInArrow(solve_block, _SOLUTION_SCHEMA)
        )
        for table in self._staged:
            release(table)
        self._staged = [solved]
        factors = solved.filter("NOT split").select("id", "features")
        if self._any_split:
            features = solve_sums("sums").cast("array<float>").alias("features")
            self._staged.append(
                stage(_merge_partial_sums(solved).select("id", features))
            )
            factors = factors.union(self._staged[-1])
        return factors


def _solve_block(
    ratings: pa.Table, vectors: pa.Table, gram: np.ndarray, settings: AlsSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each id's factors, or its partial sums if it is ``split``, batched by degree."""
    ratings = ratings.sort_by([("id", "ascending"), ("other", "ascending")])
    vectors = vectors.sort_by("id")
    features = to_matrix(vectors["features"].combine_chunks())
    vector_idx = vectors["id"].to_numpy().searchsorted(ratings["other"])
    weights = settings.confidence * ratings["rating"].to_numpy()
    ids, offsets, degrees = np.unique(
        ratings["id"], return_index=True, return_counts=True
    )
    group_keys = 2 * degrees + ratings["split"].to_numpy()[offsets]
    for key in np.unique(group_keys).tolist():
        (degree, is_split), group_idx = divmod(key, 2), np.flatnonzero(
            group_keys == key
        )
        batch_size = max(1, _ROWS_PER_BATCH // (degree + settings.rank))
        for batch in np.split(group_idx, range(batch_size, len(group_idx), batch_size)):
            row_idx = offsets[batch, None] + np.arange(degree)
            rated = features[vector_idx[row_idx]].astype(float)
            weight = weights[row_idx, None]
            sums = rated.swapaxes(1, 2) @ np.concatenate(
                [weight * rated, 1 + weight], axis=2
            )
            sums += settings.regularisation * degree * np.eye(*sums.shape[1:])
            empty = np.empty((len(batch), 0))
            solutions = empty if is_split else _solve_normal_equations(sums, gram)
            yield pa.record_batch(
                {
                    "id": ids[batch],
                    "split": np.full(len(batch), bool(is_split)),
                    "features": to_lists(solutions.astype(np.float32)),
                    "sums": to_lists(
                        sums.reshape(len(batch), -1) if is_split else empty
                    ),
                }
            )


def _solve_normal_equations(sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve each augmented system ``[A | b]`` in ``sums``. ``gram`` accounts for unrated pairs."""
    return np.linalg.solve(gram + sums[:, :, :-1], sums[:, :, -1:])[:, :, 0]


def _merge_partial_sums(solved: DataFrame) -> DataFrame:
    """Merge the ``sums`` of split ids, element-wise so Spark can aggregate before the shuffle."""
    elements = solved.filter("split").select(
        "id", posexplode("sums").alias("cell", "value")
    )
    totals = elements.groupBy("id", "cell").agg(F.sum("value").alias("value"))
    ordered_values = sort_array(collect_list(struct("cell", "value")))["value"]
    return totals.groupBy("id").agg(ordered_values.alias("sums"))


def _compute_gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Return the sum of the outer products of all ``features`` vectors."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            to_matrix(batch["features"]).astype(float)
            for batch in batches
            if len(batch)
        )
        total = sum((matrix.T @ matrix for matrix in matrices), np.zeros((rank, rank)))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partials = factors.select("features").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    totals = sorted(partials.groupBy("cell").sum("value").collect())
    return np.array([value for _, value in totals]).reshape(rank, rank)
