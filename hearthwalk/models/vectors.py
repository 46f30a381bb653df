"""Helpers for fixed-length vector columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthwalk.sources.scratch import stage_and_measure


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Copy a non-empty Arrow array of equal-length lists into a NumPy matrix."""
    return np.array(lists.flatten()).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def stage_with_moments(
    df: DataFrame, coordinates: Sequence[str]
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Stage ``df`` and compute the mean vector and second-moment matrix of ``coordinates``.

    ``coordinates`` are SQL expressions. Both moments are zero if ``df`` is empty.
    """
    means = [f"avg({x})" for x in coordinates]
    products = [
        f"avg(double({min(x, y)}) * {max(x, y)})"
        for x in coordinates
        for y in coordinates
    ]
    staged, metrics = stage_and_measure(
        df, all=expr(f"array({', '.join(means + products)})")
    )
    moments = np.nan_to_num(np.array(metrics["all"], dtype=float)).reshape(
        -1, len(coordinates)
    )
    return staged, moments[0], moments[1:]
