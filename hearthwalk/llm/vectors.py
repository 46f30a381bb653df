"""Utilities for validating Spark embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size


def is_finite(embedding: Column | str) -> Column:
    """Return true only for non-empty arrays with no null, infinite or NaN elements."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return (size(embedding) > 0) & all_finite


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int = -1) -> np.ndarray:
    """Convert equal-length ``vectors`` to float64 rows. Pass ``dim`` if the input may be empty."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), dim)


def normalize_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vector and L2 norm of each non-zero row, avoiding intermediate overflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / norms, (scales * norms).ravel()
