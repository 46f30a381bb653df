"""PCA whitening: centre embeddings, project onto the principal axes and scale to unit variance.

The covariance matrix is never materialized. ``chebyshev`` only needs its products with a narrow
block Q. Each product is one pass over the staged vectors X, in which every task accumulates
(X - mean)^T (X - mean) Q for its partition. Only matrices the size of Q cross the network,
regardless of the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from hearthwalk.llm.chebyshev import TOLERANCE, compute_top_eigenpairs
from hearthwalk.llm.texts import lists, slice_by_bytes, get_utf8_buffers
from hearthwalk.llm.vectors import is_finite, to_matrix
from hearthwalk.sources.scratch import release, stage
from hearthwalk.sources.tables import create_literal_df

# Components below this fraction of the first component's variance are treated as rounding noise.
MIN_VARIANCE_RATIO = 1e-11

# Vectors are packed into binary blocks of about this size, which the JVM does not need to decode.
_PACKED_BLOCK_BYTES = 2**14
# Each block uses the first of these dtypes that stores its elements losslessly.
_ELEMENT_DTYPES = ("<i2", "<f4", "<f8")
# Vectors per matrix multiplication, chosen so that a batch fits in the CPU cache.
_VECTORS_PER_BATCH = 512
# A pass does little work per byte, so smaller tasks would be dominated by overhead.
_MIN_TASK_BYTES = 2**24
# Tree aggregation fan-in: the approximate limit on partial sums merged by a task or the driver.
_SUMS_PER_TASK = 64
_PACKED_SCHEMA = pa.schema(
    {"width": "int32", "entry": "string", "rows": "int32", "run": "binary"}
)
_MODEL_SCHEMA = (
    "rows bigint, mean array<double>, axes array<double>, variances array<double>,"
    " total_variance double, identity_error double, passes int"
)


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the ``mean``, principal ``axes`` and ``variances`` of ``rows`` vectors.

    ``axes`` has one column per component. ``identity_error`` is the maximum absolute difference
    between the measured covariance of the whitened vectors and the identity matrix. ``passes`` is
    the number of passes over the vectors.
    """

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Whitening:
        """Load the model that ``save`` wrote to ``folder``. The round trip is bit-exact."""
        rows, mean, axes, variances, *rest = (
            spark.read.schema(_MODEL_SCHEMA).parquet(folder).first()
        )
        axes = np.reshape(axes, (len(mean), len(variances)))
        return cls(rows, np.array(mean), axes, np.array(variances), *rest)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new Parquet ``folder`` so later vectors can use the same axes."""
        values = (
            field.ravel().tolist() if np.ndim(field) else field
            for field in astuple(self)
        )
        create_literal_df(spark, [tuple(values)], _MODEL_SCHEMA).write.parquet(folder)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def apply(self, embedding: Column | str) -> Column:
        """Whiten ``embedding`` to one value per axis; null if ``fit_whitening`` would skip it."""
        mean = self.mean
        projection = self.axes / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid = np.asarray(vectors.is_valid())
            values = (to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            rows = lists(
                np.full(len(values), projection.shape[1]), pa.array(values.ravel())
            )
            return rows.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        embedding = col(embedding) if isinstance(embedding, str) else embedding
        is_usable = is_finite(embedding) & (size(embedding) == len(mean))
        return arrow_udf(whiten, "array<double>")(when(is_usable, embedding))


def fit_whitening(
    vectors: DataFrame, components: int, tolerance: float = TOLERANCE, seed: int = 0
) -> Whitening:
    """Fit the top ``components`` principal axes of ``embedding``, using the population covariance.

    A vector is skipped if it is null or empty, contains a null or non-finite element, or does not
    have the most common length (ties go to the longer length). Duplicate rows count each time, so
    deduplicate first if they should not. Zero-variance axes are dropped, so fewer than two distinct
    vectors yield no axes. Each axis is oriented so that its largest-magnitude element is positive,
    and axes of equal variance form an arbitrary orthonormal basis of their span.
    """
    if components < 1:
        raise ValueError("components must be positive")
    data = _StagedVectors(vectors)
    try:
        return _fit(data, min(components, data.width), tolerance, seed)
    finally:
        data.release()


def _fit(
    data: _StagedVectors, components: int, tolerance: float, seed: int
) -> Whitening:
    if not data.rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    # Two-pass mean: adding the mean residual corrects the rounding error of the first estimate.
    approx_mean = data.mean_of(lambda x: x.sum(axis=0))
    mean = approx_mean + data.mean_of(lambda x: (x - approx_mean).sum(axis=0))
    [total_var] = data.mean_of(lambda x: np.square(x - mean).sum())
    if not 0 < total_var < math.inf:
        return Whitening(data.rows, mean, np.zeros((data.width, 0)), np.zeros(0))

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return data.mean_of(
            partial(_scatter_matrix_product, mean=mean, block=block)
        ).reshape(block.shape)

    eigenpairs = compute_top_eigenpairs(
        multiply_by_covariance, data.width, components, tolerance, seed
    )
    is_significant = eigenpairs.values > MIN_VARIANCE_RATIO * eigenpairs.values[0]
    variances = eigenpairs.values[is_significant]
    axes = eigenpairs.vectors[:, is_significant]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(variances))])

    moments_fn = partial(_moments, mean=mean, projection=axes / np.sqrt(variances))
    moment1, *moment2 = data.mean_of(moments_fn).reshape(-1, len(variances))
    error = np.abs(moment2 - np.outer(moment1, moment1) - np.eye(len(variances))).max()
    return Whitening(
        data.rows, mean, axes, variances, float(total_var), float(error), data.passes
    )


def _scatter_matrix_product(
    vectors: np.ndarray, mean: np.ndarray, block: np.ndarray
) -> np.ndarray:
    centred = vectors - mean
    return centred.T @ (centred @ block)


def _moments(
    vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    whitened = (vectors - mean) @ projection
    return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])


class _StagedVectors:
    """Valid vectors staged in shared storage, so losing an executor reruns one task of a pass."""

    def __init__(self, vectors: DataFrame) -> None:
        valid_df = vectors.select("embedding").where(is_finite("embedding"))
        self._staged = stage(
            valid_df.mapInArrow(_pack_vectors, from_arrow_schema(_PACKED_SCHEMA))
        )
        size_aggs = F.sum("rows").alias("rows"), F.sum(length("run"))
        widths_df = (
            self._staged.groupBy("width")
            .agg(*size_aggs)
            .orderBy(desc("rows"), desc("width"))
        )
        self.width, self.rows, total_bytes = widths_df.first() or (0, 0, 0)
        blocks_df = self._staged.where(col("width") == self.width).select(
            "entry", "run"
        )
        self._runs = blocks_df.coalesce(1 + total_bytes // _MIN_TASK_BYTES)
        self._partitions = self._runs.rdd.getNumPartitions()
        self.passes = 0

    def mean_of(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``sum_fn`` over batches of vectors and return the flattened total divided by n."""
        width = self.width

        def sum_blocks(batch: pa.RecordBatch) -> np.ndarray:
            return sum(map(sum_fn, _unpack_vectors(batch, width)))

        def merge_sums(batch: pa.RecordBatch) -> np.ndarray:
            return (
                get_utf8_buffers(batch["sum"])[0]
                .view("<f8")
                .reshape(len(batch), -1)
                .sum(axis=0)
            )

        self.passes += 1
        sums_df = self._runs.mapInArrow(
            partial(_sum_partition, term=sum_blocks), "sum binary"
        )
        n_partitions = self._partitions
        while n_partitions > _SUMS_PER_TASK:
            n_partitions = math.ceil(n_partitions / _SUMS_PER_TASK)
            sums_df = sums_df.repartition(n_partitions).mapInArrow(
                partial(_sum_partition, term=merge_sums), "sum binary"
            )
        return (
            sum(np.frombuffer(row.sum, "<f8") for row in sums_df.collect()) / self.rows
        )

    def release(self) -> None:
        release(self._staged)


def _pack_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["embedding"].value_lengths().to_numpy()
        for width in np.unique(widths):
            matrix = to_matrix(batch["embedding"].filter(widths == width), width)
            with np.errstate(all="ignore"):
                dtype = next(
                    dt for dt in _ELEMENT_DTYPES if (matrix.astype(dt) == matrix).all()
                )
            matrix = matrix.astype(dtype)
            blocks = np.array_split(
                matrix, min(len(matrix), math.ceil(matrix.nbytes / _PACKED_BLOCK_BYTES))
            )
            rows = [(width, dtype, len(block), block.tobytes()) for block in blocks]
            yield pa.record_batch(list(map(list, zip(*rows))), _PACKED_SCHEMA)


def _unpack_vectors(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for dtype in batch["entry"].unique().to_pylist():
        blocks = batch["run"].filter(pc.equal(batch["entry"], dtype))
        for chunk in slice_by_bytes(
            blocks, _VECTORS_PER_BATCH * width * np.dtype(dtype).itemsize
        ):
            yield get_utf8_buffers(chunk)[0].view(dtype).reshape(-1, width).astype(
                np.float64
            )


def _sum_partition(
    batches: Iterable[pa.RecordBatch], term: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the sum of ``term`` over a partition's batches, or nothing if empty."""
    terms = (term(batch) for batch in batches if len(batch))
    if (first := next(terms, None)) is not None:
        yield pa.record_batch({"sum": [np.asarray(sum(terms, first), "<f8").tobytes()]})
