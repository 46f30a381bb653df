"""Test Chebyshev-filtered iteration against a dense eigensolver, and whitening against NumPy."""

import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from hearthwalk.llm import queries, whitening
from hearthwalk.llm.chebyshev import compute_top_eigenpairs
from hearthwalk.llm.whitening import Whitening, fit_whitening
from tests.llm.corpus import sample_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 1.0],
    [math.nan] * 3,
    [1.0, -math.inf, 1.0],
    [1.0, 2.0],
]
SPECTRA = {
    "nearly flat": np.linspace(1090, 930, 200),
    "power law": 1 / np.arange(1, 201),
    "one giant": np.append(1e9, np.linspace(2, 1, 199)),
    "one dead dimension": np.append(np.linspace(1090, 930, 199), 0),
    "a tie wider than the block": np.repeat([3.0, 0.0], 100),
    "a cluster far below the rest": np.append(
        np.linspace(1090, 930, 170), np.full(30, 500.0)
    ),
    "scattered low values": np.append(
        np.linspace(1090, 930, 195), [800, 600, 400, 200, 100]
    ),
    "all equal": np.ones(200),
    "rank two": np.append([5.0, 2.0], np.zeros(198)),
    "fewer dimensions than the block": np.arange(6.0, 0, -1),
}


def solve(spectrum, **solver_options):
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    return (
        matrix,
        compute_top_eigenpairs(multiply, len(spectrum), 4, **solver_options),
        block_widths,
    )


def reference_pca(points, num_components):
    centered = points - points.mean(axis=0)
    variances, axes = np.linalg.eigh(centered.T @ centered / len(points))
    axes = axes[:, ::-1][:, :num_components]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T]
    return variances[::-1][:num_components], axes * signs, variances.sum()


def assert_query_matches_reference(result_df, rows):
    points = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    distinct_points = np.unique(list(points.values()), axis=0)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0).tolist()
    variances, axes, total_variance = reference_pca(distinct_points, 4)
    actual = result_df.collect()
    assert sorted(row[:2] for row in actual) == [
        (vec_id, axis + 1)
        for vec_id in sorted(points)
        for axis in range(len(variances))
    ]
    for row in actual:
        point, axis = points[row.vec_id], row.component - 1
        expected = (
            (point - distinct_points.mean(axis=0))
            @ axes[:, axis]
            / math.sqrt(variances[axis])
        )
        assert (row.n, row.deviation) == (
            n,
            sum((n * x - s) ** 2 for x, s in zip(point, sums)),
        )
        assert row.whitened == pytest.approx(expected, abs=1e-9)
        assert row.explained == pytest.approx(
            variances[axis] / total_variance, rel=1e-12
        )
        assert 0 <= row.identity_error == actual[0].identity_error < 1e-12


@pytest.mark.parametrize("name", SPECTRA)
def test_top_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = SPECTRA[name]
    matrix, (values, vectors, _), _ = solve(spectrum)
    assert values == pytest.approx(spectrum[:4], abs=1e-13 * spectrum[0])
    assert vectors.T @ vectors == pytest.approx(np.eye(4), abs=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 2e-13 * spectrum[0]


def test_chebyshev_filter_converges_faster_than_unfiltered_iteration():
    spectrum = SPECTRA["nearly flat"]
    *_, block_widths = solve(spectrum)
    unfiltered_passes = math.log(1e-13) / math.log(spectrum[24] / spectrum[3])
    assert max(block_widths) == 24 and len(block_widths) < unfiltered_passes / 20


@pytest.mark.parametrize(
    "name, most", [("power law", 16), ("rank two", 3), ("all equal", 1)]
)
def test_easy_spectra_converge_in_few_passes(name, most):
    *_, block_widths = solve(SPECTRA[name])
    assert len(block_widths) <= most


def test_solver_raises_when_residuals_exceed_tolerance():
    with pytest.raises(ArithmeticError, match="residuals"):
        solve(SPECTRA["power law"], tolerance=1e-30)


def test_fit_preserves_precision_with_large_mean_offset(large):
    points = 1e9 + np.random.default_rng(0).normal(size=(600, 30)) * 0.7 ** np.arange(
        30
    )
    df = table(
        large, list(enumerate(points.tolist())), "vec_id long, embedding array<double>"
    )
    model = fit_whitening(df, 3)
    variances, axes, total_variance = reference_pca(points - 1e9, 3)
    assert model.variances == pytest.approx(variances, rel=1e-10)
    assert model.axes == pytest.approx(axes, abs=1e-10)
    assert (
        model.total_variance == pytest.approx(total_variance)
        and model.identity_error < 1e-10
    )

    whitened = np.array(
        [row[0] for row in df.select(model.apply("embedding")).collect()]
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-10)


def test_fit_skips_invalid_vectors_and_drops_zero_variance_axes(spark):
    collinear_rows = [(None, [1.0, 5.0, 1.0])] * 3 + [(1, [5.0, 5.0, 4.0])]
    df = table(
        spark,
        collinear_rows + [(2, vector) for vector in INVALID_EMBEDDINGS],
        VECTORS_SCHEMA,
    )
    model = fit_whitening(df, 4)
    assert (model.rows, model.explained) == (4, [pytest.approx(1)])
    assert model.axes.ravel() == pytest.approx([0.8, 0, 0.6])
    expected = {None: [pytest.approx(-(3**-0.5))], 1: [pytest.approx(3**0.5)], 2: None}
    actual = df.select("vec_id", model.apply("embedding")).collect()
    assert len(actual) == 10 and all(
        values == expected[vec_id] for vec_id, values in actual
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_saved_model_round_trips_exactly_and_rejects_overwrite(spark, tmp_path, count):
    points = np.random.default_rng(0).normal(size=(count, 5))
    model = fit_whitening(
        table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA), 2
    )
    model.save(spark, f"{tmp_path}/fit")
    loaded_model = Whitening.load(spark, f"{tmp_path}/fit")
    assert all(map(np.array_equal, astuple(loaded_model), astuple(model)))
    with pytest.raises(AnalysisException, match="already exists"):
        loaded_model.save(spark, f"{tmp_path}/fit")


def test_fit_is_accurate_across_mixed_precision_batches(spark):
    points = np.random.default_rng(0).integers(-9, 9, size=(3, 20, 3)) * [
        [[1]],
        [[0.5]],
        [[0.1]],
    ]
    schema = "vec_id long, embedding array<double>"
    integers_df, halves_df, tenths_df = (
        table(spark, list(enumerate(p.tolist())), schema) for p in points
    )
    model = fit_whitening(integers_df.union(halves_df).union(tenths_df), 3)
    assert model.variances == pytest.approx(
        reference_pca(np.vstack(points), 3)[0], rel=1e-13
    )


def test_tree_aggregation_of_partial_sums_matches_reference(
    spark, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 2**20)
    monkeypatch.setattr(whitening, "_MIN_TASK_BYTES", 1)
    monkeypatch.setattr(whitening, "_SUMS_PER_TASK", 2)
    points = np.random.default_rng(0).integers(9, size=(200, 3)).astype(float)
    df = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA).repartition(7)
    assert fit_whitening(df, 3).variances == pytest.approx(
        reference_pca(points, 3)[0], rel=1e-12
    )


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS[:5], [[0.1, 0.2]] * 3])
def test_query_is_empty_with_fewer_than_two_distinct_vectors(spark, tmp_path, vectors):
    table(spark, list(enumerate(vectors)), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_deduplicates_for_fit_but_keeps_duplicates_in_output(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(40, 3)).astype("float32").tolist()
    valid_rows = list(
        enumerate(points + [[1 + n / 2**20, -0.0, -3.0] for n in range(60)])
    )
    df = table(
        spark,
        valid_rows + [(-1, vector) for vector in INVALID_EMBEDDINGS],
        VECTORS_SCHEMA,
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_query_matches_reference(
        queries.whitened_embeddings(spark, str(tmp_path)), valid_rows
    )


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    df = table(spark, [(1, [3e38]), (2, [1e9]), (3, [0.0])], VECTORS_SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert [(row.deviation, math.isfinite(row.whitened)) for row in actual] == [
        (None, True)
    ] * 3


def test_query_matches_reference_on_sample_embeddings(spark, small_folder):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in sample_rows(small_folder, "embeddings")
    ]
    result_df = queries.whitened_embeddings(spark, small_folder)
    assert [dtype for _, dtype in result_df.dtypes][
        :5
    ] == "bigint int bigint bigint double".split()
    assert_query_matches_reference(result_df, rows)
