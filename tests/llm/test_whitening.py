import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermill.llm import jacobi_davidson, jobs
from ledgermill.llm.jacobi_davidson import compute_leading_eigenpairs, minres
from ledgermill.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from tests.llm.support import with_conflicting_columns
from tests.support import get_sample_data_dir

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 1.0, 2.0],
    [1.0, 2.0],
]
SPECTRA = {
    "falling": 1 / np.arange(1, 401),
    "flat": np.linspace(1, 0.9, 400),
    "repeated": np.repeat([5.0, 3.0, 1.0, 0.5], [7, 9, 4, 380]),
    "steep": 10.0 ** -np.minimum(np.arange(400) / 1.5, 14),
    "low rank": np.append([4.0, 2.0, 1.0], np.zeros(397)),
    "zero": np.zeros(400),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return (basis * eigenvalues) @ basis.T


def make_embeddings_df(spark, vectors: list, ids: list | None = None):
    columns = {"vec_id": pa.array(ids or range(len(vectors)), pa.int64())}
    return spark.createDataFrame(
        pa.table(columns | {"embedding": pa.array(vectors, pa.list_(pa.float64()))})
    )


def test_minres_solves_indefinite_systems_and_preserves_converged_solutions():
    matrix = make_matrix_with_spectrum(
        np.append(np.linspace(-3, -1, 10), np.linspace(1, 4, 20))
    )
    rhs = np.column_stack(
        [np.arange(30.0), np.zeros(30), np.linalg.eigh(matrix)[1][:, 0]]
    )
    solution = minres(lambda block: matrix @ block, rhs, max_steps=100, reduction=1e-12)
    np.testing.assert_allclose(solution, np.linalg.solve(matrix, rhs), atol=1e-9)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_in_a_small_search_space(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    block_widths = []
    pairs = compute_leading_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block,
        400,
        12,
        block=4,
    )
    scale = SPECTRA[name][0]
    np.testing.assert_allclose(
        pairs.values, SPECTRA[name][:12], rtol=0, atol=1e-13 * scale
    )
    assert (
        np.linalg.norm(
            matrix @ pairs.vectors - pairs.vectors * pairs.values, axis=0
        ).max()
        <= 1e-13 * scale
    )
    np.testing.assert_allclose(pairs.vectors.T @ pairs.vectors, np.eye(12), atol=1e-13)
    assert max(block_widths) == 12 + jacobi_davidson.GUARD_VECTORS


def test_convergence_depends_on_solving_correction_equations():
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    compute_leading_eigenpairs(
        lambda block: matrix @ block, 400, 4, block=8, inner_steps=30, max_iterations=20
    )
    with pytest.raises(ArithmeticError):
        compute_leading_eigenpairs(
            lambda block: matrix @ block,
            400,
            4,
            block=8,
            inner_steps=1,
            max_iterations=20,
        )


def test_half_spectrum_converges_via_corrections_without_spanning_full_space(
    monkeypatch,
):
    matrix = make_matrix_with_spectrum(np.linspace(2, 1, 64))
    np.testing.assert_allclose(
        compute_leading_eigenpairs(matrix.dot, 64, 32).values,
        np.linspace(2, 1, 64)[:32],
        rtol=1e-13,
    )
    monkeypatch.setattr(
        jacobi_davidson, "minres", lambda matvec, rhs, *_, **__: 0 * rhs
    )
    with pytest.raises(ArithmeticError):
        compute_leading_eigenpairs(matrix.dot, 64, 32, max_iterations=15)


def test_whitening_with_large_mean_matches_dense_decomposition(spark):
    samples = np.random.default_rng(2).integers(-50, 50, (300, 3)) @ np.array(
        [[9, 1, 0], [0, 3, 1], [1, 0, 1]]
    )
    samples = np.vstack([samples, np.tile(samples[0], (150, 1))])
    vectors = (samples + 10.0**13).tolist()
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors + INVALID_VECTORS).repartition(4)
    ).selectExpr("*", "1 AS whitened")
    model = fit_whitening(df, components=2)
    eigenvalues, eigenvectors = (
        array[..., :0:-1] for array in np.linalg.eigh(np.cov(samples.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), [0, 1]]
    )
    assert model.rows == 450 and model.residuals.max() < 1e-14 * eigenvalues[0]
    np.testing.assert_allclose(
        model.explained, eigenvalues / samples.var(axis=0).sum(), rtol=1e-12
    )
    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns and identity_error(whitened_df) < 1e-13
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]
    np.testing.assert_allclose(
        actual,
        (samples - samples.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues),
        atol=1e-11,
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [[0.1, 0.7]], [[0.1, 1e9 / 3, 5.0], [0.3, 1e9 / 7, 2.0], [0.9, 1e8, 4.0]]],
)
def test_model_json_round_trip_is_lossless(spark, vectors):
    model = fit_whitening(make_embeddings_df(spark, vectors), components=2)
    for name, value in vars(Whitening.from_json(model.to_json())).items():
        np.testing.assert_array_equal(value, getattr(model, name), strict=True)


def test_identity_error_matches_known_value(spark):
    assert (
        identity_error(
            make_embeddings_df(spark, [[7.0, 0.0], [13.0, 0.0]]), "embedding"
        )
        == 8
    )


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        (INVALID_VECTORS[:5], 0),
        ([[0.1, 0.7]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1.0, 2.0, 5.0], [3.0, 6.0, 5.0]] * 2, 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df, components=32)
    actual = [row.whitened for row in whiten(df, model).collect()]
    assert (
        len(actual) == model.rows
        and np.abs(actual).round(12).tolist() == [[1.0] * components] * model.rows
    )


def test_job_matches_dense_decomposition_of_fixed_point_vectors(spark, tmp_path):
    sample = pq.read_table(f"{get_sample_data_dir('sf0.001')}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors = [*sample, sample[0], *INVALID_VECTORS, [math.nan] * 64, [1e30] * 64]
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    x = np.floor(64 * np.array([*sample, sample[0]])).astype(np.int64) + 1_000_000
    columns = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(
            scaled_deviations.T @ scaled_deviations / len(x) ** 3
        )
    )
    expected = (
        scaled_deviations / len(x) @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])
    )
    assert (columns["n"] == len(x)).all() and (
        columns["component"] == np.arange(1, 33)
    ).all()
    assert (
        columns["deviation"] == np.square(scaled_deviations).sum(axis=1, keepdims=True)
    ).all()
    np.testing.assert_allclose(
        columns["whitened"],
        expected * np.sign(expected[0] * columns["whitened"][0]),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        columns["explained"][7], eigenvalues[:32] / eigenvalues.sum(), rtol=1e-12
    )
    assert 0 < columns["identity_error"].max() < 1e-13


def test_job_handles_empty_table(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
