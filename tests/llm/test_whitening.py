import math

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import whitening
from holdfast.llm.whitening import (
    Whitening,
    fit_whitening,
    solve_triangular,
    whitened_embeddings,
)
from tests.llm.support import with_conflicting_columns, write_table
from tests.support import data_dir, create_df, read_rows, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, vectors):
    rows = [
        (i, None if vector is None else list(vector))
        for i, vector in enumerate(vectors)
    ]
    return create_df(spark, rows, VECTOR_SCHEMA).repartition(3)


def make_matrix_with_singular_values(
    singular_values: np.ndarray, num_rows: int = 600
) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(num_rows, len(singular_values)))
    left, _ = np.linalg.qr(noise - noise.mean(axis=0))
    right, _ = np.linalg.qr(rng.normal(size=(len(singular_values),) * 2))
    return left * singular_values @ right


def test_solve_triangular_inverts_matrix_product():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(9, 37))
    upper = np.triu(rng.normal(size=(37, 37))) + 5 * np.eye(37)
    assert solve_triangular(matrix @ upper, upper) == pytest.approx(matrix)


def test_recovers_small_variances_lost_by_covariance_method(spark, monkeypatch):
    singular_values = np.logspace(0, -10, 12)
    matrix = make_matrix_with_singular_values(singular_values)
    df = create_vectors_df(spark, matrix)
    model = fit_whitening(df)
    assert model.spaces[12].variances == pytest.approx(
        singular_values**2 / 600, rel=1e-5, abs=0
    )
    assert model.identity_errors(df)[12] < 1e-5

    covariance_eigenvalues = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))
    assert covariance_eigenvalues[0] != pytest.approx(
        singular_values[-1] ** 2 / 600, rel=0.5, abs=0
    )
    monkeypatch.setattr(whitening, "MAX_PASSES", 1)
    assert fit_whitening(df).identity_errors(df)[12] > 0.9


def test_large_mean_offset_preserves_accuracy(spark):
    matrix = np.random.default_rng(2).integers(-9, 9, size=(301, 5)).astype(float)
    df = create_vectors_df(spark, matrix + 10**14)
    model = fit_whitening(df)
    expected = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1]
    assert model.spaces[5].variances == pytest.approx(expected, rel=1e-12)
    assert model.identity_errors(df)[5] < 1e-12


@pytest.mark.parametrize(
    ("matrix", "rank"),
    [
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 7.0, 2.0], [2.0, 7.0, 4.0], [4.0, 7.0, 8.0]], 1),
        (np.random.default_rng(3).normal(size=(5, 40)), 4),
    ],
)
def test_drops_zero_variance_components(spark, matrix, rank):
    df = create_vectors_df(spark, matrix)
    model = fit_whitening(df)
    assert {
        len(row[0]) for row in df.select(model.transform("embedding")).collect()
    } == {rank}
    assert max(model.identity_errors(df).values()) < 1e-9


def test_skips_invalid_vectors_and_whitens_each_vector_length_separately(spark):
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0, 1.0]]
    isotropic_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    df = with_conflicting_columns(
        create_vectors_df(
            spark, [*invalid_vectors, [1.0], [1.0], [3.0], [3.0], *isotropic_vectors]
        )
    )
    model = fit_whitening(df)
    actual = [
        row[1]
        for row in collect_sorted_tuples(
            df.select("vec_id", model.transform("embedding"))
        )
    ]
    assert actual[:5] == [None] * 5 and np.ravel(actual[5:9]) == pytest.approx(
        [-1, -1, 1, 1]
    )
    assert np.cov(np.transpose(actual[9:]), bias=True) == pytest.approx(np.eye(2))
    assert fit_whitening(create_vectors_df(spark, [])).spaces == {}


def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path):
    rng = np.random.default_rng(4)
    fitted_model = fit_whitening(
        create_vectors_df(spark, [*rng.normal(size=(40, 6)) + 1e9, [1.0]]), components=3
    )
    fitted_model.save(spark, str(tmp_path / "fit"))
    loaded_model = Whitening.load(spark, str(tmp_path / "fit"))
    new_df = create_vectors_df(
        spark, [rng.normal(size=6) + 1e9, [2.0], [1.0, 2.0], None]
    )
    before, after = (
        collect_sorted_tuples(new_df.select("vec_id", model.transform("embedding")))
        for model in (fitted_model, loaded_model)
    )
    assert after == before and len(after[0][1]) == 3
    assert after[1:] == [(1, []), (2, None), (3, None)]

    Whitening({}).save(spark, str(tmp_path / "empty"))
    assert Whitening.load(spark, str(tmp_path / "empty")).spaces == {}


def test_job_matches_numpy_reference(spark):
    input_dir = data_dir("sf0.01")
    input_rows = sorted(
        read_rows(input_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    x = np.array(
        [[math.floor(64 * c) + 10**6 for c in row["embedding"]] for row in input_rows]
    )
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances = variances[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    expected = ((x - sums / n) @ eigenvectors / np.sqrt(variances))[:, :16]

    actual = np.array(
        collect_sorted_tuples(whitened_embeddings(spark, input_dir)), object
    ).reshape(-1, 16, 7)
    assert actual[:, 0, 0].tolist() == [row["vec_id"] for row in input_rows]
    assert (actual[:, :, 1] == np.arange(1, 17)).all() and (actual[:, :, 2] == n).all()
    assert (actual[:, :, 3].T == ((n * x - sums) ** 2).sum(axis=1)).all()
    whitened, explained_ratios, errors = (
        actual[:, :, 4:].astype(float).transpose(2, 0, 1)
    )
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert (
        explained_ratios[0] == pytest.approx(variances[:16] / variances.sum())
        and errors.max() < 1e-12
    )


@pytest.mark.parametrize(
    ("embeddings", "expected"),
    [
        ([], []),
        ([[0.5], None, [0.5]], []),
        (
            [[0.0], [0.01], [1 / 32], [3e38], [None]],
            [(0, 2, 4, -1), (1, 2, 4, -1), (2, 2, 4, 1)],
        ),
    ],
)
def test_job_deduplicates_vectors_before_fitting(spark, tmp_path, embeddings, expected):
    ids = pa.array(range(len(embeddings)), pa.int64())
    embedding = pa.array(embeddings, pa.list_(pa.float32()))
    input_dir = write_table(tmp_path, "embeddings", vec_id=ids, embedding=embedding)
    actual = collect_sorted_tuples(
        whitened_embeddings(spark, input_dir), "vec_id", "n", "deviation", "whitened"
    )
    assert actual == list(map(pytest.approx, expected))
