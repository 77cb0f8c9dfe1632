from __future__ import annotations

import numpy as np
import pytest

from lapledger.llm.lanczos import Bidiagonalisation, top_singular_vectors
from lapledger.llm.whitening import WhiteningModel, identity_error

SCHEMA = "vec_id long, embedding array<double>"


def with_singular_values(values, num_rows=300):
    rng = np.random.default_rng(len(values))
    left, _ = np.linalg.qr(rng.standard_normal((num_rows, len(values))))
    right, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    return left * values @ right


def products_of(matrix, passes):
    def compute_products(w):
        passes.append(u := matrix @ w)
        return matrix.T @ u, u @ u

    return compute_products


def test_lanczos_steps_produce_orthonormal_bases_and_bidiagonal_matrix():
    matrix = with_singular_values(np.r_[np.linspace(9, 8, 30), 0, 0])
    solver = Bidiagonalisation(
        products_of(matrix, []), 4.0, matrix[:0], np.random.default_rng(1)
    )
    for _ in range(30):
        solver.step()
    augmented = np.vstack([matrix, 2 * np.eye(32)])
    u, v = augmented @ solver.left.T, solver.right.T
    assert abs(u.T @ u - np.eye(30)).max() < 1e-13 > abs(v.T @ v - np.eye(30)).max()
    bidiagonal = np.diag(solver.alphas) + np.diag(solver.betas[:-1], 1)
    assert abs(u.T @ augmented @ v - bidiagonal).max() < 1e-12


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(2, 1, 64),
        0.7 ** np.arange(200),
        np.r_[5, 5, 5, 0.5 ** np.arange(150)],
        np.r_[np.linspace(9, 8, 60), 0, 0, 0, 0],
        np.r_[1e4, np.linspace(2, 1, 20)],
        np.ones(20),
        np.r_[3, 2, np.zeros(30)],
        np.zeros(5),
        np.ones(1),
    ],
    ids="flat falling tied singular lopsided isotropic low_rank zero single".split(),
)
def test_top_vectors_correspond_to_largest_singular_values(values):
    matrix = with_singular_values(values)
    expected = values[values > 0][:8] ** 2
    squared_norm = np.sum(values**2)
    squared_values, vectors = top_singular_vectors(
        products_of(matrix, []), len(values), squared_norm, 8
    )
    assert squared_values == pytest.approx(expected, rel=1e-6)
    assert np.allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)
    residual = vectors @ matrix.T @ matrix - squared_values[:, None] * vectors
    assert np.all(abs(residual) <= 1e-13 * squared_norm)


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    values, passes = 1 / np.arange(1, 301), []
    top_singular_vectors(
        products_of(with_singular_values(values), passes), 300, values @ values, 8
    )
    assert len(passes) < 75


def test_whitening_matches_covariance_eigendecomposition(cluttered):
    valid_vectors = (
        np.random.default_rng(0).standard_normal((60, 6)) * np.arange(1, 7) + 1e6
    )
    valid_vectors[1] = valid_vectors[0]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0] * 5 + [value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    df = cluttered(
        SCHEMA,
        [
            *enumerate(valid_vectors.tolist()),
            *((None, vector) for vector in invalid_vectors),
        ],
    )
    model = WhiteningModel.fit(df, 4)

    variances, components = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    components = components[:, ::-1][:, :4]
    components *= np.sign(components[abs(components).argmax(axis=0), range(4)])
    assert model.count == 60
    assert model.explained == pytest.approx(
        variances[::-1][:4] / variances.sum(), rel=1e-10
    )
    whitened_df = df.select("vec_id", model.transform("embedding").alias("whitened"))
    actual = whitened_df.orderBy("vec_id").collect()
    assert [row.whitened for row in actual[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    )
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0))
        @ components
        / np.sqrt(variances[::-1][:4])
    )
    assert np.allclose(
        [row.whitened for row in actual[len(invalid_vectors) :]], expected, atol=1e-8
    )
    assert identity_error(whitened_df, "whitened") < 1e-12
    assert identity_error(df.dropna(subset="vec_id"), "embedding") > 1


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[0.0, 5.0], [2.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(cluttered, vectors, expected):
    df = cluttered(SCHEMA, enumerate(vectors))
    whitened_df = df.select(
        "vec_id", WhiteningModel.fit(df, 3).transform("embedding").alias("w")
    )
    actual = [row.w for row in whitened_df.orderBy("vec_id").collect()]
    assert actual == [vector and pytest.approx(vector) for vector in expected]
    assert identity_error(whitened_df, "w") < 1e-12
