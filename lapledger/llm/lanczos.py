"""Truncated SVD by Golub-Kahan-Lanczos bidiagonalisation.

The recurrence (Golub and Kahan, "Calculating the Singular Values and Pseudo-Inverse of a Matrix",
1965) alternates between the left and right Lanczos vectors of a tall matrix X:

    alpha[j] u[j]    = X v[j]  - beta[j - 1] u[j - 1]
    beta[j] v[j + 1] = X'u[j]  - alpha[j] v[j]

A left vector u has one entry per row, so it is stored implicitly as the short vector w, where
u = X w. Each partition can compute its slice of u from w, so no state is kept between steps. This
representation is only accurate for a well-conditioned matrix, so X is augmented with the rows of a
scaled identity matrix. That preserves its right singular vectors and shifts its squared singular
values by a constant.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Given w, returns X'u and u'u for u = X w.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, float]]

# Residuals below this fraction of the largest singular value are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-14
# Squared singular values below this fraction of their sum are treated as zero.
_ZERO_TOLERANCE = 1e-11


def top_singular_vectors(
    matvec: MatVecFn, n_columns: int, sum_of_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` non-zero squared singular values, descending, and their unit row vectors.

    A single run finds a repeated value only once, so the solver restarts in the orthogonal
    complement of the vectors found until no remaining value can exceed the k-th largest.
    """
    rng = np.random.default_rng(0)
    tolerance = _ZERO_TOLERANCE * sum_of_squares
    eigenvalues = np.empty(0)
    vectors = np.empty((0, n_columns))
    max_remaining = sum_of_squares
    while (
        len(eigenvalues) < n_columns
        and max_remaining > _kth_largest(eigenvalues, k) + tolerance
    ):
        solver = Bidiagonalisation(matvec, sum_of_squares / n_columns, vectors, rng)
        new_eigenvalues, new_vectors = solver.converge(eigenvalues, k)
        eigenvalues = np.append(eigenvalues, new_eigenvalues)
        vectors = np.vstack([vectors, new_vectors])
        max_remaining = min(new_eigenvalues[0], sum_of_squares - eigenvalues.sum())
    top_indices = np.argsort(-eigenvalues, kind="stable")[
        : min(k, np.count_nonzero(eigenvalues > tolerance))
    ]
    return eigenvalues[top_indices], vectors[top_indices]


class Bidiagonalisation:
    """A single Lanczos run with full reorthogonalisation.

    It starts from a random vector and stays orthogonal to the rows of ``known``. ``shift`` is the
    constant that the appended identity rows add to every squared singular value.
    """

    def __init__(
        self,
        matvec: MatVecFn,
        shift: float,
        known: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        self._products = matvec
        self._shift = shift
        self._known = known
        self.alphas: list[float] = []
        self.betas: list[float] = []
        # One row per step, holding v, w (the implicit form of u) and X'u respectively.
        self.right = self.left = self._images = known[:0]
        self._next = _orthogonalise(rng.standard_normal(known.shape[1]), known)

    def step(self) -> None:
        """Extend both bases by one vector, using a single pass over the rows."""
        v = self._next / np.linalg.norm(self._next)
        w = v - self.betas[-1] * self.left[-1] if self.betas else v
        xt_u, squared_norm = self._products(w)
        xt_u = xt_u + self._shift * w
        squared_norm = squared_norm + self._shift * (w @ w)

        projections = self.left @ xt_u
        alpha = np.sqrt(squared_norm - projections @ projections)
        w = (w - projections @ self.left) / alpha
        xt_u = (xt_u - projections @ self._images) / alpha
        self.right, self.left = np.vstack([self.right, v]), np.vstack([self.left, w])
        self._images = np.vstack([self._images, xt_u])

        self._next = _orthogonalise(
            xt_u - alpha * v, np.vstack([self._known, self.right])
        )
        self.alphas.append(alpha)
        self.betas.append(np.linalg.norm(self._next))

    def converge(
        self, known_eigenvalues: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Iterate until this run's largest value and any in the overall top ``k`` have converged.

        Returns all converged squared singular values (eigenvalues of X'X) and their vectors. A run
        that spans over half of the remaining subspace continues to completion, which takes fewer
        passes than a restart.
        """
        remaining_dims = self._known.shape[1] - len(self._known)
        while True:
            self.step()
            bidiagonal = np.diag(self.alphas) + np.diag(self.betas[:-1], 1)
            left, singular_values, right = np.linalg.svd(bidiagonal)
            eigenvalues = singular_values**2 - self._shift
            n_steps = len(singular_values)
            converged = (
                abs(self.betas[-1] * left[-1])
                <= _CONVERGENCE_TOLERANCE * singular_values[0]
            ) | (n_steps == remaining_dims)
            cutoff = min(
                eigenvalues[0],
                _kth_largest(np.append(known_eigenvalues, eigenvalues), k),
            )
            if converged.all() or (
                converged[eigenvalues >= cutoff].all() and 2 * n_steps <= remaining_dims
            ):
                return eigenvalues[converged], right[converged] @ self.right


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.sort(values)[-k] if len(values) >= k else 0.0


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt twice; the second pass removes the rounding error left by the first."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
