"""A matrix-free solver for the leading eigenpairs of a symmetric positive semi-definite matrix.

This is the block form of Sleijpen and van der Vorst, "A Jacobi-Davidson iteration method for linear eigenvalue
problems" (1996). A matrix product may require scanning a large table, so each step multiplies a whole block of vectors.
Only a few blocks are held in memory, and the matrix is never materialized.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(np.float64).eps
# Extra Ritz vectors to track, so that a small spectral gap after the last requested pair does not slow convergence.
GUARD_VECTORS = 8


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _column_norms(columns: np.ndarray) -> np.ndarray:
    return np.linalg.norm(columns, axis=0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 for a zero denominator, which means that column's system is already solved."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )


def _project_out(span: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Project `columns` onto the orthogonal complement of the orthonormal basis `span`."""
    return columns - span @ (span.T @ columns)


def minres(
    multiply: MatrixProduct, rhs: np.ndarray, max_steps: int, reduction: float
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite system per column of `rhs` using MINRES (Paige and Saunders).

    Each `multiply` call covers all columns. Stops once every relative residual norm is at most `reduction`.
    """
    initial_norm = residual = _column_norms(rhs)
    lanczos = _safe_divide(rhs, initial_norm)
    beta = np.zeros_like(initial_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = prev_cosine = np.ones_like(initial_norm)
    sine = prev_sine = np.zeros_like(initial_norm)
    for _ in range(max_steps):
        is_active = np.abs(residual) > reduction * initial_norm
        if not is_active.any():
            break
        next_lanczos = multiply(lanczos) - beta * prev_lanczos
        alpha = np.einsum("ij,ij->j", lanczos, next_lanczos)
        next_lanczos -= alpha * lanczos
        next_beta = _column_norms(next_lanczos)
        # Apply the previous two Givens rotations to the new tridiagonal column; a third zeroes its subdiagonal entry.
        superdiag2 = prev_sine * beta
        superdiag1 = sine * alpha + prev_cosine * cosine * beta
        diagonal = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)
        prev_direction, direction = direction, _safe_divide(
            lanczos - superdiag2 * prev_direction - superdiag1 * direction, pivot
        )
        solution = solution + is_active * cosine * residual * direction
        residual = -sine * residual
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _orthonormalize(
    span: np.ndarray, columns: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize `columns` against `span` and each other, replacing linearly dependent ones with random vectors."""
    initial_rank = span.shape[1]
    for column in columns.T[: len(span) - initial_rank]:
        while (
            norm := np.linalg.norm(residual := _project_out(span, column))
        ) <= np.sqrt(EPSILON) * np.linalg.norm(column):
            column = rng.standard_normal(len(span))
        residual = _project_out(span, residual / norm)
        span = np.column_stack([span, residual / np.linalg.norm(residual)])
    return span[:, initial_rank:]


def _solve_correction_equations(
    multiply: MatrixProduct,
    ritz_vectors: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -r for each residual r, where P projects out `ritz_vectors`."""

    def apply_projected_operator(columns: np.ndarray) -> np.ndarray:
        columns = _project_out(ritz_vectors, columns)
        return _project_out(ritz_vectors, multiply(columns) - columns * shifts)

    return minres(
        apply_projected_operator,
        -_project_out(ritz_vectors, residuals),
        max_steps,
        reduction=0.01,
    )


def compute_leading_eigenpairs(
    multiply: MatrixProduct,
    size: int,
    count: int,
    block: int = 16,
    inner_steps: int = 6,
    max_iterations: int = 500,
) -> Eigenpairs:
    """Compute the `count` largest eigenvalues, with multiplicity, and eigenvectors of a matrix with `size` rows.

    Each iteration computes the Ritz pairs of the search space and locks the leading ones whose residuals are within the
    rounding error of a matrix product. It then restarts from the tracked Ritz vectors plus corrections to the next
    `block` of them, which take at most `inner_steps` products. The search space therefore stays bounded.
    """
    count = min(count, size)
    rng = np.random.default_rng(0)
    locked = Eigenpairs(np.zeros(0), np.zeros((size, 0)), np.zeros(0))
    basis = products = np.zeros((size, 0))
    search_directions = rng.standard_normal((size, count + GUARD_VECTORS))
    for _ in range(max_iterations):
        new_vectors = _orthonormalize(
            np.hstack([locked.vectors, basis]), search_directions, rng
        )
        basis, products = np.hstack([basis, new_vectors]), np.hstack(
            [products, multiply(new_vectors)]
        )
        projection = basis.T @ products
        values, rotation = (
            part[..., ::-1] for part in np.linalg.eigh((projection + projection.T) / 2)
        )
        basis, products = basis @ rotation, products @ rotation
        residuals = products - basis * values
        # Components along the locked vectors and the basis are rounding errors, which no correction can remove.
        errors = _column_norms(
            _project_out(np.hstack([locked.vectors, basis]), residuals)
        )
        tolerance = 4 * np.sqrt(size) * EPSILON * max([values[0], *locked.values, 0])

        num_remaining = count - len(locked.values)
        num_converged = int(np.cumprod(errors[:num_remaining] <= tolerance).sum())
        converged = (
            values[:num_converged],
            basis[:, :num_converged],
            _column_norms(residuals[:, :num_converged]),
        )
        locked = Eigenpairs(*map(np.hstack, zip(locked, converged)))
        if num_converged == num_remaining:
            order = np.argsort(-locked.values, kind="stable")
            return Eigenpairs(*(part[..., order] for part in locked))

        active = np.flatnonzero(errors[: num_remaining + GUARD_VECTORS] > tolerance)[
            :block
        ]
        basis, products = (
            columns[:, num_converged : num_remaining + GUARD_VECTORS]
            for columns in (basis, products)
        )
        # Shifting slightly above the Ritz value biases an unconverged pair towards the larger eigenvalues.
        ritz_vectors = np.hstack([locked.vectors, basis])
        shifts = values[active] + errors[active]
        search_directions = _solve_correction_equations(
            multiply, ritz_vectors, shifts, residuals[:, active], inner_steps
        )
    raise ArithmeticError(
        f"Only {len(locked.values)} of {count} eigenpairs converged in {max_iterations} iterations."
    )
