"""Leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1998, chapters 3 and 4).

By Sylvester's law of inertia, the positive pivots in the LDL' factors of a shifted symmetric matrix
count its eigenvalues above the shift. Bisection on that count isolates an eigenvalue, Rayleigh
quotient iteration converges to it cubically, and two more counts verify its index.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_MAX_STEPS = 80
_MAX_RESIDUAL = 1e-9


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix with norm at most 1.

    ``beside`` holds the off-diagonal, padded with a trailing 0.
    """

    diagonal: list[float]
    beside: list[float]

    @classmethod
    def of(cls, matrix: np.ndarray) -> tuple[Tridiagonal, np.ndarray]:
        """Return ``T`` and orthogonal ``Q`` with ``matrix = Q T Q'``, by Householder reflections.

        Any shift of ``T`` has the inertia of the shifted matrix, and factors stably in linear time.
        """
        reduced = matrix.copy()
        basis = np.eye(len(matrix))
        for k in range(1, len(matrix) - 1):
            reflector = reduced[k:, k - 1].copy()
            reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
            if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
                reflector /= norm
                for block in (reduced[k:], reduced.T[k:], basis.T[k:]):
                    block -= np.outer(2 * reflector, reflector @ block)
        return (
            cls(reduced.diagonal().tolist(), [*reduced.diagonal(-1).tolist(), 0.0]),
            basis,
        )

    @property
    def resolution(self) -> float:
        """Upper bound on the rounding error of an eigenvalue."""
        return 4 * _EPSILON * max(len(self.diagonal), 8)

    def count_above(self, shift: float) -> int:
        """Count eigenvalues above ``shift`` as the positive pivots in ``T - shift = LDL'``."""
        count, pivot = 0, 1.0
        for entry, off_diag in zip(self.diagonal, [0.0, *self.beside]):
            pivot = entry - shift - off_diag * off_diag / pivot or -(_EPSILON**2)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        lower = np.roll(self.beside * vector, 1)
        upper = self.beside * np.roll(vector, -1)
        return self.diagonal * vector + lower + upper

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(T - shift) x = rhs``. Partial pivoting is needed near an eigenvalue."""
        diagonal = [entry - shift for entry in self.diagonal]
        first, *rest = rhs.tolist()
        rows = [(diagonal[0], self.beside[0], 0.0, first)]
        for lower in zip(self.beside, diagonal[1:], self.beside[1:], rest):
            lower, upper = sorted([lower, rows.pop()], key=lambda row: abs(row[0]))
            factor = lower[0] and lower[0] / upper[0]
            _, pivot, superdiag, value = (b - factor * a for a, b in zip(upper, lower))
            rows += [upper, (pivot, superdiag, 0.0, value)]
        solution = [0.0, 0.0]
        for pivot, superdiag, superdiag2, value in reversed(rows):
            remainder = value - superdiag * solution[-1] - superdiag2 * solution[-2]
            solution.append(remainder / math.copysign(max(abs(pivot), _EPSILON), pivot))
        return np.array(solution[:1:-1])


class _EigenvalueInterval(NamedTuple):
    """An interval that brackets the ``number``-th largest eigenvalue (1-based)."""

    number: int
    low: float
    high: float

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    def halved(self, matrix: Tridiagonal) -> _EigenvalueInterval:
        if matrix.count_above(self.middle) >= self.number:
            return self._replace(low=self.middle)
        return self._replace(high=self.middle)


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as rows.

    Eigenvalues that are numerically zero are omitted. Repeated eigenvalues get orthogonal vectors,
    and each vector's largest-magnitude entry is positive.
    """
    scale = np.abs(covariance).sum(axis=1).max() or 1.0
    matrix, basis = Tridiagonal.of(covariance / scale)
    values = []
    vectors = np.empty((0, len(covariance)))
    for k in range(1, min(count, matrix.count_above(4 * matrix.resolution)) + 1):
        value, vector = _refine_eigenpair(
            matrix, _isolate_eigenvalue(matrix, k), vectors
        )
        validate_eigenpair(matrix, k, value, vector)
        values.append(value * scale)
        vectors = np.vstack([vectors, vector])
    vectors = vectors @ basis.T
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return np.minimum.accumulate(values), vectors * np.sign(largest_entries)


def validate_eigenpair(
    matrix: Tridiagonal, k: int, value: float, vector: np.ndarray
) -> None:
    """Raise unless the residual and inertia counts confirm the ``k``-th largest eigenpair."""
    error_bound = (
        np.linalg.norm(matrix.times(vector) - value * vector) + matrix.resolution
    )
    index_matches = (
        matrix.count_above(value + error_bound)
        < k
        <= matrix.count_above(value - error_bound)
    )
    if not (index_matches and error_bound <= _MAX_RESIDUAL):
        raise ArithmeticError(f"{value} is not certified as eigenvalue number {k}")


def _isolate_eigenvalue(matrix: Tridiagonal, k: int) -> _EigenvalueInterval:
    """Bisect until the interval holds only the ``k``-th eigenvalue and numerically equal ones."""
    interval = _EigenvalueInterval(k, 0.0, 1 + matrix.resolution)
    while interval.high - interval.low > _EPSILON:
        if matrix.count_above(interval.low) - matrix.count_above(interval.high) == 1:
            break
        interval = interval.halved(matrix)
    return interval


def _refine_eigenpair(
    matrix: Tridiagonal, interval: _EigenvalueInterval, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration, falling back to bisection if it leaves the interval."""
    initial_guess = np.random.default_rng(interval.number).normal(
        size=prev_vectors.shape[1]
    )
    shift = interval.middle
    guess = initial_guess
    was_converged = False
    for _ in range(_MAX_STEPS):
        vector = matrix.solve(shift, guess)
        for _ in range(2):
            vector -= prev_vectors @ vector @ prev_vectors
            vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        value = float(vector @ product)
        interval = interval.halved(matrix)
        in_interval = (
            interval.low - matrix.resolution
            <= value
            <= interval.high + matrix.resolution
        )
        is_converged = (
            in_interval
            and np.linalg.norm(product - value * vector) <= matrix.resolution
        )
        if is_converged and was_converged:
            break
        shift, guess = (
            (value, vector) if in_interval else (interval.middle, initial_guess)
        )
        was_converged = is_converged
    return value, vector
