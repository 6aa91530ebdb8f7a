from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlab.llm.spectrum import Tridiagonal, validate_eigenpair, leading_eigenpairs
from cohortlab.llm.whitening import whiten
from cohortlab.sources.small import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": np.logspace(-9, 3, 20),
    "tied": [5] * 6 + [3] * 9 + [1] * 5,
    "nearly tied": 1 + np.logspace(-16, -8, 24),
    "all equal": [7] * 20,
    "rank three": [4, 2, 2] + [0] * 27,
    "one": [3],
}


def make_matrix_with_spectrum(eigenvalues, seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    return basis * eigenvalues @ basis.T


def table(spark, rows, element_type: str = "double"):
    return with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def whiten_with_numpy(rows: list[tuple], n_components: int) -> list[tuple]:
    """Compute the expected whitened rows using exact sums and a full eigendecomposition."""
    distinct = np.array(sorted({tuple(vector) for _, vector in rows}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = ((n * distinct - sums) / n).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = []
    for component, eigenvalue, axis in zip(
        range(1, n_components + 1), eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        oriented_axis = axis * np.sign(axis[np.abs(axis).argmax()])
        for vec_id, vector in rows:
            scaled = n * np.array(vector, object) - sums
            whitened = float(scaled / n @ oriented_axis / math.sqrt(eigenvalue))
            variance_ratio = float(eigenvalue / eigenvalues.sum())
            expected.append(
                (vec_id, component, n, scaled @ scaled, whitened, variance_ratio, 0.0)
            )
    return expected


def test_count_above_counts_eigenvalues_greater_than_shift():
    eigenvalues = np.linspace(-0.9, 0.9, 15)
    matrix, _ = Tridiagonal.of(make_matrix_with_spectrum(eigenvalues))
    for shift in np.linspace(-1, 1, 50):
        assert matrix.count_above(shift) == (eigenvalues > shift).sum()
    assert Tridiagonal([0.5, 0.5], [0.25, 0.0]).count_above(0.5) == 1


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = np.array(SPECTRA[name], float)
    expected = np.sort(spectrum[spectrum > 0])[::-1][:16]
    tolerance = 1e-13 * spectrum.max()
    for matrix in [
        np.diag(spectrum),
        *(make_matrix_with_spectrum(spectrum, seed) for seed in range(10)),
    ]:
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
        assert eigenvalues == pytest.approx(expected, rel=0, abs=2 * tolerance)
        assert (
            np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
            <= tolerance
        )
        assert (
            np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max()
            <= 1e-13
        )


def test_isolated_eigenvalues_converge_in_few_solves(monkeypatch):
    shifts, original_solve = [], Tridiagonal.solve

    def solve_spy(matrix, shift, rhs):
        shifts.append(shift)
        return original_solve(matrix, shift, rhs)

    monkeypatch.setattr(Tridiagonal, "solve", solve_spy)
    leading_eigenpairs(make_matrix_with_spectrum(SPECTRA["spread"]), 16)
    assert len(shifts) <= 8 * 16


def test_validate_eigenpair_rejects_wrong_rank_or_eigenvalue():
    matrix = Tridiagonal([0.9, 0.5, 0.1], [0.0] * 3)
    second_eigenvector = np.array([0.0, 1, 0])
    validate_eigenpair(matrix, 2, 0.5, second_eigenvector)
    for rank, eigenvalue in [(1, 0.5), (3, 0.5), (2, 0.6)]:
        with pytest.raises(ArithmeticError):
            validate_eigenpair(matrix, rank, eigenvalue, second_eigenvector)


def test_whiten_preserves_large_integer_precision_and_fits_on_distinct_vectors(spark):
    deviations = np.random.default_rng(1).normal(size=(200, 24)) * np.arange(3, 27)
    vectors = (deviations.astype(np.int64) + 10**17).tolist()
    rows = [
        *enumerate(vectors + vectors[:1] * 100),
        (0, vectors[0]),
        (None, vectors[1]),
    ]
    assert_rows(
        whiten(table(spark, rows, "bigint")),
        whiten_with_numpy(rows, 16),
        tolerance=1e-10,
    )


def test_whiten_drops_invalid_vectors_and_zero_variance_components_per_length(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 0.0],
    ]
    collinear_rows = [(1, [0.0, 0.0]), (2, [1.0, 2.0]), (3, [5.0, 10.0])]
    full_rank_rows = list(
        enumerate(np.random.default_rng(2).normal(size=(9, 3)).tolist(), 10)
    )
    rows = [
        *enumerate(invalid_vectors, 50),
        *collinear_rows,
        *full_rank_rows,
        (30, [1.0] * 5),
        (31, [1.0] * 5),
    ]
    assert_rows(
        whiten(table(spark, rows)),
        whiten_with_numpy(collinear_rows, 1) + whiten_with_numpy(full_rank_rows, 3),
    )


def test_deviation_is_null_on_int64_overflow(spark):
    result_df = whiten(table(spark, [(1, [0]), (2, [2**40])], "bigint"))
    assert_rows(
        result_df, [(1, 1, 2, None, -1.0, 1.0, 0.0), (2, 1, 2, None, 1.0, 1.0, 0.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert whiten(table(spark, [])).isEmpty()
