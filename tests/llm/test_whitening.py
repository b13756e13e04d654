import math

import numpy as np
import pytest

from offermill.llm.eigen import compute_eigenpairs
from offermill.llm.whitening import Whitening, fit_whitening, whiten
from tests.helpers import table, collect_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SPECTRA = {
    "apart": lambda steps: 1 + steps,
    "closer than single precision": lambda steps: 1 + (steps > 0.5) + 1e-9 * steps,
    "clusters within clusters": lambda steps: 1 + 1e-16**steps,
    "equal": lambda steps: 1.0 + (steps > 0.5),
    "graded": lambda steps: 1e-18**steps,
    "singular": lambda steps: 1.0 * (steps > 0.9),
    "zero": np.zeros_like,
}


def make_symmetric_matrix(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def collect_matrix(df, column):
    return np.array([row[0] for row in collect_tuples(df.select(column))])


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_float32_eigenpairs_are_refined_to_float64_precision(spectrum, monkeypatch):
    eigh = np.linalg.eigh

    def eigh_float32_only(matrix):
        assert matrix.dtype == np.float32
        return eigh(matrix)

    monkeypatch.setattr(np.linalg, "eigh", eigh_float32_only)
    for seed, size in enumerate([1, 2, 3, 8, 64, 150] * 3):
        expected = SPECTRA[spectrum](np.linspace(0, 1, size))
        matrix, _ = make_symmetric_matrix(expected, seed)
        eigvals, eigvecs = compute_eigenpairs(matrix * 1e100)
        assert eigvals / 1e100 == pytest.approx(
            np.sort(expected)[::-1], rel=0, abs=1e-12
        )
        assert np.abs(matrix @ eigvecs - eigvecs * eigvals / 1e100).max() < 1e-14 * size
        assert np.abs(eigvecs.T @ eigvecs - np.eye(size)).max() < 1e-14 * size


def test_resolves_eigenvectors_for_eigenvalue_gaps_below_float32_precision():
    matrix, basis = make_symmetric_matrix(np.array([2, 1 + 2e-9, 1 + 1e-9, 1, 0.5]))
    assert np.abs(compute_eigenpairs(matrix)[1].T @ basis) == pytest.approx(
        np.eye(5), abs=1e-5
    )


def test_whitening_handles_large_offset_and_deduplicates_vectors(spark):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * 100).astype(int)
    shifted = np.vstack([points, *[points[:1]] * 100]) + 10**14
    df = table(spark, zip(shifted.tolist()), "vector array<long>")
    model = fit_whitening(df.repartition(3), 3)
    assert (model.n_vectors, model.sums) == (200, shifted[:200].sum(axis=0).tolist())

    eigvals, eigvecs = np.linalg.eigh(np.cov(points.T, bias=True))
    assert model.explained == pytest.approx(eigvals[:1:-1] / eigvals.sum(), rel=1e-12)
    expected = (shifted - 10**14 - points.mean(axis=0)) @ (
        eigvecs / np.sqrt(eigvals)
    )[:, :1:-1]
    actual = collect_matrix(whiten(df, model), "whitened")
    assert actual == pytest.approx(
        expected * np.sign(expected[0] * actual[0]), abs=1e-11
    )
    assert model.identity_error < 1e-12

    weighted = collect_matrix(whiten(df, fit_whitening(df, distinct=False)), "whitened")
    assert np.cov(weighted.T, bias=True) == pytest.approx(np.eye(5), abs=1e-10)


def test_handles_invalid_vectors_repeated_eigenvalues_and_zero_variance(spark):
    square_corners = [[], [2.0], [0.0, 2.0], [2.0, 2.0, 0.0]]
    invalid = [None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    df = table(
        spark,
        [(v, "old") for v in square_corners + invalid],
        "vector array<float>, whitened string",
    )
    model = fit_whitening(df := with_conflicting_columns(df), 16)
    assert (model.n_vectors, model.explained.tolist()) == (4, [0.5, 0.5])

    actual = whiten(df, model).collect()
    assert_conflicting_columns_preserved(actual)
    assert [row.whitened for row in actual[4:]] == [None] * 4
    whitened = np.array([row.whitened for row in actual[:4]])
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))


@pytest.mark.parametrize("vectors", [[], [[0.1, 0.7]] * 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    df = table(spark, zip(vectors), "vector array<double>")
    model = fit_whitening(df)
    assert (len(model.eigenvalues), model.identity_error) == (0, 0.0)
    assert collect_tuples(whiten(df, model)) == [(vector, []) for vector in vectors]


@pytest.mark.parametrize("n_vectors", [1, 40])
def test_save_load_round_trip_preserves_whitening_output(spark, folder, n_vectors):
    points = (
        np.random.default_rng(0).integers(0, 99, (n_vectors + 5, 3)) + 10**6
    ).tolist()
    train_df, test_df = (
        table(spark, zip(split), "vector array<long>")
        for split in (points[5:], points[:5])
    )
    fitted = fit_whitening(train_df)
    fitted.save(spark, f"{folder}/projection")
    loaded = Whitening.load(spark, f"{folder}/projection")
    assert (loaded.sums, loaded.identity_error) == (fitted.sums, fitted.identity_error)
    assert collect_tuples(whiten(test_df, loaded)) == collect_tuples(
        whiten(test_df, fitted)
    )
