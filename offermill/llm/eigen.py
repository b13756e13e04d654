"""Mixed-precision eigendecomposition by iterative refinement (Ogita and Aishima, 2018, 2019).

Eigenvectors are computed in single precision and refined to double. A refinement step uses only
matrix products, and doubles the number of correct digits in every eigenvector whose eigenvalue is
well separated. Eigenvalues too close to resolve at the current accuracy form clusters. Each cluster
is shifted to zero, where single precision can resolve its members, and solved separately.
"""

import numpy as np

MAX_ITERATIONS = 12


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues, descending, and its unit eigenvectors as columns.

    Each vector's largest-magnitude component is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis.
    """
    scale = np.abs(matrix).max() or 1.0
    matrix = matrix / scale
    vectors = _single_precision_eigenvectors(matrix)
    for _ in range(MAX_ITERATIONS):
        refined, error = _refine_eigenvectors(matrix, vectors)
        if error <= 16 * len(matrix) * np.finfo(float).eps:
            break
        vectors = refined
    else:
        raise ArithmeticError(f"the eigenvectors are still off by {error:.1e}")
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    descending_order = np.argsort(-values, kind="stable")
    return scale * values[descending_order], vectors[:, descending_order]


def _single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / (np.abs(matrix).max() or 1.0)
    return np.linalg.eigh(scaled.astype(np.float32))[1].astype(float)


def _refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return refined eigenvectors and the input's orthonormality plus diagonalization error."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    # Symmetrize both exactly so their rounding errors do not break the vectors' orthogonality.
    residual = (residual + residual.T) / 2
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(residual))
    spectral_radius = np.abs(values).max() or 1.0
    error = np.linalg.norm(
        projected - np.diag(values)
    ) / spectral_radius + np.linalg.norm(residual)

    # An eigenvalue gap of ten times the error keeps corrections small enough to converge.
    ascending_order = np.argsort(values)
    is_gap = np.diff(values[ascending_order]) > 10 * spectral_radius * error
    cluster_ids = np.append(0, is_gap.cumsum())[np.argsort(ascending_order)]
    correction = residual / 2
    is_separated = cluster_ids != cluster_ids[:, None]
    np.divide(
        projected + values * residual,
        values - values[:, None],
        correction,
        where=is_separated,
    )
    vectors = vectors + vectors @ correction

    for cluster in np.split(ascending_order, np.flatnonzero(is_gap) + 1):
        if len(cluster) > 1:
            basis = vectors[:, cluster]
            shifted = basis.T @ (matrix @ basis - values[cluster].mean() * basis)
            vectors[:, cluster] = (
                basis @ np.linalg.qr(_single_precision_eigenvectors(shifted)).Q
            )
    return vectors, error
