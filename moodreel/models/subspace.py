"""PCA by subspace iteration (Halko, Martinsson and Tropp, 2011).

MLlib's PCA builds the full covariance matrix on one node. Here it is never materialized: each pass over the data
computes its product with a low-rank basis, so memory is linear rather than quadratic in the number of features.
"""

from typing import NamedTuple

import numpy as np


class SubspaceStep(NamedTuple):
    """Principal axes within a basis, by descending variance, and a refined basis for the next pass. Vectors are rows."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    next_basis: np.ndarray


def generate_random_basis(rank: int, width: int, seed: int) -> np.ndarray:
    """Generate `min(rank, width)` random orthonormal vectors."""
    return _orthonormalize(np.random.default_rng(seed).standard_normal((rank, width)))


def compute_subspace_step(
    basis: np.ndarray, n_rows: int, row_sum: np.ndarray, product: np.ndarray
) -> SubspaceStep:
    """Compute one iteration from the aggregates of a pass over X: the sum of its rows and `product = basis @ X.T @ X`."""
    mean = row_sum / n_rows
    basis_times_covariance = product / n_rows - np.outer(basis @ mean, mean)
    variances, eigenvectors = np.linalg.eigh(basis_times_covariance @ basis.T)
    axes = eigenvectors.T[::-1] @ basis
    return SubspaceStep(
        mean,
        axes,
        np.maximum(variances[::-1], 0),
        _orthonormalize(basis_times_covariance),
    )


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.linalg.qr(vectors.T).Q.T)
