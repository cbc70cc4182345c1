"""PCA projection of documents onto their first two principal axes, using subspace iteration as in `subspace`."""

import warnings
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from moodreel.models.sparse import DocumentVectors, SparseBatch
from moodreel.models.term_weights import TermWeights, noise
from moodreel.operators.layout import cached

# Oversampling the basis makes the first two axes converge within a few passes.
BASIS_RANK = 24
TOLERANCE = 1e-3
_VARIANCE_EPSILON = 1e-12


class ProjectionPlane(NamedTuple):
    """Two unit `axes` and the projection of the document mean onto them. An axis with no variance is all zeros."""

    axes: TermWeights
    origin: np.ndarray


def fit_plane(
    vectors: DocumentVectors, max_passes: int = 1000, seed: int = 0
) -> ProjectionPlane:
    """Fit the top two principal axes. Warn if their variances do not converge within `max_passes`."""
    n_rows = max(vectors.rows.count(), 1)
    sums, _ = vectors.sum_by_term(
        vectors.new_weights(lambda columns: np.zeros((1, len(columns)))), _sum_rows
    )
    mean = sums.map(lambda _, total: total / n_rows)
    raw_basis = vectors.new_weights(lambda columns: noise(seed, BASIS_RANK, columns))
    top_variances = np.full(2, -1.0)
    with cached(vectors.rows):
        for _ in range(max_passes):
            basis = _orthonormalize(raw_basis)
            origin = basis.total(lambda axes, mean_vector: axes @ mean_vector.T, mean)
            raw_basis, _ = vectors.sum_by_term(
                basis, partial(_multiply_by_covariance, origin)
            )
            covariance = (
                raw_basis.total(lambda products, axes: products @ axes.T, basis)
                / n_rows
            )
            variances, eigenvectors = np.linalg.eigh(covariance)
            previous_variances, top_variances = top_variances, variances[:-3:-1]
            if np.allclose(
                top_variances,
                previous_variances,
                rtol=TOLERANCE,
                atol=_VARIANCE_EPSILON,
            ):
                break
        else:
            warnings.warn(
                f"The principal axes have not settled after {max_passes} passes",
                stacklevel=2,
            )
    rotation = eigenvectors.T[:-3:-1] * (top_variances > _VARIANCE_EPSILON)[:, None]
    return ProjectionPlane(
        basis.map(lambda _, axes: rotation @ axes), rotation @ origin
    )


def project(vectors: DocumentVectors, plane: ProjectionPlane) -> DataFrame:
    """Project each mean-centred vector onto the plane and add its `x` and `y` coordinates as columns."""
    origin = plane.origin
    return vectors.with_columns(
        plane.axes, lambda rows, axes: rows.dot(axes) - origin, "x double, y double"
    )


def _sum_rows(rows: SparseBatch, zeros: np.ndarray) -> tuple[np.ndarray]:
    return (rows.weighted_sum(np.ones(rows.n_rows), zeros.shape[1])[None],)


def _multiply_by_covariance(
    origin: np.ndarray, rows: SparseBatch, axes: np.ndarray
) -> tuple[np.ndarray]:
    return (
        np.stack(
            [
                rows.weighted_sum(scores, axes.shape[1])
                for scores in rows.dot(axes) - origin
            ]
        ),
    )


def _orthonormalize(vectors: TermWeights) -> TermWeights:
    """Return an orthonormal basis with the same span, padded with zero vectors if the input is rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        vectors.total(lambda weights: weights @ weights.T)
    )
    is_nonzero = eigenvalues > max(
        eigenvalues[-1] * _VARIANCE_EPSILON, _VARIANCE_EPSILON**2
    )
    transform = (
        eigenvectors.T
        * (is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1)))[:, None]
    )
    return vectors.map(lambda _, weights: transform @ weights)
