"""2D document embedding using landmark-based t-SNE (van der Maaten and Hinton, 2008).

Standard t-SNE compares every pair of documents. Here k-means reduces the documents to a fixed number of landmarks,
t-SNE embeds the landmarks, and each document is then positioned independently against them with the same objective.
The cost is linear in the number of documents, and new documents can be projected onto an existing embedding.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.randomness import standard_normals
from moodreel.models.clusters import fit_centroids
from moodreel.models.sparse import DocumentVectors, SparseBatch
from moodreel.models.term_weights import TermWeights, squared_norms

N_LANDMARKS = 64
# Maximum centroid shift at convergence. It can be loose because landmarks only need to cover the documents.
LANDMARK_TOLERANCE = 0.05
# Effective number of neighbouring landmarks per point.
PERPLEXITY = 10
LAYOUT_STEPS = 400
EXAGGERATED_STEPS = 100
PLACEMENT_STEPS = 15
# Jitter keeps duplicate texts from overlapping in a plot. It is much smaller than the distance between landmarks.
JITTER = 1e-3


class Landmarks(NamedTuple):
    """Landmark unit vectors in term space (`directions`) and their 2D coordinates (`places`)."""

    directions: TermWeights
    places: np.ndarray


def embed_documents(
    vectors: DocumentVectors,
    n_landmarks: int = N_LANDMARKS,
    seed: int = 0,
    tolerance: float = LANDMARK_TOLERANCE,
) -> DataFrame:
    """Return `(film_id, x, y)` for each non-empty document. The vectors should be L2-normalized.

    More landmarks give a finer embedding. The cost per document is linear in the number of landmarks.
    """
    non_empty = replace(vectors, rows=vectors.rows.filter(F.size("columns") > 0))
    return project_documents(
        non_empty, fit_landmarks(non_empty, n_landmarks, seed, tolerance), seed
    )


def fit_landmarks(
    vectors: DocumentVectors,
    n_landmarks: int = N_LANDMARKS,
    seed: int = 0,
    tolerance: float = LANDMARK_TOLERANCE,
) -> Landmarks:
    """Run k-means until no centroid moves more than `tolerance`, then embed the centroids with t-SNE."""
    centroids = fit_centroids(
        vectors, n_landmarks, n_starts=1, seed=seed, tolerance=tolerance
    )
    norms = np.sqrt(squared_norms(centroids))[:, None]
    directions = centroids.map(lambda _, weights: weights / norms)
    return Landmarks(
        directions,
        _compute_layout(
            2 - 2 * directions.total(lambda weights: weights @ weights.T), seed
        ),
    )


def project_documents(
    vectors: DocumentVectors, landmarks: Landmarks, seed: int = 0
) -> DataFrame:
    """Position each document independently against fixed landmarks and return `(film_id, x, y)`."""
    anchors = landmarks.places

    def project_batch(batch: SparseBatch, directions: np.ndarray) -> np.ndarray:
        return _optimize_positions(
            _compute_affinities(
                batch.squared_distances(directions, np.ones(len(anchors))).T
            ),
            anchors,
        ).T

    projected_df = vectors.with_columns(
        landmarks.directions, project_batch, "x double, y double"
    )
    with_noise_df = projected_df.withColumn(
        "noise", standard_normals(2, seed, "jitter", "film_id")
    )
    coordinates = [
        (F.col(axis) + JITTER * F.col("noise")[i]).alias(axis)
        for i, axis in enumerate("xy")
    ]
    return with_noise_df.select("film_id", *coordinates)


def _compute_affinities(squared_distances: np.ndarray) -> np.ndarray:
    """Return Gaussian neighbour probabilities per row, binary-searching the bandwidth to match PERPLEXITY."""
    shifted = squared_distances - squared_distances.min(axis=1, keepdims=True)
    log_precision = np.full((len(shifted), 1), 4.0)
    for step in 4 * 0.5 ** np.arange(12):
        precision = np.exp(log_precision)
        kernel = np.exp(-precision * shifted)
        total = kernel.sum(axis=1, keepdims=True)
        entropy = (
            np.log(total)
            + precision * (kernel * shifted).sum(axis=1, keepdims=True) / total
        )
        log_precision += np.where(entropy > np.log(PERPLEXITY), step, -step)
    return kernel / total


def _compute_layout(squared_distances: np.ndarray, seed: int) -> np.ndarray:
    n = len(squared_distances)
    off_diagonal = ~np.eye(n, dtype=bool)
    affinities = np.zeros((n, n))
    affinities[off_diagonal] = _compute_affinities(
        squared_distances[off_diagonal].reshape(n, n - 1)
    ).ravel()
    affinities = (affinities + affinities.T) / (2 * n)

    positions = np.random.default_rng(seed).normal(scale=0.01, size=(n, 2))
    velocity = 0
    for step in range(LAYOUT_STEPS):
        kernel = off_diagonal / (1 + _squared_distances(positions, positions))
        exaggeration = 4 if step < EXAGGERATED_STEPS else 1
        force_weights = (exaggeration * affinities - kernel / kernel.sum()) * kernel
        velocity = 0.8 * velocity + n / 4 * _net_force(
            force_weights, positions, positions
        )
        positions = positions + velocity
    return positions


def _optimize_positions(affinities: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    points = anchors[affinities.argmax(axis=1)]
    for _ in range(PLACEMENT_STEPS):
        kernel = 1 / (1 + _squared_distances(points, anchors))
        force_weights = (
            affinities - kernel / kernel.sum(axis=1, keepdims=True)
        ) * kernel
        points = points + _net_force(force_weights, points, anchors) / (
            affinities * kernel
        ).sum(axis=1, keepdims=True)
    return points


def _net_force(
    force_weights: np.ndarray, points: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    return force_weights @ anchors - force_weights.sum(axis=1, keepdims=True) * points


def _squared_distances(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(anchors).sum(axis=1)
        - 2 * points @ anchors.T
    )
