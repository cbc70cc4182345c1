"""Euclidean k-means on sparse document vectors.

MLlib initializes centroids from individual documents. Short texts share few words, so this often produces singleton
clusters, and each restart requires a full refit. Here centroids are initialized as random directions, which split
the documents evenly, and multiple initializations share each pass over the data.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import array_sum
from moodreel.models.sparse import DocumentVectors, SparseBatch
from moodreel.models.term_weights import TermWeights, noise, squared_norms
from moodreel.operators.layout import cached
from moodreel.operators.term_matrix import TermMatrix
from moodreel.sources.scratch import materialize

N_CLUSTERS = 7

# All initializations run for this many passes; the best then continues until no centroid shift exceeds the tolerance.
TRIAL_PASSES = 6
TOLERANCE = 1e-4
_PERTURBATION = 1e-9


def fit_centroids(
    vectors: DocumentVectors,
    n_clusters: int = N_CLUSTERS,
    n_starts: int = 10,
    max_iterations: int = 1000,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> TermWeights:
    """Fit centroids with Lloyd's algorithm, keeping the best of `n_starts` random initializations."""
    centres = vectors.new_weights(
        lambda columns: _PERTURBATION * noise(seed, n_starts * n_clusters, columns)
    )
    with cached(vectors.rows):
        for iteration in range(1, max_iterations + 1):
            sums, stats = vectors.sum_by_term(
                centres, partial(_cluster_totals, n_clusters, squared_norms(centres))
            )
            if not stats:
                return centres.map(lambda _, weights: weights[:n_clusters])
            sizes, errors = (stat.reshape(-1, n_clusters) for stat in stats)
            new_centres = _update_centroids(sums, sizes, errors, seed, iteration)
            best_indices = errors.sum(axis=1).argmin() * n_clusters + np.arange(
                n_clusters
            )
            shifts = np.sqrt(
                new_centres.total(
                    lambda new, old: np.square(new - old).sum(axis=1), centres
                )
            )
            is_done = (
                iteration == max_iterations or shifts[best_indices].max() <= tolerance
            )
            should_prune = new_centres.n_vectors > n_clusters and (
                is_done or iteration == TRIAL_PASSES
            )
            centres = (
                new_centres.map(lambda _, weights: weights[best_indices])
                if should_prune
                else new_centres
            )
            if is_done:
                break
    return centres


def assign_clusters(vectors: DocumentVectors, centres: TermWeights) -> DataFrame:
    """Return the document rows with the nearest centroid's index as `cluster` and the `distance` to it."""
    centre_sq_norms = squared_norms(centres)

    def find_nearest(rows: SparseBatch, weights: np.ndarray) -> list[np.ndarray]:
        sq_distances = rows.squared_distances(weights, centre_sq_norms)
        return [
            sq_distances.argmin(axis=0).astype(np.int32),
            np.sqrt(sq_distances.min(axis=0)),
        ]

    return vectors.with_columns(centres, find_nearest, "cluster int, distance double")


def cluster_documents(
    vectors: DocumentVectors, n_clusters: int = N_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Fit k-means and return the document rows with `cluster` and `distance`."""
    return assign_clusters(vectors, fit_centroids(vectors, n_clusters, seed=seed))


def find_theme_members(
    matrix: TermMatrix, term: str, n_clusters: int = N_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return `(film_id, cluster, theme_weight)` rows for the cluster with the highest mean weight for `term`.

    Ties go to the lowest cluster index. The result is empty if no cluster has a positive mean weight.
    """
    weight = array_sum(F.filter("cells", lambda cell: cell["term"] == term)["weight"])
    vectors = DocumentVectors.from_matrix(
        TermMatrix(matrix.terms, matrix.documents.withColumn("theme_weight", weight))
    )
    clustered_df = cluster_documents(vectors, n_clusters, seed)
    members_df = materialize(
        clustered_df.select("film_id", "cluster", "theme_weight"), "members"
    )
    means_df = (
        members_df.groupBy("cluster")
        .agg(F.avg("theme_weight").alias("mean"))
        .filter(F.col("mean") > 0)
    )
    top_cluster_df = means_df.agg(
        F.min_by("cluster", F.struct(-F.col("mean"), "cluster"))
    )
    return members_df.filter(F.col("cluster") == top_cluster_df.scalar())


def _cluster_totals(
    n_clusters: int, lengths: np.ndarray, rows: SparseBatch, centres: np.ndarray
) -> list[np.ndarray]:
    """Compute the vector sum, size and sum of squared errors for each cluster of each initialization."""
    sums, sizes, errors = [], [], []
    for sq_distances in np.split(
        rows.squared_distances(centres, lengths), len(centres) // n_clusters
    ):
        labels = sq_distances.argmin(axis=0)
        sums.append(rows.group_sums(labels, n_clusters, centres.shape[1]))
        sizes.append(np.bincount(labels, minlength=n_clusters))
        errors.append(np.bincount(labels, sq_distances.min(axis=0), n_clusters))
    return [np.concatenate(parts) for parts in (sums, sizes, errors)]


def _update_centroids(
    sums: TermWeights, sizes: np.ndarray, errors: np.ndarray, seed: int, iteration: int
) -> TermWeights:
    # Reseed each empty cluster near the highest-error cluster of its initialization, splitting it on the next pass.
    indices = np.arange(sizes.size).reshape(sizes.shape)
    is_empty = sizes == 0
    source_indices = np.where(
        is_empty, indices[:, :1] + errors.argmax(axis=1, keepdims=True), indices
    ).ravel()
    divisors = np.maximum(sizes, 1).reshape(-1, 1)
    noise_scales = _PERTURBATION * is_empty.reshape(-1, 1)

    def compute_means(columns: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (totals / divisors)[source_indices] + noise_scales * noise(
            seed, len(totals), columns, iteration
        )

    return sums.map(compute_means)
