"""Train a sentiment model on labelled posts using pretrained word vectors."""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.matrices import to_list_array, to_matrix
from moodreel.functions.values import value_counts
from moodreel.models.sentiment import SentimentModel
from moodreel.operators.vocabulary import (
    VOCABULARY_SIZE,
    align_embeddings,
    encode_sequences,
    fit_vocabulary,
)
from moodreel.operators.word_vectors import VECTOR_DIMENSIONS
from moodreel.sources.scratch import materialize


def fit_sentiment_model(
    posts: DataFrame,
    word_vectors: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    dimensions: int = VECTOR_DIMENSIONS,
    token_prior_std: float = 0.15,
    embedding_prior_std: float = 0.5,
    max_iterations: int = 200,
) -> SentimentModel:
    """Fit a vocabulary and token weights to `(line_no, text, label)` rows using MLlib logistic regression.

    The features are the counts of a text's last in-vocabulary tokens and the sum of their pretrained embeddings. Both
    are additive, so the model reduces to one weight per token: its count coefficient plus its embedding's contribution.
    This lets rare words share information with similar ones. `token_prior_std` and `embedding_prior_std` set the
    Gaussian priors on the two sets of coefficients. Warns if training does not converge within `max_iterations`.
    """
    n_posts = posts.count()
    if n_posts == 0:
        return SentimentModel(
            posts.select(F.col("text").alias("token"), F.lit(0.0).alias("weight"))
        )

    vocabulary = materialize(fit_vocabulary(posts, vocabulary_size), "vocabulary")
    # Collects at most `vocabulary_size` rows to the driver, regardless of the number of posts and vectors.
    aligned = (
        align_embeddings(vocabulary, word_vectors, dimensions, vocabulary_size)
        .toArrow()
        .sort_by("token_id")
    )
    embeddings = _scale_to_median_norm(
        to_matrix(aligned["vector"].combine_chunks()),
        embedding_prior_std / token_prior_std,
    )

    lr_model = LogisticRegression(
        regParam=1 / (n_posts * token_prior_std**2),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    ).fit(_build_features(encode_sequences(posts, ["line_no"], vocabulary), embeddings))
    if lr_model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The sentiment model has not converged after {max_iterations} iterations",
            stacklevel=2,
        )

    token_coefs, embedding_coefs = np.split(
        lr_model.coefficients.toArray(), [len(embeddings)]
    )
    weights = pa.table(
        {
            "token": aligned["token"],
            "weight": token_coefs + embeddings @ embedding_coefs,
        }
    ).drop_null()
    return SentimentModel(
        posts.sparkSession.createDataFrame(weights).coalesce(1), lr_model.intercept
    )


def _scale_to_median_norm(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors * np.float64(
        target_norm / np.median(norms[norms > 0]) if norms.any() else 0
    )


def _build_features(sequences: DataFrame, embeddings: np.ndarray) -> DataFrame:
    n_ids, dimensions = embeddings.shape
    broadcast_embeddings = sequences.sparkSession.sparkContext.broadcast(embeddings)

    @F.arrow_udf("array<double>")
    def sum_embeddings(token_ids: pa.Array) -> pa.Array:
        return to_list_array(
            sum(broadcast_embeddings.value[ids] for ids in to_matrix(token_ids).T)
        )

    raw_features_df = sequences.select(
        "label",
        value_counts(F.array_remove("token_ids", 0)).alias("counts"),
        sum_embeddings("token_ids").alias("summed"),
    )
    # Spark has no function to build a sparse vector, but it can read one from Parquet. Iterative training benefits
    # from materialized input anyway, so write a struct in the VectorUDT layout and read it back as a vector.
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(n_ids + dimensions).alias("size"),
        F.concat(
            "counts.value", F.sequence(F.lit(n_ids), F.lit(n_ids + dimensions - 1))
        ).alias("indices"),
        F.concat("counts.n", "summed").alias("values"),
    )
    schema = raw_features_df.select("label").schema.add("features", VectorUDT())
    return materialize(
        raw_features_df.select("label", vector.alias("features")), "features", schema
    )
