"""Latent Dirichlet allocation (LDA) topic model, fitted by online variational Bayes (Hoffman, Blei and Bach, 2010).

In each pass, tasks infer their documents' topic mixtures and sum the expected topic-term counts. MLlib's
optimizer does the same but samples with replacement, so each of its passes misses about a third of the documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.matrices import to_list_array
from moodreel.functions.values import array_sum
from moodreel.models.sparse import MAX_BROADCAST_WIDTH, DocumentVectors, SparseBatch
from moodreel.models.term_weights import TermWeights, noise
from moodreel.operators.layout import cached
from moodreel.operators.ordering import order_groups
from moodreel.operators.term_matrix import TermMatrix

N_TOPICS = 6
LEARNING_DECAY = 0.7
INIT_SPREAD = 0.2
# Small online updates are slow to move away from the near-uniform initialization, so warm up with a step size of 1.
WARM_UP_PASSES = 4
# Number of E-step iterations per document during training and during final inference.
FITTING_STEPS, FINAL_STEPS = 8, 40


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model: topic-term `pseudo_counts`, plus the training vocabulary and documents."""

    pseudo_counts: TermWeights
    terms: DataFrame
    vectors: DocumentVectors

    def term_weights(self) -> DataFrame:
        """Return `(topic, term, weight, term_rank)` with each term's probability and 1-based rank in each topic."""
        totals = _topic_totals(self.pseudo_counts)
        probs_df = self.pseudo_counts.map(lambda _, counts: counts / totals).to_table(
            self.terms.sparkSession
        )
        joined_df = self.terms.join(probs_df, F.col("term_id") == F.col("column"))
        weights_df = joined_df.select(
            F.posexplode("weights").alias("topic", "weight"), "term"
        )
        rows, ordering = order_groups(weights_df, ["topic"], [F.desc("weight"), "term"])
        ranked_df = ordering.position(rows, "position")
        return ranked_df.select(
            "topic",
            "term",
            "weight",
            (F.col("position") + 1).cast("int").alias("term_rank"),
        )

    def mixtures(self) -> DataFrame:
        """Return each document's `total_weight`, topic `mixture` and `main_topic`. The last two are null if it is empty."""

        def infer_mixtures(rows: SparseBatch, affinities: np.ndarray) -> list[pa.Array]:
            topic_counts, _ = _infer_topics(rows, affinities, FINAL_STEPS)
            return [to_list_array((topic_counts / topic_counts.sum(axis=0)).T)]

        mixtures_df = self.vectors.with_columns(
            _exp_dirichlet_expectation(self.pseudo_counts),
            infer_mixtures,
            "shares array<double>",
        ).select(
            "film_id",
            array_sum(F.col("weights")).alias("total_weight"),
            F.when(F.size("weights") > 0, F.col("shares")).alias("mixture"),
        )
        return mixtures_df.withColumn(
            "main_topic",
            (F.array_position("mixture", F.array_max("mixture")) - 1).cast("int"),
        )


def fit_topics(
    matrix: TermMatrix,
    n_topics: int = N_TOPICS,
    passes: int = 2,
    learning_offset: float = 1.0,
    seed: int = 0,
    max_broadcast_width: int = MAX_BROADCAST_WIDTH,
) -> TopicModel:
    """Fit LDA to counts, or weights treated as fractional counts. A larger `learning_offset` shrinks online updates."""
    vectors = DocumentVectors.from_matrix(matrix, max_broadcast_width)
    counts = vectors.new_weights(
        lambda columns: 1 + INIT_SPREAD * noise(seed, n_topics, columns)
    )
    with cached(vectors.rows):
        for step_size in [1.0] * WARM_UP_PASSES + [
            (learning_offset + n) ** -LEARNING_DECAY for n in range(passes)
        ]:
            expected_counts, _ = vectors.sum_by_term(
                _exp_dirichlet_expectation(counts), _sum_topic_term_weights
            )
            counts = counts.map(
                lambda _, old, new: old + step_size * (1 / n_topics + new - old),
                expected_counts,
            )
    return TopicModel(counts, matrix.terms, vectors)


def get_top_topic_terms(term_weights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return `(topic, terms)` with each topic's `top_n` terms in descending order of weight."""
    sorted_terms = F.sort_array(F.collect_list(F.struct("term_rank", "term")))["term"]
    return (
        term_weights.filter(F.col("term_rank") <= top_n)
        .groupBy("topic")
        .agg(sorted_terms.alias("terms"))
    )


def _sum_topic_term_weights(
    rows: SparseBatch, affinities: np.ndarray
) -> list[np.ndarray]:
    _, expected_counts = _infer_topics(rows, affinities, FITTING_STEPS)
    return [
        np.stack(
            [
                np.bincount(rows.column, counts, affinities.shape[1])
                for counts in expected_counts
            ]
        )
    ]


def _infer_topics(
    rows: SparseBatch, affinities: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step. Return topic pseudo-counts per document and expected topic counts per non-zero entry."""
    entry_affinities = affinities.take(rows.column, axis=1)
    topic_counts = np.ones((len(affinities), rows.n_rows))
    for _ in range(n_steps):
        expected_counts = np.exp(_digamma(topic_counts)).take(rows.row, axis=1)
        expected_counts *= entry_affinities
        expected_counts *= rows.weight / expected_counts.sum(axis=0)
        topic_counts = 1 / len(affinities) + rows.row_sums(expected_counts)
    return topic_counts, expected_counts


def _exp_dirichlet_expectation(pseudo_counts: TermWeights) -> TermWeights:
    """Return the exponential of each term's expected log-probability in each topic."""
    totals = _topic_totals(pseudo_counts)
    return pseudo_counts.map(
        lambda _, counts: np.exp(_digamma(counts) - _digamma(totals))
    )


def _topic_totals(pseudo_counts: TermWeights) -> np.ndarray:
    return pseudo_counts.total(lambda counts: counts.sum(axis=1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to four decimals using three recurrence steps and the asymptotic series."""
    shifted = x + 3
    return (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        - 1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
    )
