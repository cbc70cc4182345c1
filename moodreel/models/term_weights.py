"""Dense weight matrices for text models: a small number of vectors, each with one weight per term.

A matrix is a local array if it is small enough to broadcast, and otherwise a DataFrame with one row per term.
Training code uses their shared interface, so the representation affects the query plan but not the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodreel.functions.matrices import to_list_array, to_matrix
from moodreel.functions.randomness import splitmix64_mix
from moodreel.models.arrays import sum_over_partitions
from moodreel.sources.scratch import materialize

TABLE_SCHEMA = "column bigint, weights array<double>"


@dataclass(frozen=True)
class LocalWeights:
    """Weights held in an in-memory `array` of shape (vectors, terms)."""

    array: np.ndarray

    @property
    def n_vectors(self) -> int:
        return len(self.array)

    def map(self, function: Callable[..., np.ndarray], *others: Self) -> Self:
        """Build a new matrix with `function(columns, weights, *other_weights)`, which must work on any column subset."""
        return type(self)(
            function(
                np.arange(self.array.shape[1]),
                self.array,
                *(other.array for other in others),
            )
        )

    def total(self, function: Callable[..., np.ndarray], *others: Self) -> np.ndarray:
        """Sum `function(weights, *other_weights)` over disjoint column subsets. Each result should be a small array."""
        return function(self.array, *(other.array for other in others))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame with TABLE_SCHEMA and one row per term."""
        return spark.createDataFrame(
            to_weights_table(np.arange(self.array.shape[1]), self.array)
        )


@dataclass(frozen=True)
class DistributedWeights:
    """Weights held in a materialized `table` with TABLE_SCHEMA. Has the same interface as `LocalWeights`."""

    table: DataFrame
    n_vectors: int

    def map(self, function: Callable[..., np.ndarray], *others: Self) -> Self:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = batch["column"].to_numpy()
                yield from to_weights_table(
                    columns, function(columns, *_batch_to_matrices(batch))
                ).to_batches()

        empty_matrices = (np.zeros((matrix.n_vectors, 0)) for matrix in (self, *others))
        n_vectors = len(function(np.zeros(0, np.int64), *empty_matrices))
        return type(self)(
            materialize(
                self._beside(others).mapInArrow(map_batches, TABLE_SCHEMA), "weights"
            ),
            n_vectors,
        )

    def total(self, function: Callable[..., np.ndarray], *others: Self) -> np.ndarray:
        def aggregate_batches(
            batches: Iterator[pa.RecordBatch], _: dict
        ) -> Iterator[dict]:
            return (
                {"total": function(*_batch_to_matrices(batch))} for batch in batches
            )

        return sum_over_partitions(self._beside(others), aggregate_batches, {})["total"]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.table

    def _beside(self, others: tuple[Self, ...]) -> DataFrame:
        joined_df = self.table
        for i, other in enumerate(others):
            joined_df = joined_df.join(
                other.table.toDF("column", f"other_{i}"), "column"
            )
        return joined_df


TermWeights = LocalWeights | DistributedWeights


def to_weights_table(columns: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Convert matrix columns to the rows of an Arrow table with TABLE_SCHEMA."""
    return pa.table(
        {
            "column": columns.astype(np.int64),
            "weights": to_list_array(weights.T.astype(np.float64)),
        }
    )


def noise(
    seed: int, n_vectors: int, columns: np.ndarray, draw_index: int = 0
) -> np.ndarray:
    """Generate uniform noise from -1 to 1 that is deterministic per matrix position, regardless of partitioning."""
    keys = np.random.default_rng([seed, draw_index]).integers(
        2**64, size=(n_vectors, 1), dtype=np.uint64
    )
    return (
        splitmix64_mix(keys ^ splitmix64_mix(columns.astype(np.uint64))).view(np.int64)
        / 2**63
    )


def squared_norms(matrix: TermWeights) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    return matrix.total(lambda weights: np.square(weights).sum(axis=1))


def _batch_to_matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [to_matrix(weights).T for weights in batch.columns[1:]]
