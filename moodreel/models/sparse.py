"""Sparse document vectors: a materialized table for iterative training, and batch operations for use in tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodreel.functions.matrices import to_matrix
from moodreel.models.arrays import choose_num_partitions, sum_over_partitions
from moodreel.models.term_weights import (
    TABLE_SCHEMA,
    LocalWeights,
    TermWeights,
    DistributedWeights,
    to_weights_table,
)
from moodreel.operators.term_matrix import TermMatrix
from moodreel.sources.scratch import materialize

MAX_BROADCAST_WIDTH = 2**16
CHUNK_CELLS = 2**19


@dataclass(frozen=True)
class DocumentVectors:
    """A materialized `(film_id, columns, weights)` table. Each row's column indices are unique and less than `width`.

    Models of up to `max_broadcast_width` terms are broadcast. For wider ones, documents are hash-partitioned into
    chunks of about `chunk_cells` entries, and each chunk is joined with the weights of the terms it uses. Callbacks
    have the same interface either way: they receive a batch of rows and the model weights that its columns index into.
    """

    rows: DataFrame
    width: int
    max_broadcast_width: int = MAX_BROADCAST_WIDTH
    chunk_cells: int = CHUNK_CELLS

    @classmethod
    def from_matrix(
        cls, matrix: TermMatrix, max_broadcast_width: int = MAX_BROADCAST_WIDTH
    ) -> Self:
        """Build vectors from a term matrix, using term ids as column indices. Other document columns are preserved."""
        arrays = {"columns": F.col("cells.term_id"), "weights": F.col("cells.weight")}
        vectors_df = materialize(
            matrix.documents.withColumns(arrays).drop("cells"), "vectors"
        )
        return cls(vectors_df, max(matrix.terms.count(), 1), max_broadcast_width)

    def new_weights(
        self, initializer: Callable[[np.ndarray], np.ndarray]
    ) -> TermWeights:
        """Create a weight matrix of this width. `initializer(columns)` must work on any subset of columns."""
        if self.width <= self.max_broadcast_width:
            return LocalWeights(initializer(np.arange(self.width)))
        zeros_df = (
            self.rows.sparkSession.range(self.width)
            .select("id", F.array(F.lit(0.0)))
            .toDF("column", "weights")
        )
        return DistributedWeights(zeros_df, 1).map(
            lambda columns, _: initializer(columns)
        )

    def sum_by_term(
        self,
        model: TermWeights,
        aggregate_fn: Callable[["SparseBatch", np.ndarray], Sequence[np.ndarray]],
    ) -> tuple[TermWeights, list[np.ndarray]]:
        """Sum the results of `aggregate_fn(batch, weights)` over all documents in one pass.

        The callback returns an array shaped like `weights`, followed by any number of statistics with one value per
        model vector. If there are no documents, the sum is all zeros and the list of statistics is empty.
        """
        if isinstance(model, LocalWeights):

            def aggregate_batches(
                batches: Iterator[pa.RecordBatch], shared: dict
            ) -> Iterator[dict]:
                for batch in batches:
                    sums, *stats = aggregate_fn(
                        SparseBatch(*batch.columns), shared["model"]
                    )
                    yield {"sums": sums, "tallies": np.array(stats)}

            vectors_df = self.rows.select("columns", "weights")
            totals = sum_over_partitions(
                vectors_df, aggregate_batches, {"model": model.array}, self._n_partials
            )
            return LocalWeights(totals.get("sums", np.zeros_like(model.array))), list(
                totals.get("tallies", [])
            )

        def aggregate_chunk(
            _: pa.Table, batch: SparseBatch, columns: np.ndarray, weights: np.ndarray
        ) -> pa.Table:
            # Store the statistics under column indices -1, -2, ... so the same aggregation sums them.
            sums, *stats = aggregate_fn(batch, weights)
            return to_weights_table(
                np.append(columns, ~np.arange(len(stats))),
                np.column_stack([sums, *stats]),
            )

        zeros_df = model.table.withColumn(
            "weights", F.array_repeat(F.lit(0.0), model.n_vectors)
        )
        elementwise_sum = F.array(
            *(F.sum(F.col("weights")[i]) for i in range(model.n_vectors))
        ).alias("weights")
        partials_df = self._by_chunk(model, aggregate_chunk, TABLE_SCHEMA).union(
            zeros_df
        )
        sums_df = materialize(
            partials_df.groupBy("column").agg(elementwise_sum), "sums"
        )
        stats = [
            np.array(row["weights"])
            for row in sorted(sums_df.filter("column < 0").collect(), reverse=True)
        ]
        return DistributedWeights(sums_df.filter("column >= 0"), model.n_vectors), stats

    def with_columns(
        self,
        model: TermWeights,
        compute_fn: Callable[["SparseBatch", np.ndarray], Sequence],
        schema: str,
    ) -> DataFrame:
        """Append the columns in `schema`. `compute_fn(batch, weights)` returns one array per new column."""
        new_fields = StructType.fromDDL(schema)
        if isinstance(model, LocalWeights):
            broadcast_model = self.rows.sparkSession.sparkContext.broadcast(model.array)

            @F.arrow_udf(new_fields)
            def compute_batch(columns: pa.Array, weights: pa.Array) -> pa.Array:
                return pa.StructArray.from_arrays(
                    compute_fn(SparseBatch(columns, weights), broadcast_model.value),
                    new_fields.names,
                )

            computed_df = self.rows.withColumn(
                "_added", compute_batch("columns", "weights")
            )
            return computed_df.select(*self.rows.columns, "_added.*")

        def compute_chunk(
            chunk: pa.Table, batch: SparseBatch, _: np.ndarray, weights: np.ndarray
        ) -> pa.Table:
            return pa.table(
                [*chunk.columns, *compute_fn(batch, weights)],
                [*chunk.column_names, *new_fields.names],
            )

        return self._by_chunk(
            model,
            compute_chunk,
            StructType([*self.rows.schema, *new_fields]).toNullable(),
        )

    @cached_property
    def _n_partials(self) -> int:
        return choose_num_partitions(self.rows)

    @cached_property
    def _chunks(self) -> tuple[DataFrame, DataFrame]:
        """The rows with their `_chunk` id, and the distinct `(chunk, column)` pairs they use."""
        n_chunks = math.ceil(
            (self.rows.agg(F.sum(F.size("columns") + 1)).first()[0] or 1)
            / self.chunk_cells
        )
        chunked_df = self.rows.withColumn(
            "_chunk", F.pmod(F.xxhash64("film_id"), F.lit(n_chunks))
        )
        chunk_terms_df = chunked_df.select(
            F.col("_chunk").alias("chunk"), F.explode("columns").alias("column")
        ).distinct()
        return chunked_df, materialize(chunk_terms_df, "uses")

    def _by_chunk(
        self,
        model: DistributedWeights,
        chunk_fn: Callable[..., pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        (chunked_df, chunk_terms_df), n_vectors = self._chunks, model.n_vectors

        def process_chunk(chunk: pa.Table, chunk_weights: pa.Table) -> pa.Table:
            chunk_weights = chunk_weights.sort_by("column")
            columns = chunk_weights["column"].to_numpy()
            weights = (
                to_matrix(chunk_weights["weights"].combine_chunks()).T
                if len(chunk_weights)
                else np.zeros((n_vectors, 0))
            )
            batch = SparseBatch(
                chunk["columns"].combine_chunks(), chunk["weights"].combine_chunks()
            )
            batch.column = np.searchsorted(columns, batch.column)
            return chunk_fn(chunk.drop_columns("_chunk"), batch, columns, weights)

        cogrouped = chunked_df.groupBy("_chunk").cogroup(
            chunk_terms_df.join(model.table, "column").groupBy("chunk")
        )
        return cogrouped.applyInArrow(process_chunk, schema)


class SparseBatch:
    """A batch of `DocumentVectors` rows in COO format. Memory for products scales with the non-zero entries."""

    def __init__(self, columns: pa.Array, weights: pa.Array):
        self.n_rows = len(columns)
        self._lengths = columns.value_lengths().to_numpy()
        self.row = np.repeat(np.arange(self.n_rows), self._lengths)
        self.column = columns.flatten().to_numpy().astype(np.intp)
        self.weight = weights.flatten().to_numpy()

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each dense vector with each row, with shape (vectors, rows)."""
        return np.stack(
            [self.row_sums(self.weight * vector[self.column]) for vector in vectors]
        )

    def squared_distances(
        self, points: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """Return the squared Euclidean distance from each dense point to each row, with shape (points, rows)."""
        return np.maximum(
            self.row_sums(self.weight**2)
            + squared_norms[:, None]
            - 2 * self.dot(points),
            0,
        )

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(self.column, self.weight * row_weights[self.row], width)

    def group_sums(self, groups: np.ndarray, n_groups: int, width: int) -> np.ndarray:
        """Sum the rows by group into a dense array of shape (groups, width)."""
        flat_indices = groups[self.row] * width + self.column
        return np.bincount(flat_indices, self.weight, n_groups * width).reshape(
            n_groups, width
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row. Its last axis holds one value per non-zero entry."""
        sums = np.zeros((*values.shape[:-1], self.n_rows))
        is_non_empty = self._lengths > 0
        sums[..., is_non_empty] = np.add.reduceat(
            values, (np.cumsum(self._lengths) - self._lengths)[is_non_empty], axis=-1
        )
        return sums
