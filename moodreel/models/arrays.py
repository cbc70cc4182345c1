"""Distributed aggregation and persistence of model arrays."""

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodreel.sources.stored import load_table, save_table

Arrays = dict[str, np.ndarray]

# Target maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 16
# Each task emits a model-sized partial sum, so large tables are scanned with a few long tasks per core.
TASKS_PER_CORE = 4


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch], Arrays], Iterable[Arrays]],
    shared: Arrays,
    n_partitions: int | None = None,
) -> Arrays:
    """Sum the arrays yielded by `partition_fn(batches, shared)` by name, in a single pass over `df`.

    `shared` is broadcast, so its shape must depend on the model and not on the data. Partial sums are merged by
    tree aggregation, and only the last few are collected to the driver. The result is empty if nothing is yielded.
    Pass `n_partitions` if `df` is already suitably partitioned or the count is known from an earlier pass.
    """
    n_partials = n_partitions or choose_num_partitions(df)
    broadcast = df.sparkSession.sparkContext.broadcast(shared)
    partials_df = df.coalesce(n_partials).mapInArrow(
        lambda batches: _serialize_arrays(
            _sum_arrays(partition_fn(batches, broadcast.value))
        ),
        "arrays binary",
    )
    while n_partials > FAN_IN:
        n_partials = math.ceil(n_partials / FAN_IN)
        partials_df = partials_df.repartition(n_partials).mapInArrow(
            lambda batches: _serialize_arrays(
                _sum_arrays(_deserialize_arrays(batches))
            ),
            partials_df.schema,
        )
    try:
        return _sum_arrays(_deserialize_arrays(partials_df.toArrow().to_batches()))
    finally:
        broadcast.destroy()


def choose_num_partitions(df: DataFrame) -> int:
    """Return the partition count for a pass over `df`, capped at TASKS_PER_CORE per core."""
    return min(
        max(df.rdd.getNumPartitions(), 1),
        TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )


def save_arrays(spark: SparkSession, arrays: Arrays, folder: str) -> None:
    """Save a model's arrays as a table with one row per array."""
    table = pa.table(
        {
            "name": list(arrays),
            "dtype": [array.dtype.str for array in arrays.values()],
            "shape": pa.array(
                [array.shape for array in arrays.values()], pa.list_(pa.int64())
            ),
            "data": [array.tobytes() for array in arrays.values()],
        }
    )
    save_table(spark.createDataFrame(table).coalesce(1), folder)


def load_arrays(spark: SparkSession, folder: str) -> Arrays:
    """Load the arrays written by `save_arrays`."""
    return {
        row["name"]: np.frombuffer(row["data"], row["dtype"]).reshape(row["shape"])
        for row in load_table(spark, folder).toArrow().to_pylist()
    }


def _sum_arrays(partials: Iterable[Arrays]) -> Arrays:
    totals: Arrays = {}
    for arrays in partials:
        for name, array in arrays.items():
            totals[name] = totals[name] + array if name in totals else array
    return totals


def _serialize_arrays(arrays: Arrays) -> Iterator[pa.RecordBatch]:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    yield pa.record_batch({"arrays": [buffer.getvalue()]})


def _deserialize_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        for serialized in batch["arrays"]:
            yield dict(np.load(io.BytesIO(serialized.as_py())))
