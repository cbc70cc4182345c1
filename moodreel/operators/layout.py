"""Partitioning, caching and predicate pushdown helpers for expensive row-level operations."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.sources import files

# Typical Parquet row group size. Files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input files are too few and too small to use every core.

    Intended for scans that feed expensive row-level operations. Large tables are not shuffled.
    """
    # The path array stays in the JVM, which already holds it; only its length and first element are fetched.
    spark = rows.sparkSession
    paths = rows._jdf.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(paths) < n_cores
        and len(paths) * files.size(spark, unquote(paths[0]))
        < n_cores * _ROW_GROUP_BYTES
    ):
        return rows.repartition(n_cores)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for downstream filters on it.

    Spark pushes a filter below `withColumn` by inlining the expression once per reference. It cannot push a
    filter on a generator's output below that generator, so the value is wrapped in `explode`.
    """
    return rows.select("*", F.explode(F.array(value)).alias(output_col))
