"""Atomic, non-destructive writes for job outputs.

A versioned table is a folder of plain Parquet folders `v000001`, `v000002` and so on. The current version is the
latest one with a `_SUCCESS` marker, so readers still see the previous version after a failed write.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodreel.sources import files

_VERSION_PATTERN = re.compile(r"v\d{6}")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as a new version of the table in `folder` and read it back. `df` may be derived from that table."""
    spark = df.sparkSession
    versions = _list_versions(spark, folder)
    path = f"{folder}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    paths = (
        f"{folder}/{version}" for version in reversed(_list_versions(spark, folder))
    )
    return next(
        (path for path in paths if files.exists(spark, f"{path}/_SUCCESS")), None
    )


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the table in `folder`."""
    path = get_current_version_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"No finished table in {folder}")
    return spark.read.parquet(path)


def run_stage(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame], reuse: bool = True
) -> DataFrame:
    """Run a restartable stage: save `build()` to `folder`, or load the committed table if present and `reuse` is set."""
    path = get_current_version_path(spark, folder) if reuse else None
    return spark.read.parquet(path) if path else save_table(build(), folder)


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Atomically write `df` as a Parquet folder. Return False without writing if `path` already exists."""
    spark = df.sparkSession
    if files.exists(spark, path):
        return False
    staging_path = files.make_staging_path(path)
    df.write.parquet(staging_path)
    files.commit_staged_path(spark, staging_path, path)
    return True


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if _VERSION_PATTERN.fullmatch(name)
    ]
