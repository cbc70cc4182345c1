"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodreel.session import default_setting, is_local
from moodreel.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each thread ID to the folders created in that thread's active `scratch_scope`.
_scratch_folders_by_scope: dict[int, list[str]] = {}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder shared by all executors. It is deleted when the enclosing scope or the application exits."""
    folder = files.make_temporary_folder(spark, _get_shared_folder(spark), label)
    _scratch_folders_by_scope.get(get_ident(), []).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and tables that the current thread created within this context."""
    outer_folders = _scratch_folders_by_scope.get(get_ident())
    _scratch_folders_by_scope[get_ident()] = []
    try:
        yield
    finally:
        for folder in _scratch_folders_by_scope.pop(get_ident()):
            files.remove_temporary_folder(spark, folder)
        if outer_folders is not None:
            _scratch_folders_by_scope[get_ident()] = outer_folders


def materialize(
    df: DataFrame, label: str, schema: StructType | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back (with `schema`, if given), so it is computed only once.

    The result survives executor loss, has truncated lineage and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    # Shuffle files are not needed after the write, but Spark would otherwise keep them until garbage collection.
    with default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    # In local mode everything runs on one machine, so the local temp directory works as shared storage.
    return folder or f"file://{tempfile.gettempdir()}"
