"""Helpers for any Hadoop-compatible file system: listing, renaming and single-line JSON files."""

import json
import uuid
from typing import Any, NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Location(NamedTuple):
    """A serializable path that executors can open without a SparkSession."""

    store_uri: str
    path: str

    def open(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and the path within it."""
        file_system, bucket = FileSystem.from_uri(self.store_uri)
        return file_system, bucket.rstrip("/") + self.path


def resolve_location(spark: SparkSession, path: str) -> Location:
    """Resolve `path` to a fully qualified `Location` using Spark's Hadoop configuration."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return Location(f"{scheme}://{uri.getAuthority() or ''}/", uri.getPath())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to `path`. The leading underscore hides it from Spark's readers."""
    folder, separator, _ = path.rstrip("/").rpartition("/")
    return f"{folder}{separator}_draft-{uuid.uuid4().hex}"


def commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Commit a completed write by renaming `staging_path` to `path`, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"Could not rename {staging_path} to {path}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small value to a new single-line JSON file."""
    staging_path = make_staging_path(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(f"{json.dumps(value)}\n".encode())
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the value from a file written by `write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named subfolder of `parent`. Only the subfolder is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by `make_temporary_folder`. This is a no-op for any other path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
