"""Distributed file listing and reading on the executors.

Spark's built-in listing is collected on the driver and skips names that start with `_` or `.`, and its scans skip
empty files. Tasks here access files through PyArrow, which supports local file systems, HDFS, S3 and GCS.

Local and mounted folders are listed lazily, so task memory does not grow with folder size. For other file systems,
PyArrow loads all entries of a folder at once.
"""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from moodreel.sources import files
from moodreel.sources.scratch import materialize

# Metadata entries that Spark writes alongside the data, in addition to a `.name.crc` checksum for each file.
SPARK_METADATA_NAMES = ("_SUCCESS", "_temporary", "_spark_metadata")

_CHECKSUM_PATTERN = re.compile(r"(?s)\.(?!\.{1,2}\.crc\Z)(.+)\.crc")
_ENTRY_SCHEMA = "file_path string, n_bytes bigint, is_folder boolean"
# Folders up to this depth are repartitioned across tasks; each task then walks its subtrees recursively.
_REPARTITION_DEPTH = 2
_BATCH_ROWS, _BATCH_BYTES = 10_000, 32 * 2**20


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Return a materialized `(file_path, n_bytes)` listing. Paths are relative to `root`, or '' if it is a file."""
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    location = files.resolve_location(spark, root)

    def expand_folders(entries_df: DataFrame, recurse: bool) -> DataFrame:
        def iter_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, int, bool]]:
            file_system, base = location.open()
            for path, n_bytes, is_folder in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                yield from (
                    _walk(file_system, base, path, recurse)
                    if is_folder
                    else [(path, n_bytes, False)]
                )

        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = iter_entries(batches)
            while chunk := list(islice(entries, _BATCH_ROWS)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*chunk))),
                    ["file_path", "n_bytes", "is_folder"],
                )

        return entries_df.mapInArrow(expand_partition, _ENTRY_SCHEMA)

    entries_df = expand_folders(
        spark.sql("SELECT '' AS file_path, 0L AS n_bytes, true AS is_folder"), False
    )
    for depth in range(1, _REPARTITION_DEPTH + 1 if recursive else 0):
        entries_df = expand_folders(
            _repartition_round_robin(entries_df), depth == _REPARTITION_DEPTH
        )
    return materialize(entries_df.filter("NOT is_folder").drop("is_folder"), "listing")


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files as `(file_path, file_bytes)`."""
    location = files.resolve_location(listing_df.sparkSession, root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = location.open()
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            contents = {}
            n_bytes = 0
            for path in paths:
                with file_system.open_input_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    contents[path] = stream.read()
                n_bytes += len(contents[path])
                if n_bytes >= _BATCH_BYTES or path == paths[-1]:
                    yield pa.record_batch(
                        {
                            "file_path": list(contents),
                            "file_bytes": list(contents.values()),
                        }
                    )
                    contents, n_bytes = {}, 0

    return _repartition_round_robin(listing_df.select("file_path")).mapInArrow(
        read, "file_path string, file_bytes binary"
    )


def copy_files(manifest_df: DataFrame, root: str, target_folder: str) -> None:
    """Copy each `file_path` under `root` to its `copy_name` in `target_folder`."""
    source, target = (
        files.resolve_location(manifest_df.sparkSession, path)
        for path in (root, target_folder)
    )

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_base), (target_fs, target_base) = (
            source.open(),
            target.open(),
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            with (
                source_fs.open_input_stream(
                    f"{source_base}/{row['file_path']}".rstrip("/"), None
                ) as input_stream,
                target_fs.open_output_stream(
                    f"{target_base}/{row['copy_name']}", None
                ) as output_stream,
            ):
                while chunk := input_stream.read(_BATCH_BYTES):
                    output_stream.write(chunk)
        return iter(())

    _repartition_round_robin(manifest_df).mapInArrow(
        copy, "file_path string"
    ).write.format("noop").mode("append").save()


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _walk(
    file_system: FileSystem, base: str, folder: str, recurse: bool
) -> Iterator[tuple[str, int, bool]]:
    if not folder and (root_info := file_system.get_file_info(base)).is_file:
        yield "", root_info.size, False
        return
    parent = f"{base}/{folder}".rstrip("/")
    for name, n_bytes, is_folder in _list_entries(file_system, parent):
        if not _is_spark_metadata(file_system, parent, name):
            path = f"{folder}/{name}".lstrip("/")
            yield from (
                _walk(file_system, base, path, True)
                if is_folder and recurse
                else [(path, n_bytes, is_folder)]
            )


def _list_entries(
    file_system: FileSystem, folder: str
) -> Iterator[tuple[str, int, bool]]:
    """Yield `(name, n_bytes, is_folder)` for each file and subfolder in a folder, following symlinks."""
    if not isinstance(file_system, LocalFileSystem):
        for info in file_system.get_file_info(FileSelector(folder)):
            if info.type in (FileType.File, FileType.Directory):
                yield info.base_name, info.size if info.is_file else 0, not info.is_file
        return
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            # Skip broken symlinks and files that are deleted during the listing.
            with suppress(FileNotFoundError):
                if entry.is_symlink() and not os.path.exists(entry):
                    continue
                if entry.is_file():
                    yield entry.name.decode(), entry.stat().st_size, False
                elif entry.is_dir():
                    yield entry.name.decode(), 0, True


def _is_spark_metadata(file_system: FileSystem, folder: str, name: str) -> bool:
    if checksum_match := _CHECKSUM_PATTERN.fullmatch(name):
        return (
            file_system.get_file_info(f"{folder}/{checksum_match[1]}").type
            != FileType.NotFound
        )
    return name in SPARK_METADATA_NAMES
