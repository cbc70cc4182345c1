"""Readers for folders of raw files. Their schemas match the input tables, so every job accepts either source."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from moodreel.operators.ordering import order_groups
from moodreel.sources import files
from moodreel.sources.listing import copy_files, list_files, read_files
from moodreel.sources.scratch import materialize, create_scratch_folder

# Matches the paths that Spark's readers skip as hidden.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"


def read_subtitle_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a download folder into a materialized table of `(file_name, file_bytes)`.

    Spark cannot push filters down into the file reads. Without materialization, every use would reopen all files
    and hold an extra Python worker alongside those of downstream steps.
    """
    contents_df = read_files(list_files(spark, folder, recursive=False), folder)
    return materialize(
        contents_df.withColumnRenamed("file_path", "file_name"), "downloads"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, per_file: bool = False
) -> DataFrame:
    """Read a text file, or all files under a folder, as `(file_path, line_no, line_text)`.

    Line numbers start at 1 and continue across files in path order, or restart in each file if `per_file` is set.
    Large files are read in splits, so lines are ordered by split offset and then by position within the split.
    """

    def scan(folder: str) -> DataFrame:
        return spark.read.text(folder, recursiveFileLookup=True).select(
            _relative_file_path(spark, folder).alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("place"),
            F.make_valid_utf8("value").alias("line_text"),
        )

    lines_df = _scan_with_hidden_files(scan, path, list_files(spark, path))
    ordered_df, ordering = order_groups(
        lines_df,
        ["file_path"] if per_file else [],
        ["file_path", "split_start", "place"],
    )
    numbered_df = ordering.position(ordered_df, "position")
    return numbered_df.select(
        "file_path", (F.col("position") + 1).alias("line_no"), "line_text"
    )


def read_log_tree(
    spark: SparkSession, root: str, study_id: int | None = None
) -> DataFrame:
    """Read training logs as `(study_id, folder, file_name, line_no, line_text)`.

    `root` contains one numbered folder per study or, if `study_id` is given, is the folder of that study.
    """
    lines_df = read_numbered_lines(spark, root, per_file=True)
    path = (
        F.col("file_path")
        if study_id is None
        else F.concat(F.lit(f"{study_id}/"), "file_path")
    )
    study, folder, file_name = (
        F.regexp_extract(path, r"(?s)\A(-?\d+)/(.+)/([^/]+)\z", group)
        for group in (1, 2, 3)
    )
    return lines_df.select(
        study.try_cast("bigint").alias("study_id"),
        folder.alias("folder"),
        file_name.alias("file_name"),
        "line_no",
        "line_text",
    ).filter(F.col("study_id").isNotNull())


def read_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """Decode the images under a folder to `(file_path, height, width, channels, pixel_bytes)` in RGB order.

    A file that cannot be decoded produces a row with its path and nulls in all other columns.
    """

    def scan(folder: str) -> DataFrame:
        image = F.when(F.col("image.height") >= 0, F.col("image"))
        return spark.read.load(folder, "image", recursiveFileLookup=True).select(
            _relative_file_path(spark, folder).alias("file_path"),
            image["height"].alias("height"),
            image["width"].alias("width"),
            image["nChannels"].alias("channels"),
            F.arrow_udf(_bgr_to_rgb, BinaryType())(
                image["data"], image["nChannels"]
            ).alias("pixel_bytes"),
        )

    listing_df = list_files(spark, root)
    empty_files_df = listing_df.filter("n_bytes = 0").select("file_path")
    return _scan_with_hidden_files(scan, root, listing_df).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def _bgr_to_rgb(pictures: pa.Array, channel_counts: pa.Array) -> pa.Array:
    """Convert colour images from Spark's BGR(A) channel order to RGB(A)."""

    def reorder_channels(data: bytes | None, channels: int | None) -> bytes | None:
        if data is None or channels < 3:
            return data
        return (
            np.frombuffer(data, np.uint8)
            .reshape(-1, channels)[:, [2, 1, 0, 3][:channels]]
            .tobytes()
        )

    return pa.array(
        map(reorder_channels, pictures.to_pylist(), channel_counts.to_pylist()),
        pa.binary(),
    )


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's source file, relative to `root`."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(
        path,
        rf"\A[^/]*(?://[^/]*)?{re.escape(files.get_absolute_path(spark, root))}/?",
        "",
    )


def _scan_with_hidden_files(
    scan: Callable[[str], DataFrame], root: str, listing_df: DataFrame
) -> DataFrame:
    """Scan all files under `root`. Hidden files, which Spark skips, are read from renamed temporary copies."""
    path = F.col("file_path")
    visible_df = scan(root).filter(~path.rlike(_HIDDEN_PATH_PATTERN))
    is_hidden = F.coalesce(
        F.nullif(path, F.lit("")), F.lit(root.rpartition("/")[2])
    ).rlike(_HIDDEN_PATH_PATTERN)
    # Preserve the file extension, which Spark uses to detect the compression codec.
    copy_name = F.concat(
        F.sha2(path, 256), F.regexp_extract(path, r"\.\p{Alnum}+\z", 0)
    )
    hidden_files_df = listing_df.filter(is_hidden & (F.col("n_bytes") > 0)).select(
        path, copy_name.alias("copy_name")
    )
    if hidden_files_df.isEmpty():
        return visible_df
    scratch_folder = create_scratch_folder(listing_df.sparkSession, "hidden-files")
    copy_files(hidden_files_df, root, scratch_folder)
    copies_df = scan(scratch_folder).withColumnRenamed("file_path", "copy_name")
    return visible_df.unionByName(
        copies_df.join(hidden_files_df, "copy_name").drop("copy_name")
    )
