"""Incremental jobs for managing subtitle downloads. Each run adds to the output of previous runs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.operators import film_search, subtitles
from moodreel.sources import files
from moodreel.sources.scratch import materialize
from moodreel.sources.stored import (
    get_current_version_path,
    load_table,
    save_table,
    write_if_absent,
)


def upsert_subtitle_links(
    hits: DataFrame, table_path: str, language: str = "en"
) -> DataFrame:
    """Upsert subtitle search hits into a table with one row per film. Films without a link remain pending."""
    spark = hits.sparkSession
    if get_current_version_path(spark, table_path) is None:
        return save_table(film_search.select_download_links(hits, language), table_path)
    return save_table(
        film_search.merge_links(load_table(spark, table_path), hits, language),
        table_path,
    )


def unpack_archives(subtitle_files: DataFrame, work_dir: str) -> DataFrame:
    """Decompress archives of films with no text file into `unpacked` and record failures in `failed_archives`.

    Return each archive's `status` and the size and checksum of its stored content. Stored films are not reprocessed.
    """
    spark = subtitle_files.sparkSession
    pending_archives = subtitles.get_archives_to_unpack(subtitle_files)
    if files.exists(spark, f"{work_dir}/unpacked"):
        pending_archives = pending_archives.join(
            read_unpacked(spark, work_dir), "film_id", "left_anti"
        )
    contents = subtitles.decompress_archives(pending_archives).filter(
        F.col("file_bytes").isNotNull()
    )
    contents_with_metadata = contents.select(
        "film_id",
        "file_bytes",
        F.length("file_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
    )
    write_if_absent(
        contents_with_metadata, f"{work_dir}/unpacked/run={uuid.uuid4().hex}"
    )

    text_flags = subtitles.flag_films_with_suffix(
        subtitle_files, subtitles.TEXT_ENDING, "has_text"
    )
    status = (
        F.when(F.col("has_text"), "skipped")
        .when(F.col("sha256").isNotNull(), "unpacked")
        .otherwise("failed")
    )
    results = (
        subtitles.filter_by_suffix(subtitle_files, subtitles.ARCHIVE_ENDING)
        .join(text_flags, "film_id", "left")
        .join(read_unpacked(spark, work_dir), "film_id", "left")
        .select(
            "film_id",
            status.alias("status"),
            *(
                F.when(status == "unpacked", F.col(name)).alias(name)
                for name in ("n_bytes", "sha256")
            ),
        )
    )
    save_table(
        results.filter(F.col("status") == "failed").select("film_id"),
        f"{work_dir}/failed_archives",
    )
    return results


def read_unpacked(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the content stored by all `unpack_archives` runs, one row per film."""
    reader = spark.read.schema(
        "film_id string, file_bytes binary, n_bytes bigint, sha256 string"
    )
    return reader.parquet(f"{work_dir}/unpacked", recursiveFileLookup=True)


def read_subtitles(subtitle_files: DataFrame, work_dir: str) -> DataFrame:
    """Return each film's decoded subtitle content and record unreadable archives in `unreadable_files`."""
    contents = materialize(subtitles.read_contents(subtitle_files), "contents")
    save_table(
        contents.filter(F.col("content").isNull()).select("file_name"),
        f"{work_dir}/unreadable_files",
    )
    return contents.filter(F.col("content").isNotNull())
