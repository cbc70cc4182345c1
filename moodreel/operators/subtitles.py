"""Process subtitle downloads as `(file_name, file_bytes)` rows: raw `<film_id>.gz` and decompressed `<film_id>.txt`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.subtitles import ARTIFACT_PATTERNS, gunzip, to_transcript
from moodreel.functions.text import decode_utf8
from moodreel.operators.layout import with_pushdown_barrier, ensure_parallelism
from moodreel.operators.ordering import order_groups
from moodreel.sources.scratch import materialize

TEXT_ENDING, ARCHIVE_ENDING = ".txt", ".gz"


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return files whose name ends with exactly `suffix`, using the rest of the name as `film_id`."""
    film_id = F.left("file_name", F.length("file_name") - len(suffix))
    return files.filter(F.col("file_name").endswith(suffix)).select(
        film_id.alias("film_id"), "file_name", "file_bytes"
    )


def flag_films_with_suffix(files: DataFrame, suffix: str, flag_col: str) -> DataFrame:
    """Return the ids of films that have a file ending in `suffix`, with `flag_col` set to true."""
    return filter_by_suffix(files, suffix).select(
        "film_id", F.lit(True).alias(flag_col)
    )


def get_archives_to_unpack(files: DataFrame) -> DataFrame:
    """Return the archives of films that have no text file."""
    return filter_by_suffix(files, ARCHIVE_ENDING).join(
        filter_by_suffix(files, TEXT_ENDING), "film_id", "left_anti"
    )


def decompress_archives(archives: DataFrame) -> DataFrame:
    """Replace `file_bytes` with the decompressed content, or null if the file is empty, truncated or not gzip."""
    decompressed = with_pushdown_barrier(
        archives, "content", gunzip(F.col("file_bytes"))
    )
    return decompressed.select(
        "film_id", "file_name", F.col("content").alias("file_bytes")
    )


def read_contents(files: DataFrame) -> DataFrame:
    """Read `(film_id, file_name, content)` from each film's text file, else its archive (null content if corrupt)."""
    source_files = filter_by_suffix(files, TEXT_ENDING).unionByName(
        decompress_archives(get_archives_to_unpack(files))
    )
    return source_files.select(
        "film_id", "file_name", decode_utf8(F.col("file_bytes")).alias("content")
    )


def clean_contents(files: DataFrame) -> DataFrame:
    """Return the output of `read_contents` with `content` replaced by a cleaned `transcript`."""
    return with_pushdown_barrier(
        ensure_parallelism(read_contents(files)),
        "transcript",
        to_transcript(F.col("content")),
    ).drop("content")


def read_transcripts(files: DataFrame) -> DataFrame:
    """Return `(film_id, transcript)` for each film with a readable file."""
    return (
        clean_contents(files)
        .filter(F.col("transcript").isNotNull())
        .select("film_id", "transcript")
    )


def count_cleaning_artifacts(transcripts: DataFrame) -> DataFrame:
    """Count known artifacts left after cleaning, by type, for each transcript that has any."""
    counts = [
        F.regexp_count("transcript", F.lit(pattern)).alias(name)
        for name, pattern in ARTIFACT_PATTERNS.items()
    ]
    artifact_counts = with_pushdown_barrier(
        transcripts, "counts", F.struct(*counts)
    ).select("film_id", "counts.*")
    return artifact_counts.filter(F.greatest(*ARTIFACT_PATTERNS) > 0)


def get_pending_downloads(links: DataFrame, files: DataFrame) -> DataFrame:
    """Return films with a link but no text file, with `has_archive` and a 1-based `queue_position` ordered by id."""
    pending = (
        links.filter(F.col("download_link").isNotNull())
        .join(filter_by_suffix(files, TEXT_ENDING), "film_id", "left_anti")
        .join(
            flag_films_with_suffix(files, ARCHIVE_ENDING, "has_archive"),
            "film_id",
            "left",
        )
        .select(
            "film_id",
            "download_link",
            F.col("has_archive").isNotNull().alias("has_archive"),
        )
    )
    rows, ordering = order_groups(materialize(pending, "pending"), [], ["film_id"])
    return ordering.position(rows, "position").select(
        *pending.columns, (F.col("position") + 1).alias("queue_position")
    )
