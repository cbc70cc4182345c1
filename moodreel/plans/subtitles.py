"""Queries over subtitle links and the download folder."""

from pyspark.sql import DataFrame, SparkSession

from moodreel.jobs import downloads, films
from moodreel.operators import film_search, subtitles
from moodreel.plans.inputs import load_transcripts
from moodreel.sources.scratch import create_scratch_folder
from moodreel.sources.tables import read_table


def collect_subtitle_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert one English subtitle link per film and return the saved table."""
    return downloads.upsert_subtitle_links(
        read_table(spark, tables_dir, "subtitle_links"),
        create_scratch_folder(spark, "links"),
    )


def pending_subtitle_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ordered download queue of films that have a link but no text file."""
    links = film_search.select_download_links(
        read_table(spark, tables_dir, "subtitle_links")
    )
    return subtitles.get_pending_downloads(links, _read_files_table(spark, tables_dir))


def unpack_subtitle_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the downloaded archives and report the status of each: unpacked, skipped or bad."""
    return downloads.unpack_archives(
        _read_files_table(spark, tables_dir), create_scratch_folder(spark, "unpack")
    )


def read_subtitle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full decoded content of each film's plain-text or gzipped subtitle file."""
    return downloads.read_subtitles(
        _read_files_table(spark, tables_dir), create_scratch_folder(spark, "subtitles")
    )


def clean_subtitles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the subtitles into one continuous transcript per film and return the saved table."""
    return films.clean_transcripts(
        _read_files_table(spark, tables_dir), create_scratch_folder(spark, "films")
    )


def subtitle_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report transcripts that still contain speaker names, tags, brackets or encoding errors after cleaning."""
    return subtitles.count_cleaning_artifacts(load_transcripts(spark, tables_dir))


def _read_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subtitle_files")
