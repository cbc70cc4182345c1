"""Queries that build the film catalog from listing pages and report on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.jobs import films
from moodreel.operators import catalog, lemmas, pages
from moodreel.operators.catalog import ENTRY_KEY
from moodreel.operators.layout import ensure_parallelism
from moodreel.sources.scratch import materialize, create_scratch_folder
from moodreel.sources.tables import read_table


def page_year_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the year headings from each listing page."""
    return pages.year_headings(_read_pages(spark, tables_dir))


def page_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract titles and raw date strings from the lists used for earlier years."""
    return pages.list_entries(_read_pages(spark, tables_dir))


def page_table_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract titles and raw date strings from the tables used for later years."""
    return pages.table_entries(_read_pages(spark, tables_dir))


def film_catalog_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the catalog of titles and release dates from all listing pages."""
    return films.build_catalog(
        _read_pages(spark, tables_dir), create_scratch_folder(spark, "films")
    )


def resolve_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the catalog, resolving each entry's film id from the recorded search results."""
    work_dir = create_scratch_folder(spark, "films")
    films.build_catalog(_read_pages(spark, tables_dir), work_dir)
    return films.resolve_catalog(
        read_table(spark, tables_dir, "title_candidates"), work_dir
    )


def film_corpus_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each catalog entry with its film id, subtitle link and cleaned transcript."""
    return films.build_corpus(
        _read_pages(spark, tables_dir),
        read_table(spark, tables_dir, "title_candidates"),
        read_table(spark, tables_dir, "subtitle_links"),
        read_table(spark, tables_dir, "subtitle_files"),
        create_scratch_folder(spark, "films"),
    )


def cluster_film_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each catalog entry with the cluster label of its transcript."""
    return films.cluster_catalog(
        _read_pages(spark, tables_dir),
        read_table(spark, tables_dir, "title_candidates"),
        read_table(spark, tables_dir, "subtitle_files"),
        read_table(spark, tables_dir, "lexicon"),
        create_scratch_folder(spark, "films"),
    )


def title_keyword_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return formulaic titles, defined as those matching at least two of the predefined keywords."""
    titles = _load_entries(spark, tables_dir).select(*ENTRY_KEY, "title")
    with_lemmas = lemmas.with_title_lemmas(
        titles, ENTRY_KEY, read_table(spark, tables_dir, "lexicon")
    )
    return catalog.filter_by_keywords(with_lemmas)


def top_title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent content words in titles."""
    titles = _load_entries(spark, tables_dir).select(*ENTRY_KEY, "title")
    with_terms = lemmas.with_title_terms(
        titles, ENTRY_KEY, read_table(spark, tables_dir, "lexicon")
    )
    return catalog.get_top_terms(with_terms, F.col("title_terms"))


def monthly_release_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count releases per month since 2010, for all titles and for titles containing 'Christmas'."""
    series_filters = {
        "all": F.lit(True),
        "christmas": F.col("title").contains("Christmas"),
    }
    return catalog.count_monthly_releases(
        _load_dated_entries(spark, tables_dir), series_filters, after_year=2009
    )


def catalog_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five earliest and five latest releases."""
    return catalog.get_head_and_tail(
        _load_dated_entries(spark, tables_dir), ["release_date", *ENTRY_KEY]
    )


def _read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "listing_pages"))


def _load_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_catalog_entries(_read_pages(spark, tables_dir))


def _load_dated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = materialize(
        _load_entries(spark, tables_dir).select(*ENTRY_KEY, "title", "release_date"),
        "catalog",
    )
    return entries.filter(F.col("release_date").isNotNull())
