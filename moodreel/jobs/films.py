"""Jobs that build a film catalog with transcripts and clusters from fetched pages, search hits and subtitle files.

Each stage writes a table to `work_dir` and overwrites it when run standalone. The end-to-end jobs enable `reuse`,
so an interrupted run skips completed stages and recomputes any partially written stage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.functions.values import recode
from moodreel.models.clusters import cluster_documents
from moodreel.models.sparse import DocumentVectors
from moodreel.models.topics import TopicModel, get_top_topic_terms
from moodreel.operators import film_search, subtitles
from moodreel.operators.catalog import ENTRY_KEY
from moodreel.operators.lemmas import extract_transcript_lemmas
from moodreel.operators.lookups import join_lookup
from moodreel.operators.pages import extract_catalog_entries
from moodreel.operators.term_matrix import (
    TermMatrix,
    count_matrix,
    prune_dictionary,
    tfidf_matrix,
    build_bags_of_words,
)
from moodreel.sources.scratch import materialize
from moodreel.sources.stored import load_table, save_table, run_stage

# Default names for clusters 0 to 6, used until they are manually reviewed and renamed with `name_clusters`.
CLUSTER_NAMES = (
    "wedding",
    "lovestory_1",
    "fantasy",
    "seasonal_love",
    "christmas",
    "lovestory_2",
    "food",
)


def build_catalog(pages: DataFrame, work_dir: str, reuse: bool = False) -> DataFrame:
    """Extract entries from all pages into the `catalog` stage. Entries with no date are recorded in `unparsed_dates`."""
    spark = pages.sparkSession
    entries = run_stage(
        spark, f"{work_dir}/catalog", lambda: extract_catalog_entries(pages), reuse
    )
    run_stage(
        spark,
        f"{work_dir}/unparsed_dates",
        lambda: entries.filter(F.col("release_date").isNull()),
        reuse,
    )
    return entries.drop("date_text")


def resolve_catalog(
    candidates: DataFrame, work_dir: str, reuse: bool = False
) -> DataFrame:
    """Resolve film IDs for the stored catalog from search hits, where possible, and write the `ids` stage."""
    spark = candidates.sparkSession
    entries = load_table(spark, f"{work_dir}/catalog")
    return run_stage(
        spark,
        f"{work_dir}/ids",
        lambda: film_search.resolve_ids(entries, candidates),
        reuse,
    )


def clean_transcripts(
    subtitle_files: DataFrame, work_dir: str, reuse: bool = False
) -> DataFrame:
    """Write one transcript per film to the `transcripts` stage and record unreadable archives in `unreadable_files`."""
    spark = subtitle_files.sparkSession
    cleaned = run_stage(
        spark,
        f"{work_dir}/transcripts",
        lambda: subtitles.clean_contents(subtitle_files),
        reuse,
    )
    is_unreadable = F.col("transcript").isNull()
    run_stage(
        spark,
        f"{work_dir}/unreadable_files",
        lambda: cleaned.filter(is_unreadable).select("file_name"),
        reuse,
    )
    return cleaned.filter(~is_unreadable).select("film_id", "transcript")


def lemmatize(
    transcripts: DataFrame, lexicon: DataFrame, work_dir: str, reuse: bool = False
) -> DataFrame:
    """Write each transcript's lemmas, before and after stop word removal, to the `lemmas` stage."""
    return run_stage(
        lexicon.sparkSession,
        f"{work_dir}/lemmas",
        lambda: extract_transcript_lemmas(transcripts, lexicon),
        reuse,
    )


def build_count_matrix(lemmas: DataFrame) -> TermMatrix:
    """Build a term count matrix from unfiltered lemmas, with a capped vocabulary size."""
    bags = build_bags_of_words(lemmas, "lemmas")
    return count_matrix(bags, prune_dictionary(bags))


def build_tfidf_matrix(lemmas: DataFrame) -> TermMatrix:
    """Build a TF-IDF matrix from filtered lemmas, keeping all terms within the document frequency bounds."""
    bags = build_bags_of_words(lemmas, "filtered_lemmas")
    n_bags = bags.count()
    return tfidf_matrix(bags, prune_dictionary(bags, size=None, n_bags=n_bags), n_bags)


def report_topics(model: TopicModel, work_dir: str) -> DataFrame:
    """Save the model's term weights to `topics` and each topic's top ten terms to `top_terms`. Return the weights."""
    weights = save_table(model.term_weights(), f"{work_dir}/topics")
    save_table(get_top_topic_terms(weights), f"{work_dir}/top_terms")
    return weights


def build_corpus(
    pages: DataFrame,
    candidates: DataFrame,
    link_hits: DataFrame,
    subtitle_files: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Build `corpus` end to end, enriching every catalog entry with its film ID, subtitle link and transcript."""
    spark = pages.sparkSession
    build_catalog(pages, work_dir, reuse=True)
    entries = resolve_catalog(candidates, work_dir, reuse=True).drop("matched_text")
    links = run_stage(
        spark, f"{work_dir}/links", lambda: film_search.select_download_links(link_hits)
    )
    transcripts = clean_transcripts(subtitle_files, work_dir, reuse=True)

    def enrich_entries() -> DataFrame:
        film_lookup = materialize(
            links.select("film_id", "download_link").join(
                transcripts, "film_id", "full"
            ),
            "films",
        )
        enriched = join_lookup(entries, film_lookup, ["film_id"])
        return enriched.select(*entries.columns, "download_link", "transcript")

    return run_stage(spark, f"{work_dir}/corpus", enrich_entries)


def cluster_catalog(
    pages: DataFrame,
    candidates: DataFrame,
    subtitle_files: DataFrame,
    lexicon: DataFrame,
    work_dir: str,
    cluster_names: Sequence[str] = CLUSTER_NAMES,
) -> DataFrame:
    """Build `clustered_catalog` end to end, labeling every catalog entry with its transcript's cluster."""
    spark = pages.sparkSession
    build_catalog(pages, work_dir, reuse=True)
    resolve_catalog(candidates, work_dir, reuse=True)
    lemmas = lemmatize(
        clean_transcripts(subtitle_files, work_dir, reuse=True),
        lexicon,
        work_dir,
        reuse=True,
    )

    def assign_clusters() -> DataFrame:
        vectors = DocumentVectors.from_matrix(build_tfidf_matrix(lemmas))
        return cluster_documents(vectors, len(cluster_names)).select(
            "film_id", "cluster"
        )

    run_stage(spark, f"{work_dir}/clusters", assign_clusters)
    return name_clusters(spark, work_dir, cluster_names)


def name_clusters(
    spark: SparkSession, work_dir: str, cluster_names: Sequence[str]
) -> DataFrame:
    """Overwrite `clustered_catalog` using `cluster_names`, indexed by cluster ID, without refitting the model."""
    entries, clusters = (
        load_table(spark, f"{work_dir}/{name}") for name in ("ids", "clusters")
    )
    labeled_entries = join_lookup(entries, clusters, ["film_id"]).select(
        *ENTRY_KEY,
        "title",
        "film_id",
        F.col("cluster").isNotNull().alias("has_transcript"),
        "cluster",
        recode(F.col("cluster"), dict(enumerate(cluster_names))).alias("cluster_name"),
    )
    return save_table(labeled_entries, f"{work_dir}/clustered_catalog")
