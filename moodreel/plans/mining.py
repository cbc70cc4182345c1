"""Queries that mine the transcripts for terms, topics and clusters."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.jobs import films
from moodreel.models import clusters, neighbor_map, projection, topics
from moodreel.models.sparse import DocumentVectors
from moodreel.operators.catalog import ENTRY_KEY
from moodreel.operators.lemmas import extract_transcript_lemmas
from moodreel.operators.term_matrix import (
    TermMatrix,
    check_dictionary_coverage,
    prune_dictionary,
    build_bags_of_words,
)
from moodreel.plans.catalog import resolve_film_ids
from moodreel.plans.inputs import load_transcripts
from moodreel.sources.scratch import materialize, create_scratch_folder
from moodreel.sources.tables import read_table

# These words distinguish the themes, so vocabulary pruning should retain them.
PROBE_WORDS = ("christmas", "santa", "wed", "ho", "bride", "cake", "groom", "princess")
THEME_TERM = "christmas"


def lemmatize_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return each transcript's lemmas, excluding person names, before and after stop word removal."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    return films.lemmatize(
        load_transcripts(spark, tables_dir),
        lexicon,
        create_scratch_folder(spark, "films"),
    )


def transcript_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pruned dictionary for the count-based topic model."""
    return prune_dictionary(
        build_bags_of_words(_load_lemmas(spark, tables_dir), "lemmas")
    )


def transcript_bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each dictionary term in each transcript."""
    term_counts = _counts(spark, tables_dir).long_form()
    return term_counts.select(
        "film_id",
        "term",
        "term_id",
        F.col("weight").cast("bigint").alias("n_occurrences"),
    )


def transcript_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the length-normalized TF-IDF weight of each term in each transcript."""
    return (
        _build_tfidf(spark, tables_dir).long_form().select("film_id", "term", "weight")
    )


def vocabulary_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each probe word remains in the count and TF-IDF vocabularies after pruning."""
    lemmas = lemmatize_transcripts(spark, tables_dir)
    bags = build_bags_of_words(lemmas, "lemmas")
    tfidf_terms = prune_dictionary(
        build_bags_of_words(lemmas, "filtered_lemmas"), size=None
    )
    return check_dictionary_coverage(
        bags, PROBE_WORDS, in_dictionary=prune_dictionary(bags), in_tfidf=tfidf_terms
    )


def lda_count_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit six LDA topics on term counts and return each term's probability and rank per topic."""
    return films.report_topics(
        topics.fit_topics(_counts(spark, tables_dir)),
        create_scratch_folder(spark, "topics"),
    )


def lda_tfidf_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit six LDA topics on TF-IDF weights, using a learning offset to downweight early iterations."""
    model = topics.fit_topics(
        _build_tfidf(spark, tables_dir), passes=10, learning_offset=50.0
    )
    return films.report_topics(model, create_scratch_folder(spark, "topics"))


def top_terms_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten terms of each count-based topic, ranked by weight, for manual topic labeling."""
    return topics.get_top_topic_terms(
        topics.fit_topics(_counts(spark, tables_dir)).term_weights()
    )


def transcript_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each transcript's distribution over the count-based topics."""
    mixtures = topics.fit_topics(_counts(spark, tables_dir)).mixtures()
    return mixtures.select(
        "film_id",
        F.col("total_weight").cast("bigint").alias("n_tokens"),
        "mixture",
        "main_topic",
    )


def cluster_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run k-means on the TF-IDF vectors and return each transcript's cluster and distance to its centroid."""
    vectors = DocumentVectors.from_matrix(_build_tfidf(spark, tables_dir))
    return clusters.cluster_documents(vectors).select("film_id", "cluster", "distance")


def select_theme_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text generation corpus: lowercased transcripts from the cluster that weights `THEME_TERM` highest."""
    transcripts = materialize(load_transcripts(spark, tables_dir), "transcripts")
    lemmas = extract_transcript_lemmas(
        transcripts, read_table(spark, tables_dir, "lexicon")
    )
    members = clusters.find_theme_members(films.build_tfidf_matrix(lemmas), THEME_TERM)
    lowercased = transcripts.withColumn("transcript", F.lower("transcript"))
    return members.join(lowercased, "film_id").select(
        "film_id", "cluster", "transcript", "theme_weight"
    )


def project_transcripts_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each transcript's title, cluster and first two principal coordinates for the cluster chart."""
    vectors = DocumentVectors.from_matrix(_build_tfidf(spark, tables_dir))
    clustered = replace(vectors, rows=clusters.cluster_documents(vectors))
    points = projection.project(clustered, projection.fit_plane(vectors))
    first_title = F.min_by("title", F.struct(*ENTRY_KEY)).alias("title")
    titles = resolve_film_ids(spark, tables_dir).groupBy("film_id").agg(first_title)
    return points.join(titles, "film_id", "left").select(
        "film_id", "title", "cluster", "x", "y"
    )


def neighbor_map_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return embedding coordinates that place similar transcripts close together."""
    return neighbor_map.embed_documents(
        DocumentVectors.from_matrix(_build_tfidf(spark, tables_dir))
    )


def _load_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_transcript_lemmas(
        load_transcripts(spark, tables_dir), read_table(spark, tables_dir, "lexicon")
    )


def _counts(spark: SparkSession, tables_dir: str) -> TermMatrix:
    return films.build_count_matrix(_load_lemmas(spark, tables_dir))


def _build_tfidf(spark: SparkSession, tables_dir: str) -> TermMatrix:
    return films.build_tfidf_matrix(_load_lemmas(spark, tables_dir))
