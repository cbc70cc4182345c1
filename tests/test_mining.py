"""Check lemmas and term matrices against brute-force references, and evaluate topics, clusters and embeddings."""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from moodreel.jobs import films
from moodreel.models import clusters, neighbor_map, projection, topics
from moodreel.models.sparse import DocumentVectors
from moodreel.models.term_weights import DistributedWeights
from moodreel.operators.term_matrix import (
    prune_dictionary,
    tfidf_matrix,
    build_bags_of_words,
)
from moodreel.plans import mining
from moodreel.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    collect_tuples,
)


@dataclass
class DenseDocTermMatrix:
    """A document-term matrix with rows sorted by film ID and columns sorted by term."""

    film_ids: list
    terms: list
    values: np.ndarray

    @classmethod
    def of(cls, documents):
        film_ids = sorted(documents)
        pdf = (
            pd.DataFrame([dict(documents[film_id]) for film_id in film_ids])
            .fillna(0)
            .sort_index(axis=1)
        )
        return cls(film_ids, list(pdf.columns), pdf.to_numpy())


@pytest.fixture(scope="module")
def counts(tables_dir):
    return DenseDocTermMatrix.of(brute_force.term_counts(tables_dir))


@pytest.fixture(scope="module")
def tfidf(tables_dir):
    return DenseDocTermMatrix.of(brute_force.tfidf(tables_dir))


@pytest.fixture(scope="module")
def sample_matrix(spark, tables_dir):
    return films.build_tfidf_matrix(mining.lemmatize_transcripts(spark, tables_dir))


@pytest.fixture(scope="module")
def wide_vectors(sample_matrix):
    """Return the sample TF-IDF vectors with limits lowered to force a non-broadcast model and multiple chunks."""
    return replace(
        DocumentVectors.from_matrix(sample_matrix, max_broadcast_width=10),
        chunk_cells=4000,
    )


def make_tfidf_matrix(spark, texts):
    rows = [(str(n), text.split()) for n, text in enumerate(texts)]
    bags_df = build_bags_of_words(
        spark.createDataFrame(rows, "film_id string, tokens array<string>"), "tokens"
    )
    return tfidf_matrix(bags_df, prune_dictionary(bags_df, size=None, min_documents=1))


def compute_log_likelihood_gain(values, topic_terms):
    """Fit per-document topic mixtures and return the log-likelihood gain per unit weight over a unigram baseline."""
    values = values[values.any(axis=1)]
    mixtures = np.full((len(values), len(topic_terms)), 1 / len(topic_terms))
    for _ in range(50):
        mixtures *= (
            (values / (mixtures @ topic_terms))
            @ topic_terms.T
            / values.sum(axis=1, keepdims=True)
        )
    return (
        np.sum(
            values
            * np.log(mixtures @ topic_terms / (values.sum(axis=0) / values.sum()))
        )
        / values.sum()
    )


def assert_good_clustering(values, labels):
    centroids = np.stack(
        [values[labels == cluster].mean(axis=0) for cluster in range(7)]
    )
    distances = np.stack(
        [np.linalg.norm(values - centroid, axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(values)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 0.01) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.92 * np.sum(
        (values - values.mean(axis=0)) ** 2
    )
    return assigned_distances


def test_lemmas_match_reference(spark, any_dir):
    assert_same_rows(
        collect_dicts(mining.lemmatize_transcripts(spark, any_dir)),
        brute_force.lemmas(any_dir),
    )


def test_dictionary_and_bag_of_words_match_reference(spark, any_dir):
    documents = brute_force.term_counts(any_dir)
    doc_freqs = dict(
        list(brute_force.prune_terms(brute_force.lemmas(any_dir), "lemmas").items())[
            :1500
        ]
    )
    term_ids = {term: term_id for term_id, term in enumerate(doc_freqs)}
    term_counts = Counter(term for bag in documents.values() for term in bag.elements())
    dictionary = [
        (term, term_ids[term], doc_freqs[term], term_counts[term]) for term in doc_freqs
    ]
    assert (
        collect_tuples(mining.transcript_dictionary(spark, any_dir), "term_id")
        == dictionary
    )
    cells = sorted(
        (film_id, term, term_ids[term], n)
        for film_id, bag in documents.items()
        for term, n in bag.items()
    )
    assert (
        collect_tuples(
            mining.transcript_bag_of_words(spark, any_dir), "film_id", "term"
        )
        == cells
    )


def test_tfidf_matches_reference(spark, any_dir):
    expected = [
        {"film_id": film_id, "term": term, "weight": weight}
        for film_id, weights in brute_force.tfidf(any_dir).items()
        for term, weight in weights.items()
    ]
    assert_same_rows(collect_dicts(mining.transcript_tfidf(spark, any_dir)), expected)


def test_tfidf_matches_known_values(spark):
    cells = collect_dicts(
        make_tfidf_matrix(spark, ["a b c", "a b", "a", "d"]).long_form(),
        "film_id",
        "term",
    )
    weights = [
        (cell["film_id"], cell["term"], round(cell["weight"], 4)) for cell in cells
    ]
    assert weights == [
        ("0", "b", 0.6191),
        ("0", "c", 0.7853),
        ("1", "b", 1.0),
        ("3", "d", 1.0),
    ]


def test_vocabulary_probe_matches_reference(spark, tables_dir, counts, tfidf):
    documents = brute_force.lemmas(tables_dir)
    expected = [
        (
            word,
            word in counts.terms,
            word in tfidf.terms,
            sum(word in document["lemmas"] for document in documents),
        )
        for word in sorted(mining.PROBE_WORDS)
    ]
    assert (
        collect_tuples(mining.vocabulary_probe(spark, tables_dir), "word") == expected
    )


@pytest.mark.parametrize(
    ("query", "matrix", "least_gain"),
    [
        (mining.lda_count_topics, "counts", 0.2),
        (mining.lda_tfidf_topics, "tfidf", 0.12),
    ],
)
def test_topics_improve_log_likelihood_over_baseline(
    spark, tables_dir, request, query, matrix, least_gain
):
    dense = request.getfixturevalue(matrix)
    result = pd.DataFrame(collect_dicts(query(spark, tables_dir)))
    weights = result.pivot(index="topic", columns="term", values="weight")
    assert (list(weights.index), list(weights.columns)) == (list(range(6)), dense.terms)
    assert (weights > 0).all(axis=None)
    assert np.allclose(weights.sum(axis=1), 1)
    ranked = result.sort_values(
        ["topic", "weight", "term"], ascending=[True, False, True]
    )
    assert list(ranked["term_rank"]) == list(range(1, len(dense.terms) + 1)) * 6
    assert compute_log_likelihood_gain(dense.values, weights.to_numpy()) >= least_gain


def test_christmas_terms_share_a_topic(spark, tables_dir):
    term_lists = [
        row["terms"]
        for row in collect_dicts(mining.top_terms_per_topic(spark, tables_dir))
    ]
    assert [len(set(terms)) for terms in term_lists] == [10] * 6
    assert any({"christmas", "santa"} <= set(terms) for terms in term_lists)


def test_documents_with_same_main_topic_are_more_similar(spark, tables_dir, counts):
    rows = collect_dicts(mining.transcript_topic_mixtures(spark, tables_dir), "film_id")
    assert [row["n_tokens"] for row in rows] == list(counts.values.sum(axis=1))
    assert all(
        (row["mixture"] is None)
        == (row["main_topic"] is None)
        == (row["n_tokens"] == 0)
        for row in rows
    )
    mixtures = np.array([row["mixture"] for row in rows if row["n_tokens"]])
    main_topics = np.array([row["main_topic"] for row in rows if row["n_tokens"]])
    assert np.allclose(mixtures.sum(axis=1), 1)
    assert list(mixtures.argmax(axis=1)) == list(main_topics)
    assert len(set(main_topics)) >= 3

    nonempty_rows = counts.values[counts.values.any(axis=1)]
    unit_vectors = nonempty_rows / np.linalg.norm(nonempty_rows, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    same_topic = main_topics[:, None] == main_topics
    assert (
        similarity[same_topic & ~np.eye(len(main_topics), dtype=bool)].mean()
        >= 1.4 * similarity[~same_topic].mean()
    )


def test_cluster_assignments_and_centroid_distances(spark, tables_dir, tfidf):
    film_ids, labels, distances = zip(
        *collect_tuples(mining.cluster_transcripts(spark, tables_dir), "film_id")
    )
    assert list(film_ids) == tfidf.film_ids
    assert np.allclose(
        distances, assert_good_clustering(tfidf.values, np.array(labels)), atol=0.01
    )


def test_theme_transcripts_come_from_one_cluster_with_high_theme_weight(
    spark, tables_dir, tfidf
):
    rows = collect_dicts(mining.select_theme_transcripts(spark, tables_dir))
    assert len({row["cluster"] for row in rows}) == 1
    for row in rows:
        assert (
            row["transcript"]
            == brute_force.transcripts(tables_dir)[row["film_id"]].lower()
        )
        assert row["theme_weight"] == pytest.approx(
            brute_force.tfidf(tables_dir)[row["film_id"]].get("christmas", 0)
        )
    corpus_mean = tfidf.values[:, tfidf.terms.index("christmas")].mean()
    assert np.mean([row["theme_weight"] for row in rows]) >= 1.5 * corpus_mean


def test_pca_projects_transcripts_onto_top_two_components(spark, tables_dir, tfidf):
    film_ids, titles, labels, *points = zip(
        *collect_tuples(mining.project_transcripts_2d(spark, tables_dir), "film_id")
    )
    entries = sorted(
        brute_force.resolved_catalog(tables_dir),
        key=lambda entry: (entry["page_id"], entry["entry_no"]),
    )
    first_titles = {entry["film_id"]: entry["title"] for entry in reversed(entries)}
    assert list(zip(film_ids, titles)) == [
        (film_id, first_titles.get(film_id)) for film_id in tfidf.film_ids
    ]
    assert_good_clustering(tfidf.values, np.array(labels))

    assert np.allclose(
        np.var(points, axis=1, ddof=1),
        np.linalg.eigvalsh(np.cov(tfidf.values.T))[:-3:-1],
        rtol=0.01,
    )
    assert np.allclose(np.mean(points, axis=1), 0, atol=1e-9)
    assert abs(np.corrcoef(points)[0, 1]) < 1e-6


def test_neighbor_map_preserves_neighborhoods(spark, tables_dir, tfidf):
    film_ids, *points = zip(
        *collect_tuples(mining.neighbor_map_transcripts(spark, tables_dir), "film_id")
    )
    has_terms = tfidf.values.any(axis=1)
    assert list(film_ids) == list(np.array(tfidf.film_ids)[has_terms])
    assert len(set(zip(*points))) == len(film_ids)

    similarity = tfidf.values[has_terms] @ tfidf.values[has_terms].T
    np.fill_diagonal(similarity, -1)
    in_top_quintile = similarity > np.quantile(similarity, 0.8, axis=1, keepdims=True)
    embedding_neighbors = sum(
        np.subtract.outer(axis, axis) ** 2 for axis in points
    ).argsort(axis=1)[:, 1:41]
    assert (
        np.take_along_axis(in_top_quintile, embedding_neighbors, axis=1).mean() >= 0.8
    )


def test_catalog_clusters_can_be_renamed_without_refitting(spark, tables_dir, tmp_path):
    table_names = ["listing_pages", "title_candidates", "subtitle_files", "lexicon"]
    clustered_df = films.cluster_catalog(
        *(read_table(spark, tables_dir, name) for name in table_names), str(tmp_path)
    )
    rows = collect_dicts(clustered_df, "page_id", "entry_no")
    columns = ("page_id", "entry_no", "title", "film_id")
    expected = [
        brute_force.select_fields(entry, *columns)
        for entry in brute_force.resolved_catalog(tables_dir)
    ]
    assert_same_rows(
        [brute_force.select_fields(row, *columns) for row in rows], expected
    )
    for row in rows:
        assert row["has_transcript"] == (
            row["film_id"] in brute_force.transcripts(tables_dir)
        )
        assert row["cluster_name"] == (
            films.CLUSTER_NAMES[row["cluster"]] if row["has_transcript"] else None
        )

    renamed = collect_dicts(
        films.name_clusters(spark, str(tmp_path), "0123456"), "page_id", "entry_no"
    )
    assert [str(row["cluster_name"]) for row in renamed] == [
        str(row["cluster"]) for row in rows
    ]
    assert len(list((tmp_path / "clusters").iterdir())) == 1


def test_fewer_distinct_vectors_than_clusters(spark):
    vectors = DocumentVectors.from_matrix(
        make_tfidf_matrix(spark, ["a", "a", "b", "b", ""])
    )
    rows = collect_dicts(clusters.cluster_documents(vectors), "film_id")
    first, second, third, fourth, empty = (row["cluster"] for row in rows)
    assert (first, third) == (second, fourth)
    assert len({first, third, empty}) == 3
    assert max(row["distance"] for row in rows) < 1e-6
    points = [
        (row["x"], row["y"])
        for row in collect_dicts(neighbor_map.embed_documents(vectors))
    ]
    assert len(set(points)) == 4
    assert np.isfinite(points).all()


def test_missing_principal_component_projects_to_zero(spark):
    vectors = DocumentVectors.from_matrix(make_tfidf_matrix(spark, ["a", "b"]))
    rows = collect_dicts(projection.project(vectors, projection.fit_plane(vectors)))
    assert [(round(abs(row["x"]), 4), row["y"]) for row in rows] == [
        (0.7071, 0),
        (0.7071, 0),
    ]


def test_clustering_with_model_too_wide_to_broadcast(wide_vectors, tfidf):
    centroids = clusters.fit_centroids(wide_vectors)
    assert isinstance(centroids, DistributedWeights)
    *_, labels, distances = zip(
        *collect_tuples(clusters.assign_clusters(wide_vectors, centroids), "film_id")
    )
    assert np.allclose(
        distances, assert_good_clustering(tfidf.values, np.array(labels)), atol=1e-6
    )


def test_pca_with_model_too_wide_to_broadcast(wide_vectors, tfidf):
    points = collect_tuples(
        projection.project(wide_vectors, projection.fit_plane(wide_vectors)).select(
            "x", "y"
        )
    )
    assert np.allclose(
        np.var(points, axis=0, ddof=1),
        np.linalg.eigvalsh(np.cov(tfidf.values.T))[:-3:-1],
        rtol=0.01,
    )
    assert np.allclose(np.mean(points, axis=0), 0, atol=1e-9)


def test_topics_match_with_and_without_broadcast(sample_matrix, tfidf):
    broadcast = topics.fit_topics(sample_matrix)
    distributed = topics.fit_topics(sample_matrix, max_broadcast_width=10)
    weights = [
        collect_column(model.term_weights(), "weight", "topic", "term")
        for model in (broadcast, distributed)
    ]
    assert weights[1] == pytest.approx(weights[0])
    assert (
        compute_log_likelihood_gain(tfidf.values, np.reshape(weights[1], (6, -1)))
        >= 0.12
    )
    assert_same_rows(
        collect_dicts(distributed.mixtures()), collect_dicts(broadcast.mixtures())
    )
