"""Test the conditional random field against brute-force enumeration, and language identification on held-out text."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodreel.llm import crf, queries
from moodreel.llm.language import fit_language_model, identify_languages
from moodreel.models.arrays import load_arrays, save_arrays
from tests.llm.support import make_docs, generate_text, with_conflicting_columns
from tests.support import (
    collect_column,
    get_physical_plan,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

# Three synthetic languages that share the word "so".
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tü", "so"),
    "bb": ("str", "ech", "um", "pf", "so"),
    "cc": ("жи", "ра", "до", "so"),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (None, generate_text(seed, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return make_docs(
        spark,
        [*rows, *[rows[0]] * 50, (1, None, "aa"), (2, "123", "dd"), (3, "xyz", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(0, 5, 11)
    bounds = np.array([0, 2, 7, 8, 11])
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(bounds):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        emission_scores = scores[word_ids[start:end], paths].sum(axis=1)
        path_weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(scores, word_ids, bounds, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_and_labels_ambiguous_word_from_context(spark, model):
    segments = [
        ("Kalo tümi so mika lotü", "aa"),
        ("Strum echpf so umstr pfech", "bb"),
        ("ЖИРА дожи so радо", "cc"),
    ]
    text = "😀 " + "! 12, ".join(segment for segment, _ in segments)
    predictions = identify_languages(make_docs(spark, [text]), model)
    assert [
        (text[span["start"] : span["end"]], span["lang"])
        for span in predictions.first()["lang_spans"]
    ] == segments
    assert (model["transitions"].argmax(axis=1) == np.arange(3)).all()
    assert "Exchange" not in get_physical_plan(predictions)


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, labelled, model, tmp_path
):
    save_arrays(spark, fit_language_model(labelled.repartition(7)), str(tmp_path))
    loaded = load_arrays(spark, str(tmp_path))
    assert loaded["languages"].tolist() == ["aa", "bb", "cc"]
    assert all(np.array_equal(loaded[name], model[name]) for name in model)


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(0, 100_000, SYLLABLES['aa'])} {generate_text(0, 300_000, SYLLABLES['bb'])}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ½ !? ́ 😀"),
        (3, "kalo"),
        (3, "kalo"),
        (4, long_text),
        (5, "mi" * 50_000),
    ]
    docs = with_conflicting_columns(
        make_docs(spark, rows), "Score", "lang_pred", "lang"
    )
    actual = collect_tuples(
        identify_languages(docs, model).select("lang_pred", F.round("score", 2)),
        "doc_id",
    )
    assert actual == [
        *[("und", 0)] * 3,
        *[("aa", pytest.approx(1, abs=0.02))] * 2,
        ("bb", 0.75),
        ("aa", 1),
    ]
    assert identify_languages(docs.limit(0), model).count() == 0


def test_handles_empty_and_single_language_training_data(spark, labelled):
    docs = make_docs(spark, ["kalo", "中文", "1"])
    for train_docs, expected in [
        (labelled.limit(0), ["und"] * 3),
        (labelled.filter("lang = 'bb'"), ["bb", "bb", "und"]),
    ]:
        assert (
            collect_column(
                identify_languages(docs, fit_language_model(train_docs)),
                "lang_pred",
                "doc_id",
            )
            == expected
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, tables_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(tables_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = collect_dicts(queries.document_languages(spark, tables_dir), "doc_id")
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)

    corrupted_label = F.when(F.col("doc_id").isin(list(held_out_ids)), "xx").otherwise(
        F.col("lang")
    )
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn(
        "lang", corrupted_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_dicts(queries.document_languages(spark, str(tmp_path)), "doc_id")
        == rows
    )
