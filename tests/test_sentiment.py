"""Tests for text preprocessing, word embeddings, and sentiment model persistence, inference and training.

All posts are synthetic.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodreel.functions.text import clean_post_text, post_tokens
from moodreel.functions.values import pad_left
from moodreel.jobs import sentiment as jobs
from moodreel.models.sentiment import BatchModel, PreprocessingConfig, SentimentModel
from moodreel.models.sentiment_training import fit_sentiment_model
from moodreel.operators import labels, vocabulary
from moodreel.plans import feed, sentiment
from moodreel.plans.sql import load_statement
from moodreel.sources.stored import load_table
from moodreel.sources.tables import read_table
from tests.support import (
    apply_column_function,
    assert_proportions,
    collect_column,
    make_table,
    get_physical_plan,
    collect_dicts,
    run_sql,
    read_table_rows,
    collect_tuples,
)


def make_posts_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no bigint, text string")


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [("love", 2.0), ("hate", -1.0), ("meh", 0.0001)], "token string, weight double"
    )


def test_clean_post_text(spark):
    expected = {
        "RT @foo_bar: START here http://example.com/x #Tag": "_bar: sta here",
        "\N{EM SPACE}http://example.com\N{NO-BREAK SPACE}A  b\x85": "a  b",
        "R@xT R#x T RRTT HTTP://x http": "r r t rt http://x http",
        None: "",
    }
    assert apply_column_function(spark, clean_post_text, list(expected)) == list(
        expected.values()
    )


def test_tokenizer_splits_only_on_ascii_punctuation_space_tab_and_newline(spark):
    texts = ["don't_stop\tnow\r\nok\\[x]^&&y", "a\N{NO-BREAK SPACE}b😀c", "?!"]
    assert apply_column_function(spark, post_tokens, texts) == [
        ["don't", "stop", "now\r", "ok", "x", "y"],
        [texts[1]],
        [],
    ]


def test_pad_left_pads_and_truncates_on_the_left(spark):
    padded = apply_column_function(
        spark, lambda ids: pad_left(ids, 3), [[1, 2, 3, 4, 5], [7], []], "array<int>"
    )
    assert padded == [[3, 4, 5], [0, 0, 7], [0, 0, 0]]


def test_vocabulary_ranks_by_frequency_then_first_occurrence(spark):
    rows = [(2**63 - 1, "late top"), (-(2**63), "@zed amy TOP"), (0, None)]
    posts = spark.createDataFrame(rows, "line_no bigint, text string")
    vocab = vocabulary.fit_vocabulary(posts, size=4)
    assert collect_tuples(vocab, "token_id") == [
        ("top", 1, 2),
        ("zed", 2, 1),
        ("amy", 3, 1),
    ]
    assert collect_column(
        vocabulary.fit_vocabulary(posts, clean=True), "token", "token_id"
    ) == ["top", "amy", "late"]
    encoded = vocabulary.encode_sequences(posts, ["line_no"], vocab, length=3)
    assert [row[2:] for row in collect_tuples(encoded, "line_no")] == [
        (2, [0, 3, 1]),
        (0, [0, 0, 0]),
        (1, [0, 0, 1]),
    ]


def test_embedding_matrix_has_zero_rows_for_padding_and_vocabulary_cutoff(spark):
    vocab = vocabulary.fit_vocabulary(make_posts_table(spark, ["a b c d"]))
    vectors = spark.createDataFrame(
        [("a", [1.0]), ("B", [2.0]), ("c", [3.0])], "word string, vector array<float>"
    )
    assert collect_tuples(
        vocabulary.align_embeddings(vocab, vectors, dimensions=1, size=3), "token_id"
    ) == [
        (0, None, False, [0.0]),
        (1, "a", True, [1.0]),
        (2, "b", False, [0.0]),
        (3, None, False, [0.0]),
    ]


def test_invalid_vector_lines_do_not_overwrite_valid_vectors(spark, tmp_path):
    trailing_zeros = " 0" * 49
    valid = [f"null 1{trailing_zeros}", f"\tnull  -.5E+1{trailing_zeros} "]
    invalid = [
        "",
        f"null{trailing_zeros}",
        *(
            f"null {value}{trailing_zeros}"
            for value in ("1 2", "nan", "1e999", "1f", "0x1p0", "1,5")
        ),
    ]
    lines = make_table(spark, "word_vector_lines", enumerate(valid + invalid))
    vectors = jobs.import_word_vectors(lines, str(tmp_path))
    assert collect_tuples(vectors) == [("null", 1, [-5.0] + [0.0] * 49)]
    assert (
        collect_column(
            load_table(spark, f"{tmp_path}/vector_quarantine"), "line_text", "line_no"
        )
        == invalid
    )


def test_scores_use_the_last_fifty_known_tokens(spark, weights):
    texts = ["Love it", None, "meh", "love " + "meh unknown " * 50, "hate " * 50]
    predictions = SentimentModel(weights).predict(
        make_posts_table(spark, texts), ["line_no"]
    )
    assert [
        (row["label"], row["score"]) for row in collect_dicts(predictions, "line_no")
    ] == [
        ("positive", 0.8808),
        ("negative", 0.5),
        ("positive", 0.5),
        ("positive", 0.5012),
        ("negative", 0.0),
    ]
    assert "Exchange" not in get_physical_plan(predictions)


def test_save_and_load_preserve_preprocessing_config(spark, weights, tmp_path):
    model = SentimentModel(
        weights, 0.25, PreprocessingConfig(noise=["xx"], separators="|", max_tokens=1)
    )
    model.save(f"{tmp_path}/model")
    restored = SentimentModel.load(spark, f"{tmp_path}/model")
    (row,) = collect_dicts(
        restored.predict(make_posts_table(spark, ["hate|loxxve|a meh"]), ["line_no"])
    )
    assert row["probability"] == pytest.approx(1 / (1 + math.exp(-2.25)))
    with pytest.raises(FileExistsError):
        model.save(f"{tmp_path}/model")


def test_custom_model_receives_texts_in_batches(spark):
    def load_model():
        return lambda texts: [
            len(text) / 10 if len(texts) <= 3 else -1 for text in texts
        ]

    posts = make_posts_table(spark, [None, *("x" * n for n in range(1, 8))]).coalesce(1)
    predictions = collect_dicts(
        BatchModel(load_model, batch_size=3).predict(posts, ["line_no"]), "line_no"
    )
    assert [row["score"] for row in predictions] == [n / 10 for n in range(8)]
    assert [row["label"] for row in predictions] == ["negative"] * 6 + ["positive"] * 2


def test_split_preserves_proportions_per_label_and_ignores_row_order(
    spark, tables_dir, damaged_dir
):
    rows = collect_dicts(sentiment.split_labeled_posts(spark, tables_dir), "line_no")
    reordered = collect_dicts(
        sentiment.split_labeled_posts(spark, damaged_dir), "line_no"
    )
    assert len(rows) == len(read_table_rows(tables_dir, "labeled_posts"))
    assert [row["split"] for row in rows] == [row["split"] for row in reordered]
    for label_subset in ({0}, {1}, {0, 1, None}):
        assert_proportions(
            (row["split"] for row in rows if row["label"] in label_subset),
            labels.POST_SPLITS,
        )


def test_trained_model_is_accurate_on_held_out_posts(spark, any_dir):
    result = pd.DataFrame(
        collect_dicts(sentiment.train_sentiment_model(spark, any_dir), "line_no")
    )
    posts_with_text = [
        post
        for post in read_table_rows(any_dir, "labeled_posts")
        if post["text"] is not None
    ]
    expected_labels = sorted(
        (post["line_no"], post["sentiment"] // 4)
        for post in posts_with_text
        if post["sentiment"] in (0, 4)
    )
    assert list(zip(result["line_no"], result["label"])) == expected_labels
    assert_proportions(result["split"], labels.POST_SPLITS)
    test_set = result[result["split"] == "test"]
    assert (test_set["predicted"] == test_set["label"]).mean() >= 0.70
    assert np.square(test_set["score"] - test_set["label"]).mean() <= 0.21


def test_training_uses_only_train_split_and_is_skipped_on_rerun(
    spark, tables_dir, tmp_path
):
    posts = labels.with_split(read_table(spark, tables_dir, "labeled_posts"))
    tagged_posts = posts.withColumn(
        "text", F.concat("text", F.lit(" marker"), "split")
    ).drop("split")
    vector_lines = read_table(spark, tables_dir, "word_vector_lines")
    model = jobs.train_sentiment(tagged_posts, vector_lines, str(tmp_path))
    assert collect_tuples(
        model.weights.where(F.col("token").startswith("marker")).select("token")
    ) == [("markertrain",)]
    metrics = {
        row["split"]: row
        for row in collect_dicts(load_table(spark, f"{tmp_path}/metrics"))
    }
    assert metrics["train"]["log_loss"] < metrics["test"]["log_loss"] < math.log(2)
    rerun_model = jobs.train_sentiment(
        tagged_posts.limit(0), vector_lines, str(tmp_path)
    )
    assert collect_tuples(rerun_model.weights, "token") == collect_tuples(
        model.weights, "token"
    )


def test_pretrained_embeddings_inform_weights_of_tokens_without_label_signal(spark):
    texts = [("good", 1), ("bad", 0)] * 50 + [("fine awful", 1), ("fine awful", 0)]
    posts = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(texts)],
        "line_no bigint, text string, label int",
    )
    vectors = [("good", [1.0]), ("fine", [1.0]), ("bad", [-1.0]), ("awful", [-1.0])]
    model = fit_sentiment_model(
        posts,
        spark.createDataFrame(vectors, "word string, vector array<float>"),
        dimensions=1,
    )
    token_weights = dict(collect_tuples(model.weights))
    assert token_weights["awful"] < -0.5 < 0.5 < token_weights["fine"]


def test_trained_and_deployed_model_stream_scores_are_correlated(spark, tables_dir):
    trained = pd.DataFrame(
        collect_dicts(feed.stream_score_trained_model(spark, tables_dir), "delivery_id")
    )
    deployed = pd.DataFrame(
        run_sql(tables_dir, load_statement("stream_score_messages"))
    ).sort_values("delivery_id")
    for column in ("delivery_id", "id", "text", "posted_at"):
        assert list(trained[column]) == list(deployed[column])
    assert np.corrcoef(trained["sentiment"], deployed["sentiment"])[0, 1] >= 0.5
    assert trained.groupby("text")["sentiment"].nunique().max() == 1


def test_batch_scoring_uses_udf_when_model_is_too_large_to_broadcast(spark, tmp_path):
    lexicon = spark.range(120_000).selectExpr(
        "concat('w', id) AS word_form", "ln(id + 1) AS polarity"
    )
    lexicon.write.parquet(f"{tmp_path}/lexicon.parquet")
    posts = make_table(
        spark,
        "labeled_posts",
        [{"line_no": 1, "text": "W2"}, {"line_no": 2, "text": "w119999"}],
    )
    posts.write.parquet(f"{tmp_path}/labeled_posts.parquet")
    scored = sentiment.score_batches(spark, str(tmp_path))
    assert "ArrowEvalPython [predict(" in get_physical_plan(scored)
    assert collect_column(scored, "score", "line_no") == [0.75, 1.0]
