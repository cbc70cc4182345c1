"""Queries that prepare, train, apply and evaluate the sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.jobs import sentiment as jobs
from moodreel.models.sentiment import BatchModel, SentimentModel
from moodreel.operators import labels, vocabulary
from moodreel.operators.layout import ensure_parallelism
from moodreel.operators.word_vectors import (
    VECTOR_DIMENSIONS,
    get_latest_vectors,
    parse_vector_lines,
)
from moodreel.plans.inputs import load_deployed_model, train_and_reload_model
from moodreel.sources.scratch import create_scratch_folder
from moodreel.sources.stored import save_table
from moodreel.sources.tables import read_table


def split_labeled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each post's class label and its reproducible random assignment to the train, test or unused split."""
    posts = read_table(spark, tables_dir, "labeled_posts")
    return labels.with_split(labels.with_labels(posts)).select(
        "line_no", "label", "split"
    )


def fit_post_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a word-to-id vocabulary on the labeled posts, save it and read it back."""
    return save_table(
        vocabulary.fit_vocabulary(_read_labeled_posts(spark, tables_dir)),
        create_scratch_folder(spark, "vocabulary"),
    )


def encode_post_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each labeled post as a fixed-length sequence of word ids."""
    vocab = fit_post_vocabulary(spark, tables_dir)
    encoded = vocabulary.encode_sequences(
        _read_labeled_posts(spark, tables_dir), ["line_no"], vocab
    )
    return encoded.select("line_no", "n_known", "token_ids")


def read_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one pretrained vector per word."""
    return jobs.import_word_vectors(
        _read_vector_lines(spark, tables_dir),
        create_scratch_folder(spark, "word-vectors"),
    )


def embedding_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the initial embedding for each word id."""
    # Fit one extra word, because the matrix has a row for the first word beyond the vocabulary size limit.
    vocab = vocabulary.fit_vocabulary(
        _read_labeled_posts(spark, tables_dir), vocabulary.VOCABULARY_SIZE + 1
    )
    vectors = get_latest_vectors(
        parse_vector_lines(_read_vector_lines(spark, tables_dir))
    )
    return vocabulary.align_embeddings(vocab, vectors, VECTOR_DIMENSIONS)


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and reload the deployed model, then predict a label and score for each labeled post."""
    model = SentimentModel.load(spark, _train_and_save_model(spark, tables_dir))
    predictions = model.predict(_read_labeled_posts(spark, tables_dir), ["line_no"])
    return predictions.select("line_no", "label", "score")


def score_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproduce `predict_sentiment` through the custom model hook, wrapping the deployed model as a Python function."""
    model = BatchModel.from_saved(spark, _train_and_save_model(spark, tables_dir))
    return model.predict(_read_labeled_posts(spark, tables_dir), ["line_no"]).select(
        "line_no", "label", "score"
    )


def evaluate_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the deployed model's accuracy and log loss on negative posts, positive posts and both combined."""
    examples = labels.with_labels(_read_labeled_posts(spark, tables_dir)).filter(
        F.col("label").isNotNull()
    )
    scored = jobs.score_examples(examples, load_deployed_model(spark, tables_dir))
    return labels.compute_classifier_metrics(
        scored.withColumnRenamed("sentiment_label", "subset"), "subset"
    )


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the train split, then score the posts in all splits with the reloaded model."""
    scored = jobs.score_examples(
        jobs.build_training_examples(_read_labeled_posts(spark, tables_dir)),
        train_and_reload_model(spark, tables_dir),
    )
    return scored.select("line_no", "label", "split", "score", "predicted")


def _train_and_save_model(spark: SparkSession, tables_dir: str) -> str:
    model_dir = f"{create_scratch_folder(spark, 'serving')}/model"
    load_deployed_model(spark, tables_dir).save(model_dir)
    return model_dir


def _read_labeled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "labeled_posts"))


def _read_vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "word_vector_lines"))
