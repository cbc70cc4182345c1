"""Batch jobs for the sentiment model: message decoding, word vector import and training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.models.sentiment import Scorer, SentimentModel
from moodreel.models.sentiment_training import fit_sentiment_model
from moodreel.operators import labels, posts, word_vectors
from moodreel.sources import files
from moodreel.sources.scratch import materialize
from moodreel.sources.stored import save_table, run_stage


def decode_queue(deliveries: DataFrame, work_dir: str) -> DataFrame:
    """Decode stored queue deliveries. Failed messages are also written to `quarantine` with their body and reason."""
    decoded = materialize(posts.decode_bodies(deliveries), "decoded")
    save_table(posts.get_rejected_messages(decoded), f"{work_dir}/quarantine")
    return decoded


def import_word_vectors(lines: DataFrame, work_dir: str) -> DataFrame:
    """Parse vector file lines into one vector per word. Invalid lines are written to `vector_quarantine`."""
    parsed = materialize(word_vectors.parse_vector_lines(lines), "vector-lines")
    invalid = parsed.filter(F.col("defect").isNotNull()).select(
        *lines.columns, F.col("defect").alias("reason")
    )
    save_table(invalid, f"{work_dir}/vector_quarantine")
    return word_vectors.get_latest_vectors(parsed)


def build_training_examples(labeled_posts: DataFrame, seed: int = 0) -> DataFrame:
    """Return `(line_no, text, label, split)` rows for posts with a non-null text and label."""
    examples = labels.with_split(labels.with_labels(labeled_posts), seed)
    return examples.select("line_no", "text", "label", "split").dropna()


def score_examples(examples: DataFrame, model: Scorer) -> DataFrame:
    """Add a model's `probability`, `score` and `predicted` class to rows with `line_no`, `text` and `label`."""
    scored = model.predict(
        examples.withColumnRenamed("label", "_true_label"), ["line_no"]
    )
    label_cols = {
        "label": F.col("_true_label"),
        "predicted": (F.col("probability") > 0.5).cast("int"),
    }
    return scored.withColumns(label_cols).drop("_true_label")


def train_sentiment(
    labeled_posts: DataFrame, vector_lines: DataFrame, work_dir: str, seed: int = 0
) -> SentimentModel:
    """Fit a model on the train split, save it as `model` in `work_dir` and return the reloaded model.

    Train and test accuracy and log loss are written to `metrics`. Training is skipped if a saved model exists.
    """
    spark = labeled_posts.sparkSession
    examples = build_training_examples(labeled_posts, seed)
    if not files.exists(spark, f"{work_dir}/model"):
        vectors = import_word_vectors(vector_lines, work_dir)
        fit_sentiment_model(examples.filter(F.col("split") == "train"), vectors).save(
            f"{work_dir}/model"
        )
    model = SentimentModel.load(spark, f"{work_dir}/model")

    def evaluate_model() -> DataFrame:
        return labels.compute_classifier_metrics(
            score_examples(examples.filter(F.col("split") != "unused"), model), "split"
        )

    run_stage(spark, f"{work_dir}/metrics", evaluate_model)
    return model
