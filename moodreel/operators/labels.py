"""Label encoding, train/test splitting and classifier evaluation for labelled posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.losses import binary_cross_entropy
from moodreel.functions.randomness import random_split
from moodreel.functions.values import recode

# Sentiment codes in the training file, and the model's class IDs. 'neutral' has no class ID.
SENTIMENT_NAMES = {0: "negative", 2: "neutral", 4: "positive"}
CLASS_IDS = {"negative": 0, "positive": 1}

POST_SPLITS = {"train": 0.675, "test": 0.225, "unused": 0.1}


def with_labels(posts: DataFrame) -> DataFrame:
    """Add each post's sentiment name as `sentiment_label` and its class ID as `label`."""
    labelled = posts.withColumn(
        "sentiment_label", recode(F.col("sentiment"), SENTIMENT_NAMES)
    )
    return labelled.withColumn("label", recode(F.col("sentiment_label"), CLASS_IDS))


def with_split(posts: DataFrame, seed: int = 0) -> DataFrame:
    """Add a random `split` based on the line number, so it is independent of the label and the partitioning."""
    return posts.withColumn("split", random_split(POST_SPLITS, seed, "line_no"))


def compute_classifier_metrics(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute accuracy and log loss from a 0/1 `label` and a `probability`, per `group_col` and overall ('all')."""
    is_correct = (F.col("probability") > 0.5) == (F.col("label") == 1)
    loss = binary_cross_entropy(F.col("label"), F.col("probability"))
    totals = predictions.groupBy(group_col).agg(
        F.count("*").alias("n_posts"),
        F.count_if(is_correct).alias("n_correct"),
        F.sum(loss).alias("loss"),
    )
    return (
        totals.withColumn(group_col, F.explode(F.array(group_col, F.lit("all"))))
        .groupBy(group_col)
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("n_correct") / F.sum("n_posts")).alias("accuracy"),
            (F.sum("loss") / F.sum("n_posts")).alias("log_loss"),
        )
    )
