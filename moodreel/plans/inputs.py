"""Inputs shared by multiple named queries."""

from pyspark.sql import DataFrame, SparkSession

from moodreel.jobs.sentiment import train_sentiment
from moodreel.models.sentiment import SentimentModel
from moodreel.operators.layout import ensure_parallelism
from moodreel.operators.subtitles import read_transcripts
from moodreel.sources.scratch import create_scratch_folder
from moodreel.sources.tables import read_table


def load_deployed_model(spark: SparkSession, tables_dir: str) -> SentimentModel:
    """Load the deployed sentiment model, which uses the lexicon's polarities as weights."""
    return SentimentModel.from_lexicon(read_table(spark, tables_dir, "lexicon"))


def train_and_reload_model(spark: SparkSession, tables_dir: str) -> SentimentModel:
    """Train a sentiment model on the labeled posts, save it and return the reloaded model."""
    posts = ensure_parallelism(read_table(spark, tables_dir, "labeled_posts"))
    vector_lines = ensure_parallelism(
        read_table(spark, tables_dir, "word_vector_lines")
    )
    return train_sentiment(
        posts, vector_lines, create_scratch_folder(spark, "sentiment")
    )


def load_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each film's transcript without saving the result."""
    return read_transcripts(read_table(spark, tables_dir, "subtitle_files"))
