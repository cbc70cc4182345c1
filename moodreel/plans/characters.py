"""Queries for character-level preprocessing, language modeling and text generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.jobs import text_generation
from moodreel.models import char_model
from moodreel.operators import characters
from moodreel.operators.layout import ensure_parallelism
from moodreel.plans.inputs import load_transcripts
from moodreel.sources.scratch import materialize, create_scratch_folder
from moodreel.sources.tables import read_table

CONTEXT_LENGTH = 3


def join_corpus_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate the lowercased documents and return the text as ordered chunks with their offsets."""
    documents = read_table(spark, tables_dir, "documents").withColumn(
        "text", F.lower("text")
    )
    return characters.concatenate_texts(documents, "doc_id")


def corpus_alphabet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign an id to each distinct character in the lowercased documents."""
    return characters.fit_alphabet(_read_documents(spark, tables_dir))


def char_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the lowercased documents into sliding windows, each paired with its next character."""
    return characters.build_sliding_windows(
        _read_documents(spark, tables_dir), "doc_id"
    )


def next_char_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and temperature-scaled next-character probabilities for each context."""
    return characters.compute_next_char_distribution(_load_contexts(spark, tables_dir))


def sample_next_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically sample one character per window from its context's temperature-scaled distribution."""
    windows = _load_contexts(spark, tables_dir).select(
        "doc_id", "start_offset", "context"
    )
    return characters.sample_from_char_distribution(
        windows, "doc_id", next_char_distribution(spark, tables_dir)
    )


def encode_char_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and reload the dataset of encoded transcript windows: character ids, target and split."""
    dataset_dir = create_scratch_folder(spark, "windows")
    text_generation.save_dataset(_load_transcript_texts(spark, tables_dir), dataset_dir)
    return text_generation.load_dataset(spark, dataset_dir)


def train_char_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the character model, then predict each window's next character using the best checkpoint."""
    texts = _load_transcript_texts(spark, tables_dir)
    model = char_model.load_best(
        text_generation.train_model(texts, create_scratch_folder(spark, "experiment"))
    )
    return char_model.predict(text_generation.split_contexts(texts), model).drop(
        "context"
    )


def generate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the character model, then generate text using the start of each transcript as a prompt."""
    texts = _load_transcript_texts(spark, tables_dir)
    experiment = text_generation.train_model(
        texts, create_scratch_folder(spark, "experiment")
    )
    return text_generation.continue_openings(texts, experiment.folder)


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "documents")).withColumn(
        "text", F.lower("text")
    )


def _load_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return characters.build_context_windows(
        _read_documents(spark, tables_dir), "doc_id", CONTEXT_LENGTH
    )


def _load_transcript_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        text_generation.corpus_texts(load_transcripts(spark, tables_dir)), "texts"
    )
