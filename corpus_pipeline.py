"""Corpus preprocessing pipeline: language ID, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Every stage handles nulls in any column, duplicate rows, arbitrarily named extra
columns and empty input (which produces empty output). No stage truncates long texts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.llm import bpe, language
from moodreel.llm.decontamination import find_contamination
from moodreel.llm.near_duplicates import drop_near_duplicates
from moodreel.llm.secrets import find_secrets, redact_secrets
from moodreel.llm.tables import read_table
from moodreel.operators.layout import ensure_parallelism
from moodreel.session import build_session
from moodreel.sources.scratch import create_scratch_folder
from moodreel.sources.stored import run_stage

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters (including null and empty texts) or no language with at least a 50% share.

    The model is trained on documents with a `lang` label. If there are none, only documents without letters are dropped.
    """
    model = language.fit_language_model(docs)
    if not len(model["languages"]):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = language.identify_languages(_wrap_documents(docs), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SHARE).select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest `doc_id` per group.

    Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Blank texts are not deduplicated.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return (
        find_contamination(
            _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
        )
        .filter("n_hit = 0")
        .select("doc.*")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for redacted rows. Other rows are unchanged."""
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    redacted_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        redact_secrets(find_secrets(_wrap_documents(docs)))
        .select(redacted_doc.alias("doc"))
        .select("doc.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `token_ids` and `n_tokens` columns. Null and empty texts produce no tokens."""
    return bpe.encode(ensure_parallelism(docs), bpe.load_vocabulary())


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, with each stage reading the previous stage's persisted output.

    Pass `work_dir` to retain the stage outputs, so an interrupted run can resume after the last completed stage.
    """
    work_dir = work_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = run_stage(
            spark, f"{work_dir}/{stage_name}", lambda: stage_fn(spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--work-dir", required=True, help="the folder for the result of each stage"
    )
    args = parser.parse_args()
    result = run(build_session(), args.tables, args.work_dir)
    result.agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).show()


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct alongside `text` to avoid name collisions with columns added by operators."""
    return ensure_parallelism(docs).select(F.struct("*").alias("doc"), "text")


if __name__ == "__main__":
    main()
