"""Queries that run the training-data operators on a directory of tables and summarize results as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.llm import bpe, language, secrets, training_order
from moodreel.llm.decontamination import find_contamination
from moodreel.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from moodreel.llm.repeats import remove_repeats
from moodreel.llm.tables import read_table
from moodreel.operators.layout import ensure_parallelism
from moodreel.sources.scratch import create_scratch_folder

END_OF_TEXT = "<|endoftext|>"
SHUFFLE_KEY = "epoch 0"


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of known-pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = [pattern.kind for pattern in secrets.SECRET_PATTERNS]
    return secrets.find_secrets(
        _read_documents(spark, tables_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning per-document counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, flagged `held_out`, are excluded from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_language_model(
        read_table(spark, tables_dir, "documents").filter(~is_held_out)
    )
    predictions = language.identify_languages(_read_documents(spark, tables_dir), model)
    n_spans = F.size("lang_spans").cast("bigint").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, tables_dir), bpe.load_vocabulary(), id_bytes=4
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    return find_contamination(
        _read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity on five-word shingles, and flag those to keep."""
    return find_near_duplicate_groups(
        _read_documents(spark, tables_dir), SimilarityConfig.at_least(85)
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents, write them as shuffled shards, and read back one row per sequence."""
    vocabulary = bpe.load_vocabulary()
    docs = _read_documents(spark, tables_dir)
    shards_dir = f"{create_scratch_folder(spark, 'training-order')}/shards"
    encoded = bpe.encode(docs, vocabulary, id_bytes=2)
    training_order.write_training_order(
        encoded,
        shards_dir,
        SHUFFLE_KEY,
        docs.count(),
        vocabulary["special"][END_OF_TEXT],
        id_bytes=2,
    )
    return training_order.read_training_order(spark, shards_dir).select(
        "slot",
        "shard",
        "offset",
        "sequence",
        "n_tokens",
        F.sha2("token_ids", 256).alias("tokens_sha256"),
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
