"""Build the vocabulary, token id sequences and embedding matrix for the sentiment model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.text import clean_post_text, post_tokens
from moodreel.functions.values import pad_left
from moodreel.operators.lookups import TokenLookup
from moodreel.operators.ordering import rank_top_n

# Token ids are less than VOCABULARY_SIZE, and 0 is reserved for padding.
VOCABULARY_SIZE = 25_000
SEQUENCE_LENGTH = 50


def get_most_frequent_tokens(
    df: DataFrame, tokens: Column, order_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the `top_n` most frequent tokens as `(rank, token, n_occurrences)`, breaking ties by first occurrence.

    `order_cols` names one or two integer columns that order the rows; the second must be a non-negative int.
    """
    exploded = df.select(
        *order_cols, F.posexplode_outer(tokens).alias("position", "token")
    ).dropna(subset="token")
    # Pack each occurrence's position into one numeric key, because taking the minimum of a struct would make Spark
    # use sort-based aggregation over every token instead of hash aggregation.
    position_key = F.col(order_cols[0]).cast("decimal(19, 0)")
    for col_name in [*order_cols[1:], "position"]:
        position_key = position_key * 2**31 + F.col(col_name)
    counts = exploded.groupBy("token").agg(
        F.count("*").alias("n_occurrences"), F.min(position_key).alias("first_place")
    )
    ranked = rank_top_n(counts, [F.desc("n_occurrences"), "first_place"], top_n, "rank")
    return ranked.select("rank", "token", "n_occurrences")


def fit_vocabulary(
    posts: DataFrame, size: int = VOCABULARY_SIZE, clean: bool = False
) -> DataFrame:
    """Assign 1-based ids to the `size - 1` most frequent tokens in `(line_no, text)` rows.

    Unless `clean` is set, text is only lowercased, so fragments of URLs and mentions are assigned ids even though
    `encode_sequences` removes them. This keeps ids compatible with existing vocabularies.
    """
    text = clean_post_text(F.col("text")) if clean else F.lower("text")
    top_tokens = get_most_frequent_tokens(
        posts, post_tokens(text), ["line_no"], size - 1
    )
    return top_tokens.select("token", F.col("rank").alias("token_id"), "n_occurrences")


def encode_sequences(
    posts: DataFrame,
    row_key: Sequence[str],
    vocabulary: DataFrame,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Add `n_known`, the in-vocabulary token count, and `token_ids`, the last `length` ids left-padded with zeros."""
    tokens = post_tokens(clean_post_text(F.col("text")))
    with_ids = TokenLookup(vocabulary.select("token", "token_id")).translate(
        posts, row_key, tokens, "_ids"
    )
    with_known_ids = with_ids.withColumn("_ids", F.array_compact("_ids"))
    return with_known_ids.select(
        *posts.columns,
        F.size("_ids").alias("n_known"),
        pad_left(F.col("_ids"), length).alias("token_ids"),
    )


def align_embeddings(
    vocabulary: DataFrame,
    word_vectors: DataFrame,
    dimensions: int,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Map each id from 0 to the largest vocabulary id, capped at `size`, to its pretrained vector or a zero vector.

    Ids 0 and `size` never occur in a sequence, so they have no token.
    """
    padding = vocabulary.sparkSession.range(1, numPartitions=1).select(
        F.col("id").cast("int").alias("token_id")
    )
    ids = (
        vocabulary.filter(F.col("token_id") <= size)
        .select(
            "token_id", F.when(F.col("token_id") < size, F.col("token")).alias("token")
        )
        .unionByName(padding, allowMissingColumns=True)
    )
    zero_vector = F.array_repeat(F.lit(0).cast("float"), dimensions)
    return ids.join(
        word_vectors.select(F.col("word").alias("token"), "vector"), "token", "left"
    ).select(
        "token_id",
        "token",
        F.col("vector").isNotNull().alias("has_vector"),
        F.coalesce("vector", zero_vector).alias("vector"),
    )
