"""Dashboard summaries of posts by minute, term and hashtag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodreel.functions.text import clean_post_text, post_tokens
from moodreel.functions.times import HOUR, MINUTE, floor_time
from moodreel.functions.values import finite_or_null
from moodreel.operators.posts import distinct_hashtags

# 2^12 HyperLogLog registers give about 1.6% error on distinct counts; quantile rank error is at most 1/1000.
SKETCH_BITS = 12
QUANTILE_ACCURACY = 1000


def summarize_by_minute(posts: DataFrame) -> DataFrame:
    """Compute per-minute row counts, approximate distinct posts and users, and approximate sentiment quantiles.

    Only small, mergeable sketches are shuffled, regardless of the number of posts per minute.
    """

    def estimate_distinct(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    quantiles = F.percentile_approx(
        finite_or_null(F.col("sentiment")), [0.1, 0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        posts.filter(F.col("posted_at").isNotNull())
        .groupBy(floor_time(F.col("posted_at"), MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("id").alias("approx_posts"),
            estimate_distinct("user_id").alias("approx_users"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("median"),
            quantiles[2].alias("p90"),
        )
    )


def get_hourly_top_terms(
    posts: DataFrame, stop_words: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` most frequent tokens per hour, excluding those in the single-column table `stop_words`.

    Counts are exact. Partial aggregation before the first shuffle and a per-partition top-N before the second
    keep a high-volume hour from being collected in a single partition.
    """
    hourly_texts = posts.filter(F.col("posted_at").isNotNull()).select(
        floor_time(F.col("posted_at"), HOUR).alias("hour_start"), "text"
    )
    counts = (
        hourly_texts.select(
            "hour_start",
            F.explode(post_tokens(clean_post_text(F.col("text")))).alias("term"),
        )
        .groupBy("hour_start", "term")
        .agg(F.count("*").alias("n_occurrences"))
        .join(stop_words.toDF("term"), "term", "left_anti")
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("n_occurrences"), "term")
    )
    ranked = counts.select(
        "hour_start", rank.alias("term_rank"), "term", "n_occurrences"
    )
    return ranked.filter(F.col("term_rank") <= top_n)


def aggregate_hourly_hashtag_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Aggregate flattened, scored posts into total and positive counts and mean score per lowercase hashtag and hour."""
    return (
        scored_posts.select(
            "created_at",
            "label",
            "score",
            F.explode(distinct_hashtags()).alias("hashtag"),
        )
        .groupBy("hashtag", floor_time(F.col("created_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("label") == "positive").alias("n_positive"),
            F.avg("score").alias("mean_sentiment"),
        )
    )
