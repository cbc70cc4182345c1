"""Queries over the archive of scored posts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.functions.text import clean_post_text, post_tokens
from moodreel.operators import post_summaries, trend
from moodreel.operators.layout import ensure_parallelism
from moodreel.operators.lemmas import get_stop_words
from moodreel.sources.post_archive import append_posts, query_posts
from moodreel.sources.scratch import create_scratch_folder
from moodreel.sources.tables import read_table, stream_table
from moodreel.streaming.live_trend import read_live_trend, start_live_trend

# The hours around the broadcast, and the timestamps annotated on the chart.
BROADCAST_HOURS = [datetime(2019, 5, 20, hour, tzinfo=UTC) for hour in (2, 3, 4, 5)]
MARKER_TIMESTAMPS = [
    datetime.fromisoformat(f"2019-05-20T{time}Z")
    for time in ("03:00", "03:18", "03:24", "03:36", "03:50", "04:05", "04:18")
]

USER_ACTIVITY_SQL = """
    SELECT user_id, hour_start, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
           avg(CASE WHEN abs(sentiment) < double('Infinity') THEN sentiment END) AS mean_sentiment
    FROM (
        SELECT *, timestamp_seconds(floor(unix_seconds(posted_at) / 3600) * 3600) AS hour_start
        FROM posts
        WHERE array_contains(:days, posted_date) AND posted_at >= :start AND posted_at < :end
    )
    WHERE array_contains(:hours, hour_start)
    GROUP BY user_id, hour_start
"""


def sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-minute distinct post counts, standardized mean sentiment and its moving average for the broadcast."""
    return trend.compute_minute_trend(_read_archive(spark, tables_dir), BROADCAST_HOURS)


def trend_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sentiment trend at each marker timestamp."""
    return trend.get_trend_at_timestamps(
        sentiment_trend(spark, tables_dir), MARKER_TIMESTAMPS
    )


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count, mean and sample standard deviation of all archived scores."""
    return trend.compute_score_stats(_read_archive(spark, tables_dir))


def standardize_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each archived post with its z-score and the global mean and standard deviation."""
    return trend.standardize(
        _read_archive(spark, tables_dir).select("id", "posted_at", "sentiment")
    )


def distinct_posts_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate archived posts within each minute and count the duplicates left by appends."""
    return trend.deduplicate_by_minute(_read_archive(spark, tables_dir))


def query_post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the posts for SQL access, then query each user's hourly activity during the broadcast."""
    archive_dir = create_scratch_folder(spark, "archive")
    append_posts(_read_archive(spark, tables_dir), archive_dir)
    days = sorted({hour.date() for hour in BROADCAST_HOURS})
    time_range = {
        "start": min(BROADCAST_HOURS),
        "end": max(BROADCAST_HOURS) + timedelta(hours=1),
    }
    return query_posts(
        spark,
        archive_dir,
        USER_ACTIVITY_SQL,
        {"hours": BROADCAST_HOURS, "days": days, **time_range},
    )


def stream_minute_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archive and incrementally compute the standardized trend for every minute."""
    work_dir = create_scratch_folder(spark, "live-trend")
    posts = stream_table(spark, tables_dir, "post_archive")
    start_live_trend(posts, f"{work_dir}/minutes", work_dir).awaitTermination()
    return read_live_trend(spark, f"{work_dir}/minutes")


def approx_minute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct post counts, distinct user counts and sentiment quantiles per minute."""
    return post_summaries.summarize_by_minute(_read_archive(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent terms per hour, excluding stop words."""
    stop_words = get_stop_words(read_table(spark, tables_dir, "lexicon"))
    terms = post_summaries.get_hourly_top_terms(
        ensure_parallelism(_read_archive(spark, tables_dir)), stop_words
    )
    return terms.withColumnRenamed("n_occurrences", "approx_count")


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned text and tokens of each archived post."""
    cleaned = ensure_parallelism(_read_archive(spark, tables_dir)).select(
        "id", clean_post_text(F.col("text")).alias("clean_text")
    )
    return cleaned.withColumn("tokens", post_tokens(F.col("clean_text")))


def _read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_archive")
