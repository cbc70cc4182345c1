"""Compute the standardized per-minute sentiment trend from scored posts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodreel.functions.times import MINUTE, as_utc, floor_time, in_hours
from moodreel.functions.values import finite_or_null

SMOOTHING_ROWS = 5


def compute_score_stats(posts: DataFrame) -> DataFrame:
    """Return one row with the count, mean and sample standard deviation of all finite scores, including duplicates."""
    score = finite_or_null(F.col("sentiment"))
    # Floating-point error from merging partial aggregates can give a nonzero variance even if all scores are equal.
    has_variance = (F.min(score) < F.max(score)).cast("int")
    return posts.agg(
        F.count(score).alias("n_scores"),
        F.avg(score).alias("mean_sentiment"),
        (F.stddev_samp(score) * has_variance).alias("std_sentiment"),
    )


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `mean_sentiment` and `std_sentiment` from the single-row `stats` to every row using a scalar subquery."""
    stats_subquery = stats.select(F.struct("mean_sentiment", "std_sentiment")).scalar()
    return df.withColumn("_stats", stats_subquery).select(*df.columns, "_stats.*")


def z_score(score: Column) -> Column:
    """Return the z-score using the columns added by `with_stats`, or null if the standard deviation is zero."""
    return F.try_divide(score - F.col("mean_sentiment"), F.col("std_sentiment"))


def standardize(posts: DataFrame) -> DataFrame:
    """Add the global mean and standard deviation to every post, along with its z-score as `sentiment_norm`."""
    cleaned = posts.withColumn("sentiment", finite_or_null(F.col("sentiment")))
    return with_stats(cleaned, compute_score_stats(posts)).withColumn(
        "sentiment_norm", z_score(F.col("sentiment"))
    )


def deduplicate_by_minute(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id, text, sentiment and minute, recording each group's row count as `n_copies`."""
    minute = floor_time(F.col("posted_at"), MINUTE).alias("minute_start")
    return posts.groupBy("id", "text", "sentiment", minute).agg(
        F.count("*").alias("n_copies")
    )


def compute_minute_trend(
    posts: DataFrame,
    hour_starts: Sequence[datetime],
    smoothing_rows: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Return the distinct post count, mean z-score and its moving average per minute of the given hours, in time order.

    Scores are standardized against the whole table, not just the posts in the given hours.
    """
    filtered_posts = posts.filter(in_hours(F.col("posted_at"), hour_starts)).withColumn(
        "sentiment", finite_or_null(F.col("sentiment"))
    )
    minute_stats = (
        deduplicate_by_minute(filtered_posts)
        .groupBy(F.col("minute_start").alias("posted_at"))
        .agg(
            F.count("*").alias("number_posts"), F.avg("sentiment").alias("minute_mean")
        )
    )
    # The mean of z-scores equals the z-score of the mean, so standardize the per-minute means instead of every post.
    series = with_stats(minute_stats, compute_score_stats(posts)).select(
        "posted_at",
        "number_posts",
        F.round(z_score(F.col("minute_mean")), 4).alias("avg_sentiment"),
    )
    smoothed = moving_average(
        F.col("avg_sentiment"), F.col("posted_at"), smoothing_rows
    )
    return series.withColumn("moving_mean", F.round(smoothed, 5)).orderBy("posted_at")


def moving_average(value: Column, order_by: Column, n_rows: int) -> Column:
    """Return the mean of the last `n_rows` rows, or the current value if they have fewer than `n_rows` non-null values.

    The window is unpartitioned and runs in a single task, so use it only on aggregated series, such as 60 rows per hour.
    """
    window = Window.orderBy(order_by).rowsBetween(1 - n_rows, Window.currentRow)
    return F.when(
        F.count(value).over(window) == n_rows, F.avg(value).over(window)
    ).otherwise(value)


def get_trend_at_timestamps(
    trend: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Look up the trend row at each exact timestamp, numbered from 1. Values are null for minutes with no posts."""
    timestamp_array = F.lit([as_utc(timestamp) for timestamp in timestamps]).cast(
        "array<timestamp>"
    )
    markers = trend.sparkSession.range(1, len(timestamps) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("marker_no"),
        F.element_at(timestamp_array, F.col("id").cast("int")).alias("posted_at"),
    )
    return markers.join(trend, "posted_at", "left").select("marker_no", *trend.columns)
