"""The per-minute sentiment trend, updated incrementally from posts that may arrive out of order.

Every new post changes the global mean and therefore every minute's z-score. The table stores raw aggregates so
that a batch updates only the minutes it contains, and z-scores are computed at read time.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodreel.functions.times import MINUTE, floor_time
from moodreel.functions.values import finite_or_null
from moodreel.operators.trend import with_stats, z_score
from moodreel.streaming.batches import create_table, read_upserted, start_foreach_batch

# The first two metrics cover a minute's distinct posts; the rest include duplicates. Null timestamps get their own row.
MINUTES_SCHEMA = """
    posted_at timestamp, number_posts bigint, minute_mean double,
    n_scores bigint, score_mean double, score_variance double, score_min double, score_max double
"""


def start_live_trend(
    posts_df: DataFrame, table: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate scored posts by minute and upsert the rows changed by each micro-batch into `table`.

    Late posts are never dropped, so the state store retains one fingerprint per distinct post indefinitely.
    """
    create_table(posts_df.sparkSession, table, MINUTES_SCHEMA)
    scores_df = posts_df.select(
        floor_time(F.col("posted_at"), MINUTE).alias("posted_at"),
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        (finite_or_null(F.col("sentiment")) + 0.0).alias("score"),
        F.unhex(F.sha2(F.to_json(F.struct("id", "text")), 256)).alias("fingerprint"),
    )
    distinct_df = scores_df.mapInArrow(
        _deduplicate_within_batches, scores_df.schema
    ).dropDuplicates()
    minute_stats_df = (
        distinct_df.withColumnRenamed("score", "distinct_score")
        .unionByName(scores_df.drop("fingerprint"), allowMissingColumns=True)
        .groupBy("posted_at")
        .agg(
            F.count("fingerprint").alias("number_posts"),
            F.avg("distinct_score").alias("minute_mean"),
            F.count("score").alias("n_scores"),
            F.avg("score").alias("score_mean"),
            F.var_pop("score").alias("score_variance"),
            F.min("score").alias("score_min"),
            F.max("score").alias("score_max"),
        )
    )
    return start_foreach_batch(
        minute_stats_df,
        lambda df, writer: writer.upsert(df, table, "posted_at"),
        work_dir,
        interval,
    )


def read_live_trend(spark: SparkSession, table: str) -> DataFrame:
    """Return each minute's distinct post count, mean sentiment and z-score relative to all rows processed so far."""
    minute_stats_df = read_upserted(spark, table, MINUTES_SCHEMA, "posted_at")
    return with_stats(
        minute_stats_df.filter(F.col("posted_at").isNotNull()),
        _compute_pooled_stats(minute_stats_df),
    ).select(
        "posted_at",
        "number_posts",
        F.col("minute_mean").alias("mean_sentiment"),
        F.round(z_score(F.col("minute_mean")), 4).alias("avg_sentiment"),
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a post would shuffle to one task.
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _compute_pooled_stats(minute_stats_df: DataFrame) -> DataFrame:
    n = F.col("n_scores")
    overall_mean = minute_stats_df.agg(
        F.try_divide(F.sum(n * F.col("score_mean")), F.sum(n))
    ).scalar()
    sum_of_squares = n * (
        F.col("score_variance") + F.pow(F.col("score_mean") - F.col("overall_mean"), 2)
    )
    has_variance = (F.min("score_min") < F.max("score_max")).cast("int")
    return minute_stats_df.withColumn("overall_mean", overall_mean).agg(
        F.max("overall_mean").alias("mean_sentiment"),
        (
            F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(n) - 1)) * has_variance
        ).alias("std_sentiment"),
    )
