"""Streaming jobs that publish posts from the live feed to the message queue and track per-minute feed metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodreel.functions.times import MINUTE, floor_time
from moodreel.operators import posts
from moodreel.operators.layout import cached
from moodreel.sources.tables import SCHEMAS
from moodreel.streaming.batches import (
    BatchWriter,
    create_table,
    read_upserted,
    start_foreach_batch,
)

FEED_COUNTS_SCHEMA = "minute_start timestamp, n_received bigint, n_invalid bigint, n_tracked bigint, n_published bigint"


def start_listener(
    feed_df: DataFrame,
    queue_dir: str,
    work_dir: str,
    tags: Sequence[str] = posts.TRACKED_TAGS,
    language: str = posts.LANGUAGE,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish every valid post in `language` that matches one of the `tags` to `queue_dir`.

    Under `work_dir`, `quarantine` stores invalid feed records with their rejection reason, and `tracked` stores one
    row per batch with the number of tracked posts across all languages.
    """
    create_table(feed_df.sparkSession, queue_dir, SCHEMAS["post_messages"])

    def write_batch(batch_df: DataFrame, writer: BatchWriter) -> None:
        invalid_df = batch_df.withColumn(
            "reason", posts.feed_rejection_reason()
        ).filter(F.col("reason").isNotNull())
        writer.append(invalid_df, f"{work_dir}/quarantine")
        with cached(
            posts.get_valid_posts(batch_df).filter(posts.is_tracked(tags))
        ) as tracked_df:
            writer.append(
                tracked_df.agg(F.count("*").alias("n_tracked")), f"{work_dir}/tracked"
            )
            writer.append(
                posts.encode_messages(tracked_df.filter(F.col("lang") == language)),
                queue_dir,
            )

    return start_foreach_batch(feed_df, write_batch, work_dir, interval)


def start_feed_counts(
    feed_df: DataFrame,
    table: str,
    work_dir: str,
    tags: Sequence[str] = posts.TRACKED_TAGS,
    language: str = posts.LANGUAGE,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert counts of received, invalid, tracked and published records per arrival minute into `table`.

    The state is only four counters per minute, small enough to retain indefinitely, so late records are always counted.
    """
    create_table(feed_df.sparkSession, table, FEED_COUNTS_SCHEMA)
    is_valid = F.col("defect").isNull()
    counts_df = (
        posts.flatten_feed(feed_df)
        .withColumn("is_tracked", is_valid & posts.is_tracked(tags))
        .groupBy(floor_time(F.col("received_at"), MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("n_received"),
            F.count_if(~is_valid).alias("n_invalid"),
            F.count_if("is_tracked").alias("n_tracked"),
            F.count_if(F.col("is_tracked") & (F.col("lang") == language)).alias(
                "n_published"
            ),
        )
    )
    return start_foreach_batch(
        counts_df,
        lambda df, writer: writer.upsert(df, table, "minute_start"),
        work_dir,
        interval,
    )


def read_feed_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest per-minute counts written by `start_feed_counts`."""
    return read_upserted(spark, table, FEED_COUNTS_SCHEMA, "minute_start")
