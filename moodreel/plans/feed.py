"""Queries over the live feed and the message queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.jobs.sentiment import decode_queue
from moodreel.models.sentiment import Scorer
from moodreel.operators import posts
from moodreel.operators.layout import ensure_parallelism
from moodreel.operators.post_summaries import aggregate_hourly_hashtag_sentiment
from moodreel.operators.trend import compute_minute_trend
from moodreel.plans.archive import BROADCAST_HOURS
from moodreel.plans.inputs import load_deployed_model, train_and_reload_model
from moodreel.sources.scratch import create_scratch_folder
from moodreel.sources.tables import SCHEMAS, read_table, stream_folder, stream_table
from moodreel.streaming import dedup, listener, scoring
from moodreel.streaming.batches import read_appended


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten valid feed records into rows with full text, timestamp, hashtags and mentions."""
    return posts.get_valid_posts(read_table(spark, tables_dir, "raw_posts")).drop(
        "received_at"
    )


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each delivered message body into typed fields, with a status that explains any parse failure."""
    decoded = decode_queue(
        ensure_parallelism(read_table(spark, tables_dir, "post_messages")),
        create_scratch_folder(spark, "decode"),
    )
    return decoded.select(
        "delivery_id", "message_key", "status", "id", "user_id", "text", "posted_at"
    )


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return hourly volume and mean sentiment per hashtag for English posts, using each post's earliest record."""
    valid_posts = posts.get_valid_posts(
        ensure_parallelism(read_table(spark, tables_dir, "raw_posts"))
    )
    projected = valid_posts.select(
        "id", "received_at", "capture_id", "lang", "text", "created_at", "hashtags"
    )
    deduplicated = posts.deduplicate_by_key(
        projected, ["id"], ["received_at", "capture_id"]
    )
    english_posts = deduplicated.filter(
        (F.col("lang") == posts.LANGUAGE) & F.col("text").isNotNull()
    )
    return aggregate_hourly_hashtag_sentiment(
        load_deployed_model(spark, tables_dir).predict(english_posts, ["id"])
    )


def stream_ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the listener over the feed and return the queued messages with their parsed body fields."""
    work_dir = create_scratch_folder(spark, "listener")
    queue_dir = _publish_feed(spark, tables_dir, work_dir)
    fields = F.from_json("body", "text string, user_id bigint, posted_at string")
    messages = read_appended(spark, queue_dir, SCHEMAS["post_messages"]).withColumn(
        "fields", fields
    )
    return messages.select(
        F.col("delivery_id").alias("capture_id"), "message_key", "body", "fields.*"
    )


def stream_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the feed records received, rejected, tracked and published per minute."""
    work_dir = create_scratch_folder(spark, "feed-counts")
    feed = stream_table(spark, tables_dir, "raw_posts")
    listener.start_feed_counts(feed, f"{work_dir}/counts", work_dir).awaitTermination()
    return listener.read_feed_counts(spark, f"{work_dir}/counts")


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the queue, dropping redelivered and republished messages."""
    work_dir = create_scratch_folder(spark, "dedup")
    deliveries = stream_table(spark, tables_dir, "post_messages")
    dedup.start_dedup(deliveries, f"{work_dir}/messages", work_dir).awaitTermination()
    return read_appended(spark, f"{work_dir}/messages", SCHEMAS["post_messages"])


def stream_score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the detail table by decoding each message's first delivery and scoring it with the deployed model."""
    deliveries = stream_table(spark, tables_dir, "post_messages")
    return _score_deliveries(deliveries, load_deployed_model(spark, tables_dir)).drop(
        "delivered_at"
    )


def stream_score_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the detail table using a model trained on the labeled posts, then saved and reloaded."""
    scored = _score_deliveries(
        stream_table(spark, tables_dir, "post_messages"),
        train_and_reload_model(spark, tables_dir),
    )
    return scored.select("delivery_id", "id", "text", "posted_at", "sentiment")


def stream_window_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean sentiment and mean posting time per 10-second window of publish time."""
    work_dir = create_scratch_folder(spark, "scoring")
    deliveries = stream_table(spark, tables_dir, "post_messages")
    model = load_deployed_model(spark, tables_dir)
    scoring.score_backlog(
        deliveries,
        model,
        f"{work_dir}/posts",
        f"{work_dir}/means",
        work_dir,
        is_final=True,
    )
    return scoring.read_windows(spark, f"{work_dir}/means")


def feed_to_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish the feed, score the queued messages and compute the broadcast trend."""
    queue_dir = _publish_feed(
        spark, tables_dir, create_scratch_folder(spark, "listener")
    )
    scored = _score_deliveries(
        stream_folder(spark, queue_dir, "post_messages"),
        load_deployed_model(spark, tables_dir),
    )
    return compute_minute_trend(scored, BROADCAST_HOURS)


def _publish_feed(spark: SparkSession, tables_dir: str, work_dir: str) -> str:
    queue_dir = f"{work_dir}/queue"
    listener.start_listener(
        stream_table(spark, tables_dir, "raw_posts"), queue_dir, work_dir
    ).awaitTermination()
    return queue_dir


def _score_deliveries(deliveries: DataFrame, model: Scorer) -> DataFrame:
    spark = deliveries.sparkSession
    work_dir = create_scratch_folder(spark, "scoring")
    scoring.start_scoring(
        deliveries, model, f"{work_dir}/posts", work_dir
    ).awaitTermination()
    return scoring.read_scored_posts(spark, f"{work_dir}/posts")
