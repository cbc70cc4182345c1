"""Streaming sentiment job: score queue messages into a detail table, then aggregate it by tumbling window.

The windows are computed from the detail table, so each message is scored once and both tables stay consistent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodreel.functions.times import MINUTE, floor_time
from moodreel.models.sentiment import Scorer
from moodreel.operators.posts import decode_bodies, get_rejected_messages
from moodreel.streaming.batches import (
    BatchWriter,
    create_table,
    from_event_time,
    read_appended,
    start_foreach_batch,
    to_event_time,
)
from moodreel.streaming.dedup import start_deduplicated_batches

WINDOW_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 10 * MINUTE

DETAIL_SCHEMA = """
    delivery_id bigint, id string, text string, user_id string, sentiment double,
    posted_at timestamp, publish_ts timestamp, delivered_at timestamp
"""
WINDOW_SCHEMA = (
    "window_start timestamp, posted_at timestamp, sentiment double, n_posts bigint"
)
_CLOCK_SCHEMA = "event_time timestamp"


def start_scoring(
    deliveries: DataFrame,
    model: Scorer,
    detail_table: str,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score the first delivery of each message and append it to `detail_table`, regardless of lateness.

    Messages that cannot be decoded are written to `quarantine` under `work_dir`.
    """
    create_table(deliveries.sparkSession, detail_table, DETAIL_SCHEMA)

    def write_batch(decoded: DataFrame, writer: BatchWriter) -> None:
        writer.append(get_rejected_messages(decoded), f"{work_dir}/quarantine")
        scored = model.predict(
            decoded.filter(F.col("status") == "ok"), ["delivery_id"]
        ).select(
            "delivery_id",
            F.col("id").cast("string"),
            "text",
            F.col("user_id").cast("string"),
            F.col("score").alias("sentiment"),
            "posted_at",
            "publish_ts",
            "delivered_at",
        )
        writer.append(scored, detail_table)

    return start_deduplicated_batches(
        deliveries, write_batch, f"{work_dir}/detail", interval, prepare=decode_bodies
    )


def start_windows(
    spark: SparkSession,
    detail_table: str,
    window_table: str,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the detail table, aggregate by publish-time window and append finalized windows to `window_table`.

    Messages delivered `ALLOWED_LATENESS_SECONDS` or more after their window ends are excluded. Lateness is evaluated
    per row, so it is independent of micro-batch boundaries. A window's `posted_at` is the mean over its posts.
    """
    create_table(spark, window_table, WINDOW_SCHEMA)
    create_table(spark, f"{work_dir}/clock", _CLOCK_SCHEMA)
    posts = spark.readStream.schema(DETAIL_SCHEMA).parquet(
        detail_table, recursiveFileLookup=True
    )
    heartbeats = spark.readStream.schema(_CLOCK_SCHEMA).parquet(
        f"{work_dir}/clock", recursiveFileLookup=True
    )

    start_seconds = F.unix_seconds(floor_time(F.col("publish_ts"), WINDOW_SECONDS))
    on_time_posts = posts.filter(
        F.unix_seconds("delivered_at")
        < start_seconds + WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS
    ).select(
        F.col("publish_ts").alias("event_time"),
        "sentiment",
        (F.unix_seconds("posted_at") - start_seconds).alias("offset"),
    )
    # Spark uses the minimum of the two watermarks. Delivery times have no score, but they prevent a future-dated
    # message from advancing the global watermark and finalizing windows early.
    delivery_times = posts.select(F.col("delivered_at").alias("event_time"))
    on_time_posts, delivery_times = (
        stream.unionByName(heartbeats, allowMissingColumns=True)
        .withColumn("event_time", to_event_time(F.col("event_time")))
        .withWatermark("event_time", f"{ALLOWED_LATENESS_SECONDS} seconds")
        for stream in (on_time_posts, delivery_times)
    )
    window_start = from_event_time(F.col("window.start"))
    windows = (
        on_time_posts.unionByName(delivery_times, allowMissingColumns=True)
        .groupBy(F.window("event_time", f"{WINDOW_SECONDS} seconds"))
        .agg(
            F.avg("offset").alias("offset"),
            F.avg("sentiment").alias("mean"),
            F.count("sentiment").alias("n_posts"),
        )
        .filter(F.col("n_posts") > 0)
        .select(
            window_start.alias("window_start"),
            F.timestamp_seconds(F.unix_seconds(window_start) + F.floor("offset")).alias(
                "posted_at"
            ),
            F.col("mean").alias("sentiment"),
            "n_posts",
        )
    )
    return start_foreach_batch(
        windows,
        lambda batch, writer: writer.append(batch, window_table),
        f"{work_dir}/windows",
        interval,
        "append",
    )


def close_open_windows(spark: SparkSession, detail_table: str, work_dir: str) -> None:
    """Signal end of input with a heartbeat that advances the watermark, so `start_windows` emits all open windows."""
    max_timestamp = F.max(F.greatest("publish_ts", "delivered_at"))
    heartbeat_time = F.timestamp_add(
        "SECOND", F.lit(WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS), max_timestamp
    )
    heartbeat = (
        read_scored_posts(spark, detail_table)
        .agg(heartbeat_time.alias("event_time"))
        .dropna()
    )
    heartbeat.write.mode("append").parquet(f"{work_dir}/clock")


def score_backlog(
    deliveries: DataFrame,
    model: Scorer,
    detail_table: str,
    window_table: str,
    work_dir: str,
    is_final: bool = False,
) -> None:
    """Process all available messages into the detail and window tables. If `is_final`, finalize all open windows."""
    spark = deliveries.sparkSession
    start_scoring(deliveries, model, detail_table, work_dir).awaitTermination()
    if is_final:
        close_open_windows(spark, detail_table, work_dir)
    start_windows(spark, detail_table, window_table, work_dir).awaitTermination()


def read_scored_posts(spark: SparkSession, detail_table: str) -> DataFrame:
    """Read the detail table of scored posts."""
    return read_appended(spark, detail_table, DETAIL_SCHEMA)


def read_windows(spark: SparkSession, window_table: str) -> DataFrame:
    """Read the table of finalized window aggregates."""
    return read_appended(spark, window_table, WINDOW_SCHEMA)
