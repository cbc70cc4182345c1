"""Streaming readers that parse captured JSON Lines into the `raw_posts` and `post_messages` schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.functions import strict_json
from moodreel.functions.times import parse_feed_time, parse_message_time
from moodreel.operators.layout import with_pushdown_barrier
from moodreel.sources.tables import SCHEMAS


def stream_captured_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files with one feed record per line, accepting `user` as an alias for `author`.

    A missing `received_at` falls back to `created_at`, then to the file modification time. A missing `capture_id`
    falls back to a hash of the file path and line content. Lines that are not JSON objects populate only these two.
    """
    schema = f"{SCHEMAS['raw_posts']}, user struct<id: bigint>"
    lines = with_pushdown_barrier(
        _stream_lines(spark, folder, files_per_batch),
        "post",
        F.from_json("line", schema),
    )
    coalesced_cols = {
        "capture_id": F.coalesce("capture_id", "line_hash"),
        "received_at": F.coalesce(
            "received_at", parse_feed_time(F.col("created_at")), "written_at"
        ),
        "author": F.coalesce("author", "user"),
    }
    return (
        lines.select("post.*", "line_hash", "written_at")
        .withColumns(coalesced_cols)
        .drop("user", "line_hash", "written_at")
    )


def stream_captured_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files with one message body per line, keyed by `id` or, if missing, a hash of the file path and line.

    The publish and delivery timestamps come from `posted_at`, falling back to the file modification time.
    """
    parsed_body = strict_json.parse_object(F.col("line"), "id", "posted_at")
    arrival_ts = F.coalesce(
        parse_message_time(strict_json.as_string(F.col("fields.posted_at"))),
        "written_at",
    )
    key = F.coalesce(
        strict_json.as_integer(F.col("fields.id")).cast("string"),
        F.concat(F.lit("line "), "line_hash"),
    )
    return with_pushdown_barrier(
        _stream_lines(spark, folder, files_per_batch), "fields", parsed_body
    ).select(
        F.col("line_hash").alias("delivery_id"),
        key.alias("message_key"),
        F.col("line").alias("body"),
        arrival_ts.alias("publish_ts"),
        arrival_ts.alias("delivered_at"),
    )


def _stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    lines = reader.text(folder, recursiveFileLookup=True).select(
        F.make_valid_utf8("value").alias("line"),
        F.xxhash64("_metadata.file_path", "value").alias("line_hash"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    return lines.filter(F.trim("line") != "")
