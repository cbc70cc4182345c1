"""Streaming deduplication that keeps the first delivery of each queue message.

`dropDuplicatesWithinWatermark` is not enough here: it keeps an arbitrary duplicate within a batch, sends all rows
of a hot key to one task, and drops rows that are behind the watermark. Deduplication therefore runs in two steps,
both with partial aggregation before the shuffle. A stateful aggregation, which stores keys but no message bodies,
emits a marker for each key seen in an earlier batch. Each batch then keeps the first delivery of every unmarked key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodreel.functions.times import HOUR
from moodreel.operators.layout import cached
from moodreel.operators.posts import deduplicate_by_key
from moodreel.sources.tables import SCHEMAS
from moodreel.streaming.batches import (
    BatchWriter,
    create_table,
    start_foreach_batch,
    to_event_time,
)

STATE_TTL_SECONDS = 3 * HOUR


def start_dedup(
    deliveries_df: DataFrame,
    destination: str,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first delivery of each message key, and every delivery with a null key, to `destination`."""
    create_table(deliveries_df.sparkSession, destination, SCHEMAS["post_messages"])
    return start_deduplicated_batches(
        deliveries_df,
        lambda df, writer: writer.append(df, destination),
        work_dir,
        interval,
    )


def start_deduplicated_batches(
    deliveries_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchWriter], None],
    work_dir: str,
    interval: str | None = None,
    ttl_seconds: int = STATE_TTL_SECONDS,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that passes each key's first delivery, ordered by `(delivered_at, delivery_id)`, to `write_batch`.

    A key stays in state for at least `ttl_seconds` after each of its deliveries, including across restarts. The rows
    are transformed by `prepare` and then cached, so `write_batch` can read them multiple times.
    """
    with_markers_df = deliveries_df.unionByName(
        _track_seen_keys(deliveries_df, ttl_seconds), allowMissingColumns=True
    )

    def write_deduplicated(batch_df: DataFrame, writer: BatchWriter) -> None:
        # A marker row has a null `delivered_at`, so it sorts first and suppresses all deliveries of its key.
        dedup_key = [
            "message_key",
            F.when(F.col("message_key").isNull(), F.col("delivery_id")),
        ]
        deduped_df = deduplicate_by_key(
            batch_df, dedup_key, ["delivered_at", "delivery_id"]
        ).filter(F.col("delivery_id").isNotNull())
        with cached(prepare(deduped_df)) as prepared_df:
            # `count()` evaluates every partition, which the state store requires even for an empty batch.
            if prepared_df.count():
                write_batch(prepared_df, writer)

    return start_foreach_batch(with_markers_df, write_deduplicated, work_dir, interval)


def _track_seen_keys(deliveries_df: DataFrame, ttl_seconds: int) -> DataFrame:
    # The sliding windows overlap by half, so deliveries at most `ttl_seconds` apart share one. The watermark evicts old
    # windows. In a streaming query, `current_timestamp()` is the batch timestamp, which stays the same on replay.
    sliding_window = F.window(
        "event_time", f"{2 * ttl_seconds} seconds", f"{ttl_seconds} seconds"
    )
    return (
        deliveries_df.filter(F.col("message_key").isNotNull())
        .withColumns(
            {
                "event_time": to_event_time(F.col("delivered_at")),
                "batch_time": F.current_timestamp(),
            }
        )
        .select("message_key", "event_time", "batch_time")
        .withWatermark("event_time", "10 minutes")
        .groupBy("message_key", sliding_window)
        .agg((F.min("batch_time") < F.max("batch_time")).alias("in_several_batches"))
        .filter("in_several_batches")
        .select("message_key")
    )
