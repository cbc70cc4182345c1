"""Exactly-once output for streams that write several tables from each micro-batch.

Each batch writes atomically to its own subfolder of each table. A batch that is replayed after a restart skips the
subfolders it already committed and writes only the missing ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from moodreel.sources import files
from moodreel.sources.scratch import scratch_scope
from moodreel.sources.stored import write_if_absent

SNAPSHOT_BATCHES = 100
# The watermark starts at the Unix epoch and drops older rows. This whole-day offset shifts even year 1 past the epoch.
EVENT_TIME_SHIFT_SECONDS = 800_000 * 86_400


@dataclass(frozen=True)
class BatchWriter:
    """Idempotent writer for the outputs of one micro-batch."""

    query_id: str
    batch_no: int

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table that can be read with `read_appended`, as plain Parquet or as a stream."""
        if not write_if_absent(
            rows, f"{table}/batch={self.batch_no:09d}-{self.query_id}"
        ):
            # A replayed batch must still be evaluated so that its updates reach the state store.
            rows.write.format("noop").mode("append").save()

    def upsert(self, rows: DataFrame, table: str, key: str) -> None:
        """Upsert rows by `key` into a table that is read with `read_upserted`.

        Every SNAPSHOT_BATCHES batches, the latest rows are compacted into a snapshot so readers can skip older batches.
        """
        self.append(
            rows.withColumn("batch_no", F.lit(self.batch_no).cast("bigint")), table
        )
        if (self.batch_no + 1) % SNAPSHOT_BATCHES == 0:
            latest_df = _read_latest_versions(
                rows.sparkSession, table, rows.schema.toDDL(), key
            )
            write_if_absent(
                latest_df, f"{table}/_snapshots/before={self.batch_no + 1:09d}"
            )


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty table with the given schema if it does not already exist."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    write_if_absent(spark.range(0).select(*columns), f"{table}/batch=schema")


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read all rows of a table written by `BatchWriter.append`."""
    return spark.read.schema(schema).parquet(table, recursiveFileLookup=True)


def read_upserted(spark: SparkSession, table: str, schema: str, key: str) -> DataFrame:
    """Read the latest row for each key from a table written by `BatchWriter.upsert`."""
    return _read_latest_versions(spark, table, schema, key).drop("batch_no")


def to_event_time(timestamp: Column) -> Column:
    """Shift a timestamp forward for watermarking. Apply `from_event_time` to recover the original window bounds."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + EVENT_TIME_SHIFT_SECONDS * 10**6
    )


def from_event_time(event_time: Column) -> Column:
    """Reverse the shift applied by `to_event_time`."""
    return F.timestamp_micros(
        F.unix_micros(event_time) - EVENT_TIME_SHIFT_SECONDS * 10**6
    )


def build_checkpointed_writer(
    stream_df: DataFrame, work_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints in `work_dir` and triggers every `interval`, or uses `availableNow` if unset."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchWriter], None],
    work_dir: str,
    interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch and then deletes that batch's scratch tables."""

    def process_batch(rows: DataFrame, batch_no: int) -> None:
        # The query ID is stored in the checkpoint, so batches from a new checkpoint are not mistaken for replays.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(rows.sparkSession):
            write_batch(rows, BatchWriter(query_id, batch_no))

    return (
        build_checkpointed_writer(stream_df, work_dir, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def _read_latest_versions(
    spark: SparkSession, table: str, schema: str, key: str
) -> DataFrame:
    snapshots = [
        name
        for name in files.list_names(spark, f"{table}/_snapshots")
        if name.startswith("before=")
    ][-1:]
    first_batch = f"batch={''.join(snapshots).removeprefix('before=')}"
    batches = [
        name
        for name in files.list_names(spark, table)
        if name.startswith("batch=") and name >= first_batch
    ]
    paths = [f"{table}/_snapshots/{name}" for name in snapshots] + [
        f"{table}/{name}" for name in batches
    ]
    versions_df = spark.read.schema(f"{schema}, batch_no bigint").parquet(
        *paths or [table], recursiveFileLookup=True
    )
    latest_row = F.max_by(F.struct(*versions_df.columns), "batch_no")
    return versions_df.groupBy(key).agg(latest_row.alias("newest")).select("newest.*")
