"""Streaming job that parses log lines and writes them as JSON Lines, partitioned by experiment."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodreel.operators.run_logs import get_valid_epoch_records, parse_epoch_lines
from moodreel.sources.epoch_logs import WRITE_OPTIONS, to_log_rows
from moodreel.streaming.batches import build_checkpointed_writer


def start_log_collector(
    lines_df: DataFrame, folder: str, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid epoch records exactly once, partitioned by experiment. Spark's file sink tracks committed batches."""
    writer = build_checkpointed_writer(
        to_log_rows(get_valid_epoch_records(parse_epoch_lines(lines_df))),
        work_dir,
        interval,
    )
    return (
        writer.format("json")
        .options(**WRITE_OPTIONS)
        .partitionBy("experiment")
        .start(folder)
    )
