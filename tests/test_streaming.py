"""Tests for streaming jobs across micro-batch boundaries, restarts and failures. All posts are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodreel.models.sentiment import BatchModel
from moodreel.plans.sentiment import load_deployed_model
from moodreel.plans.sql import load_statement
from moodreel.sources.epoch_logs import read_collected_logs
from moodreel.sources.tables import SCHEMAS, stream_folder
from moodreel.streaming import batches, dedup, listener, live_trend, scoring
from moodreel.streaming.batches import BatchWriter, read_appended
from moodreel.streaming.log_collector import start_log_collector
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    write_stream_file,
    collect_dicts,
    run_sql,
    read_table_rows,
    collect_tuples,
)

TEXT_AS_SCORE_MODEL = BatchModel(lambda: lambda texts: [float(text) for text in texts])


def run_in_three_batches(spark, tmp_path, table_name, rows, run_job):
    """Write the rows to the stream source in three batches, restarting the job after each write."""
    for i in range(3):
        write_stream_file(
            tmp_path / "source",
            table_name,
            rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3],
        )
        run_job(stream_folder(spark, f"{tmp_path}/source", table_name))


def read_in_arrival_order(tables_dir, table_name, *sort_columns):
    return sorted(
        read_table_rows(tables_dir, table_name),
        key=lambda row: [row[column] for column in sort_columns],
    )


def make_message(delivery_id, dedup_key, score, posted_at, published_at, delivered_at):
    body = json.dumps({"text": str(score), "posted_at": f"2019-05-20 {posted_at}"})
    return delivery_id, dedup_key, body, at(published_at), at(delivered_at)


def fail_after_write(monkeypatch, table_name, batch_no):
    """Inject a one-time failure after the table is written but before the batch is committed."""
    original_append = BatchWriter.append

    def append_then_fail(writer, df, table):
        original_append(writer, df, table)
        if table.endswith(table_name) and writer.batch_no == batch_no:
            monkeypatch.undo()
            raise OSError("stopped by the test")

    monkeypatch.setattr(BatchWriter, "append", append_then_fail)


def test_listener_and_feed_counts_resume_after_restart(spark, tables_dir, tmp_path):
    def run_job(feed):
        listener.start_listener(
            feed, f"{tmp_path}/queue", f"{tmp_path}/listener"
        ).awaitTermination()
        listener.start_feed_counts(
            feed, f"{tmp_path}/counts", f"{tmp_path}/monitor"
        ).awaitTermination()

    raw_posts = read_in_arrival_order(
        tables_dir, "raw_posts", "received_at", "capture_id"
    )
    run_in_three_batches(spark, tmp_path, "raw_posts", raw_posts, run_job)
    counts = run_sql(tables_dir, load_statement("stream_feed_counts"))
    assert_same_rows(
        collect_dicts(listener.read_feed_counts(spark, f"{tmp_path}/counts")), counts
    )
    messages = run_sql(tables_dir, load_statement("stream_ingest_posts"))
    published = sorted((row["capture_id"], row["body"]) for row in messages)
    assert (
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/queue").select("delivery_id", "body"),
            "delivery_id",
        )
        == published
    )
    assert spark.read.parquet(f"{tmp_path}/listener/quarantine").count() == sum(
        row["n_invalid"] for row in counts
    )
    tracked_total = spark.read.parquet(f"{tmp_path}/listener/tracked").agg(
        F.sum("n_tracked")
    )
    assert tracked_total.first()[0] == sum(row["n_tracked"] for row in counts)


def test_scoring_and_window_aggregation_resume_after_restart(
    spark, tables_dir, tmp_path
):
    model = load_deployed_model(spark, tables_dir)
    job_dirs = f"{tmp_path}/posts", f"{tmp_path}/means", f"{tmp_path}/work"
    deliveries = read_in_arrival_order(
        tables_dir, "post_messages", "delivered_at", "delivery_id"
    )

    def run_job(stream):
        scoring.score_backlog(stream, model, *job_dirs)

    run_in_three_batches(spark, tmp_path, "post_messages", deliveries, run_job)
    expected = run_sql(tables_dir, load_statement("stream_window_sentiment"))
    assert 0 < scoring.read_windows(spark, job_dirs[1]).count() < len(expected)

    scoring.score_backlog(
        stream_folder(spark, f"{tmp_path}/source", "post_messages"),
        model,
        *job_dirs,
        is_final=True,
    )
    assert_same_rows(collect_dicts(scoring.read_windows(spark, job_dirs[1])), expected)
    scored_posts = scoring.read_scored_posts(spark, job_dirs[0]).drop("delivered_at")
    assert_same_rows(
        collect_dicts(scored_posts),
        run_sql(tables_dir, load_statement("stream_score_messages")),
    )
    n_deduplicated = len(run_sql(tables_dir, load_statement("stream_dedup_messages")))
    assert (
        spark.read.parquet(f"{tmp_path}/work/quarantine").count()
        == n_deduplicated - scored_posts.count()
    )


def test_dedup_keeps_first_delivery_across_batches_and_failure(
    spark, tmp_path, monkeypatch
):
    input_batches = [
        [
            (2, "a", "02:59:59"),
            (1, "a", "02:59:59"),
            (3, None, "02:59:59"),
            (4, None, "02:59:59"),
        ],
        [(5, "A", "04:00"), (6, "a ", "04:00"), (7, None, "04:00")],
        [(8, "A", "05:59:58"), (9, "b", "05:59:58")],
        [(10, "a", "05:59:59")],
        [(11, "c", "23:00")],
        [(12, "c", "23:01")],
        [(13, "far behind the watermark", "00:00")],
    ]
    for batch in input_batches:
        write_stream_file(
            tmp_path / "source",
            "post_messages",
            [(n, key, "", at("00:00"), at(time_str)) for n, key, time_str in batch],
        )
    stream = stream_folder(
        spark, f"{tmp_path}/source", "post_messages", files_per_batch=1
    )
    fail_after_write(monkeypatch, "kept", batch_no=2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        dedup.start_dedup(
            stream, f"{tmp_path}/kept", f"{tmp_path}/work"
        ).awaitTermination()
    dedup.start_dedup(stream, f"{tmp_path}/kept", f"{tmp_path}/work").awaitTermination()
    deduplicated = collect_dicts(
        read_appended(spark, f"{tmp_path}/kept", SCHEMAS["post_messages"]),
        "delivery_id",
    )
    assert [row["delivery_id"] for row in deduplicated] == [1, 3, 4, 5, 6, 7, 9, 11, 13]


def test_late_messages_are_stored_but_excluded_from_windows(
    spark, tmp_path, monkeypatch
):
    input_batches = [
        [
            make_message(1, "a", 0.25, "03:00:00", "03:00:01", "03:00:01"),
            make_message(2, "a", 0.9, "03:00:00", "03:00:01", "03:00:02"),
            make_message(
                3, "dated in the future", 0.5, "03:00:00", "20:00:00", "03:00:03"
            ),
        ],
        [
            make_message(
                4, "just in time", 0.75, "02:59:57", "03:00:09.999", "03:10:09.999"
            ),
            make_message(5, "just too late", 0.1, "03:00:00", "03:00:00", "03:10:10"),
            make_message(6, "next window", 0.9, "03:00:09", "03:00:10", "03:10:10"),
        ],
    ]
    job_dirs = f"{tmp_path}/posts", f"{tmp_path}/means", f"{tmp_path}/work"
    write_stream_file(tmp_path / "source", "post_messages", input_batches[0])
    stream = stream_folder(spark, f"{tmp_path}/source", "post_messages")
    fail_after_write(monkeypatch, "quarantine", batch_no=0)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        scoring.score_backlog(stream, TEXT_AS_SCORE_MODEL, *job_dirs)
    scoring.score_backlog(stream, TEXT_AS_SCORE_MODEL, *job_dirs)
    write_stream_file(tmp_path / "source", "post_messages", input_batches[1])
    scoring.score_backlog(stream, TEXT_AS_SCORE_MODEL, *job_dirs, is_final=True)

    assert collect_column(
        scoring.read_scored_posts(spark, job_dirs[0]), "delivery_id", "delivery_id"
    ) == [1, 3, 4, 5, 6]
    assert collect_tuples(scoring.read_windows(spark, job_dirs[1]), "window_start") == [
        (at("03:00:00"), at("02:59:58"), 0.5, 2),
        (at("03:00:10"), at("03:00:09"), 0.9, 1),
        (at("20:00:00"), at("03:00:00"), 0.5, 1),
    ]


def test_pre_1970_messages_are_deduplicated_and_windowed(spark, tmp_path):
    window_starts = [
        datetime(1700, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC),
    ]
    for delivery_id, start in enumerate([window_starts[0], *window_starts]):
        timestamp = start.replace(second=start.second + 9, microsecond=5)
        body = json.dumps({"text": "0.25", "posted_at": f"{start:%Y-%m-%d %H:%M:%S}"})
        write_stream_file(
            tmp_path / "source",
            "post_messages",
            [(delivery_id, str(start.year), body, timestamp, timestamp)],
        )
    job_dirs = f"{tmp_path}/posts", f"{tmp_path}/means", f"{tmp_path}/work"
    stream = stream_folder(
        spark, f"{tmp_path}/source", "post_messages", files_per_batch=1
    )
    scoring.score_backlog(stream, TEXT_AS_SCORE_MODEL, *job_dirs, is_final=True)
    assert collect_tuples(scoring.read_windows(spark, job_dirs[1]), "window_start") == [
        (t, t, 0.25, 1) for t in window_starts
    ]


def test_incremental_counts_match_batch_query_and_read_from_snapshot(
    spark, tables_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SNAPSHOT_BATCHES", 2)
    for i in range(5):
        write_stream_file(
            tmp_path / "source",
            "raw_posts",
            read_table_rows(tables_dir, "raw_posts")[i::5],
        )
    feed = stream_folder(spark, f"{tmp_path}/source", "raw_posts", files_per_batch=1)
    listener.start_feed_counts(
        feed, f"{tmp_path}/counts", f"{tmp_path}/work"
    ).awaitTermination()
    counts = listener.read_feed_counts(spark, f"{tmp_path}/counts")
    assert_same_rows(
        collect_dicts(counts), run_sql(tables_dir, load_statement("stream_feed_counts"))
    )
    partition_dirs = {path.split("/")[-2].split("-")[0] for path in counts.inputFiles()}
    assert partition_dirs == {"before=000000004", "batch=000000004", "batch=schema"}


def test_live_trend_handles_out_of_order_posts_and_batch_replay(
    spark, damaged_dir, tmp_path, monkeypatch
):
    failures = []

    def run_job(posts):
        try:
            live_trend.start_live_trend(
                posts, f"{tmp_path}/minutes", f"{tmp_path}/work"
            ).awaitTermination()
        except StreamingQueryException as exc:
            failures.append(str(exc))

    fail_after_write(monkeypatch, "minutes", batch_no=1)
    run_in_three_batches(
        spark,
        tmp_path,
        "post_archive",
        read_table_rows(damaged_dir, "post_archive"),
        run_job,
    )
    assert ["stopped by the test" in failure for failure in failures] == [
        True
    ], failures
    expected = run_sql(damaged_dir, load_statement("stream_minute_trend"))
    assert_same_rows(
        collect_dicts(live_trend.read_live_trend(spark, f"{tmp_path}/minutes")),
        expected,
    )


def test_log_collector_resumes_and_preserves_edge_case_experiment_names(
    spark, tmp_path
):
    names = [
        "512.0",
        "007",
        "1e3",
        "",
        "null",
        "a/b=c %41+é",
        "512.0",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    line = '{"epoch": 3, "loss": 0.30000000000000004, "time": NaN}'
    lines = [
        (1, f"training_files/{name}", "loss.json", line_no, line)
        for line_no, name in enumerate(names)
    ]

    def run_job(stream):
        start_log_collector(
            stream, f"{tmp_path}/logs", f"{tmp_path}/work"
        ).awaitTermination()

    run_in_three_batches(spark, tmp_path, "run_log_lines", lines, run_job)
    collected = collect_tuples(
        read_collected_logs(spark, f"{tmp_path}/logs"), "experiment"
    )
    assert collected == [
        (1, name, 3, 0.30000000000000004, None, None) for name in sorted(names)
    ]
