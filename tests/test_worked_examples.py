"""Tests that compare queries with hand-computed results on small synthetic inputs with ties and nulls."""

import json
import math

import pyarrow.parquet as pq
import pytest

from moodreel.plans import archive, feed, training_logs
from tests.support import make_arrow_table, at, collect_tuples

# 'good' has odds of 3:1, so it scores 0.75; 'bad' scores 0.25, and text with neither word scores 0.5.
LEXICON = [
    ("good", None, False, False, math.log(3)),
    ("bad", None, False, False, -math.log(3)),
    ("the", None, False, True, None),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *order_by, **tables):
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return collect_tuples(query(spark, str(tmp_path)), *order_by)

    return run_query


def make_log_rows(
    log_dir,
    records,
    file_name="loss.json",
    study_id=1,
    fields=("epoch", "val_loss", "time"),
):
    lines = (
        record if isinstance(record, str) else json.dumps(dict(zip(fields, record)))
        for record in records
    )
    return [
        (study_id, log_dir, file_name, line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_hashtag_sentiment(run):
    def make_post(capture_id, post_id, text, tags, time_str="03:10:00", lang="en"):
        entities = {"hashtags": [{"text": tag} for tag in tags]}
        timestamps = {
            "received_at": at("05:00"),
            "created_at": f"Mon May 20 {time_str} +0000 2019",
        }
        return {
            "capture_id": capture_id,
            "id": post_id,
            "lang": lang,
            "text": text,
            "entities": entities,
        } | timestamps

    posts = [
        make_post(2, 1, "bad", ["got"]),
        make_post(1, 1, "good", ["GoT", "got", None, "gót"]),
        make_post(3, 2, "neither", ["got"], "03:59:59"),
        make_post(4, 3, "bad", ["got"], "04:00:00"),
        make_post(5, 4, None, ["got"]),
        make_post(6, 4, "good", ["got"]),
        make_post(7, 5, "good", ["got"], lang="EN"),
        make_post(8, 6, "good", []),
    ]
    assert run(
        feed.hashtag_sentiment,
        "hashtag",
        "hour_start",
        raw_posts=posts,
        lexicon=LEXICON,
    ) == [
        ("got", at("03:00"), 2, 1, 0.625),
        ("got", at("04:00"), 1, 0, 0.25),
        ("gót", at("03:00"), 1, 1, 0.75),
    ]


def test_trend_markers(run):
    # Three 1s, three 0s and one 0.5 have mean and sample standard deviation 0.5, so the z-scores are 1, -1 and 0.
    scores = [
        (1, "03:00:59"),
        (1, "03:00:59"),
        (1, "03:05"),
        (0, "03:10"),
        (0.5, "03:17"),
        (0, "03:18:30"),
    ]
    scores += [(None, "03:24"), (0, "03:37")]
    posts = [("1", "text", None, score, at(time_str)) for score, time_str in scores]
    assert run(archive.trend_markers, "marker_no", post_archive=posts) == [
        (1, at("03:00"), 1, 1.0, 1.0),
        (2, at("03:18"), 1, -1.0, 0.0),
        (3, at("03:24"), 1, None, None),
        *(
            (n, at(time_str), None, None, None)
            for n, time_str in enumerate(["03:36", "03:50", "04:05", "04:18"], 4)
        ),
    ]


def test_top_terms(run):
    tied_terms = [f"w{i:02d}" for i in range(25)]
    texts = [
        (" ".join(tied_terms[::-1]), "03:00"),
        *[("The zebra, the!", "03:59:59")] * 2,
        (None, "03:30"),
        ("é z", "04:00"),
    ]
    posts = [("1", text, None, None, at(time_str)) for text, time_str in texts] + [
        ("2", "zebra", None, None, None)
    ]
    assert run(
        archive.approx_top_terms,
        "hour_start",
        "term_rank",
        post_archive=posts,
        lexicon=LEXICON,
    ) == [
        (at("03:00"), 1, "zebra", 2),
        *((at("03:00"), rank, term, 1) for rank, term in enumerate(tied_terms[:19], 2)),
        (at("04:00"), 1, "z", 1),
        (at("04:00"), 2, "é", 1),
    ]


def test_experiment_grid(run):
    lines = make_log_rows(
        "training_files/512.0.7.512.0.7",
        [(3, 0.5), (0, None), (2, 0.5), (2, 0.5), (1, 0.9), "cut {"],
    )
    lines += make_log_rows("training_files/128.0.0", [(0, None)]) + make_log_rows(
        "training_files/64.0.0", [(0, 0.1)], study_id=2
    )
    rows = run(
        training_logs.experiment_grid_best,
        "study_id",
        "experiment",
        run_log_lines=lines,
    )
    assert [row for row in rows if row[5:] != (0, None, None)] == [
        (1, "128.0.0", 128, 0.0, 1, 1, None, None),
        (1, "512.0.7.512.0.7", 512, 0.7, 2, 5, 0.5, 2),
    ]
    assert [row[0] for row in rows] == [1] * 27 + [2] * 27


def test_epoch_durations(run):
    lines = make_log_rows(
        "training_files/a",
        [(0, 1, 110), (0, 1, 100), (1, 1, 500), (2, 1, 140), (3, 1, None)],
    )
    lines += make_log_rows("training_files/a", [(2, 1, 130)], "resumed.json")
    lines += make_log_rows("training_files/b", [(0, 1, 7)]) + make_log_rows(
        "training_files/c", [(0, 1, None)]
    )
    lines += make_log_rows("training_files/d", [(0, 1, 9), (1, 1, 6)])
    expected = [
        (1, "a", 5, 10.0),
        (1, "b", 1, None),
        (1, "c", 0, None),
        (1, "d", 2, -3.0),
    ]
    assert (
        run(training_logs.mean_epoch_duration, "experiment", run_log_lines=lines)
        == expected
    )


def test_epoch_losses(run):
    batches = [
        (1, "train", 8, 4.0),
        *[(1, "train", 1, 3)] * 2,
        (1, "Train", 2, 1.0),
        (1, None, 4, 1),
        (1.5, "x", 4, 1),
    ]
    batches += [(1, "train", 0, 9.0), (1, "train", 4, None), (1, "train", 4, math.nan)]
    lines = make_log_rows(
        "batches", batches, "run", fields=("epoch", "split", "size", "loss")
    )
    expected = [(1, "run", 1, "Train", 1, 2, 0.5), (1, "run", 1, "train", 3, 10, 1.0)]
    assert run(training_logs.mean_epoch_loss, "split", run_log_lines=lines) == expected


def test_checkpoint_epochs(run):
    lines = make_log_rows(
        "training_files/a",
        [(0, None, 1), (1, 0.4, None), (1, 0.8, 5), (2, None, 9)],
        "a.json",
    )
    lines += make_log_rows("training_files/a", [(1, 0.8, 5), (3, 0.3, 2)], "B.json")
    rows = run(training_logs.checkpoint_epochs, "record_no", run_log_lines=lines)
    assert [row[2:] for row in rows] == [
        (0, 0, None, False, False),
        (1, 1, 0.8, True, False),
        (2, 1, 0.8, False, False),
        (3, 1, 0.4, True, False),
        (4, 2, None, False, True),
        (5, 3, 0.3, True, False),
    ]
