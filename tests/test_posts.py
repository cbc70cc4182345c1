"""Feed objects, message bodies and the trend, on small made-up posts."""

import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodreel.functions import strict_json, times
from moodreel.operators import posts, trend
from moodreel.plans import archive
from moodreel.sources.post_archive import append_posts, query_posts
from tests.support import (
    apply_column_function,
    at,
    make_table,
    get_physical_plan,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)


def make_archive_table(spark, rows):
    return make_table(
        spark,
        "post_archive",
        [(key, None, None, score, at(clock)) for key, score, clock in rows],
    )


def test_feed_times_must_be_real_and_exactly_in_form(spark):
    good = ["Mon May 20 03:00:01 +0000 2019", "Fri May 20 03:00:01 +0000 2019"]
    changes = {
        "May 20": "Feb 29",
        "May": "MAY",
        "03:00:01": "24:00:00",
        ":01": ":60",
        "+00": "+01",
        "2019": "0000",
    }
    bad = [
        None,
        "",
        good[0] + "\n",
        *(good[0].replace(*change) for change in changes.items()),
    ]
    assert apply_column_function(spark, times.parse_feed_time, good + bad) == [
        at("03:00:01")
    ] * 2 + [None] * len(bad)


def test_message_times_survive_writing_and_reading(spark):
    good = ["2019-05-20 03:00:01", "1969-12-31 23:59:59", "0900-01-01 00:00:00"]
    bad = [
        "2019-5-20 03:00:01",
        "2019-05-20T03:00:01",
        "2019-02-30 00:00:00",
        " 2019-05-20 03:00:01",
    ]
    rewritten = apply_column_function(
        spark,
        lambda text: times.format_message_time(times.parse_message_time(text)),
        good + bad,
    )
    assert rewritten == good + [None] * len(bad)


def test_flattening_of_sparse_objects(spark):
    sparse = {
        "id": 2**60 + 1,
        "created_at": "Mon May 20 03:00:01 +0000 2019",
        "text": "short",
        "full_text": "",
        "extended_tweet": {},
        "coordinates": {"coordinates": [4.5]},
        "entities": {"hashtags": [None, {"text": "GoT", "indices": []}]},
    }
    flat = posts.get_valid_posts(
        make_table(spark, "raw_posts", [sparse, {"id": 1}, {}])
    )
    (row,) = collect_dicts(flat.filter(posts.is_tracked(["#GOT"])))
    assert (
        row["coordinates_longitude"],
        row["coordinates_latitude"],
        row["favorite_count"],
    ) == (4.5, 0, 0)
    assert row["hashtags"] == [
        {"text": None, "startindex": None},
        {"text": "GoT", "startindex": None},
    ]
    assert row["usermentions"] == []
    (message,) = collect_dicts(posts.encode_messages(flat))
    body = {
        "text": "",
        "user_id": None,
        "id": 2**60 + 1,
        "posted_at": "2019-05-20 03:00:01",
    }
    assert json.loads(message["body"]) == body


def test_bodies_are_decoded_strictly(spark):
    time = '"posted_at": "2019-05-20 03:00:01"'
    expected = {
        f'{{"text": " \\ud83d\\ude00\\n", "id": 9223372036854775807, "x": [{{}}], {time}}}': (
            "ok",
            2**63 - 1,
            " 😀\n",
        ),
        f'{{"text": "", "id": "7", {time}}}': ("ok", None, ""),
        f'{{"text": "", "id": 7.0, {time}}}': ("ok", None, ""),
        f'{{"text": "", "id": 9223372036854775808, {time}}}': ("ok", None, ""),
        f'{{"text": 5, "id": 7, {time}}}': ("no_text", None, None),
        f'{{"Text": "a", {time}}}': ("no_text", None, None),
        '{"text": "a", "id": 7, "posted_at": 1558321201}': ("bad_time", None, None),
        f'{{"text": "a", {time}}} and more': ("bad_json", None, None),
        f'[{{"text": "a", {time}}}]': ("bad_json", None, None),
        f'{{"text": "a", {time}}}],"x":[1': ("bad_json", None, None),
        f'{{"text": "a", "id": {{"k": 1, "k": 2}}, {time}}}': ("ok", None, "a"),
        "{'text': 'a'}": ("bad_json", None, None),
        None: ("bad_json", None, None),
    }
    deliveries = make_table(
        spark, "post_messages", [(n, None, body) for n, body in enumerate(expected)]
    )
    decoded = collect_dicts(posts.decode_bodies(deliveries), "delivery_id")
    assert [(row["status"], row["id"], row["text"]) for row in decoded] == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("kind", "parse"),
    [
        (dict, strict_json.parse_members),
        (dict, lambda text: strict_json.parse_object(text, "a", "e")),
        (list, strict_json.parse_array),
    ],
)
def test_json_is_accepted_exactly_when_python_accepts_it(spark, kind, parse):
    generator = random.Random(0)

    def mutated():
        text = '{"a": 1.5, "b": [NaN, {"c": "x\\"y", "c": 2}], "d": null, "e": "-Infinity"}'
        text = text if kind is dict else f'[1e3, {text}, "]"]'
        for _ in range(generator.randint(1, 3)):
            place = generator.randrange(len(text) + 1)
            inserted = generator.choice([*'{}[],:"\\ 0-e\t', "", ""])
            text = (
                text[:place] + inserted + text[place + generator.choice([0, 0, 1, 9]) :]
            )
        return text

    def is_valid(text):
        try:
            return isinstance(json.loads(text), kind)
        except ValueError:
            return False

    values = [
        "{}",
        "[]",
        "null",
        "",
        '{"epoch":1}',
        "[1]",
        '{"acc":0.5,"a":{"a":1,"a":2}}',
        '[{"a":1,"a":2},1e999]',
    ]
    endings = ["", "]", ",{}", "]}", ',"x":1', '],"x":[1', '],"values":[{}']
    endings += [',{"a":"end"}]}', ',["end"]]}', ',{"":"end"}]}']
    texts = [value + ending for value in values for ending in endings] + [
        mutated() for _ in range(20_000)
    ]
    accepted = apply_column_function(spark, lambda text: parse(text).isNotNull(), texts)
    assert [
        text for text, verdict in zip(texts, accepted) if verdict != is_valid(text)
    ] == []


def test_json_values_keep_their_types(spark):
    def typed(text):
        value = strict_json.parse_array(text)[0]
        readers = (
            strict_json.as_string,
            strict_json.as_integer,
            strict_json.as_finite_number,
        )
        return F.struct(*(read(value).alias(read.__name__) for read in readers))

    expected = {
        "-12": (None, -12, -12.0),
        "1e2": (None, None, 100.0),
        "0.30000000000000004": (None, None, 0.1 + 0.2),
    }
    expected |= {
        "2.0": (None, None, 2.0),
        "1" + "0" * 30: (None, None, 1e30),
        '"12"': ("12", None, None),
    }
    expected |= {r'"s\u00e9\"😀\\"': ('sé"😀\\', None, None), '""': ("", None, None)}
    expected |= dict.fromkeys(
        ["true", "null", "NaN", "-Infinity", "1e999", '["a"]', '{"a":1}'], (None,) * 3
    )
    found = apply_column_function(spark, typed, [f"[{text}]" for text in expected])
    assert [tuple(values.values()) for values in found] == list(expected.values())


def test_trend_uses_statistics_of_the_whole_table(spark):
    rows = [
        ("1", 0, "03:00:05"),
        ("1", 0, "03:00:45"),
        ("2", 1, "03:00:40"),
        ("3", 1, "03:01:10"),
        ("4", 0.5, "07:00"),
    ]
    rows += [("5", math.nan, "03:02:00"), ("5", math.inf, "03:02:00")]
    assert collect_tuples(
        trend.compute_minute_trend(make_archive_table(spark, rows), [at("03:00")])
    ) == [
        (at("03:00"), 2, 0.0, 0.0),
        (at("03:01"), 1, 1.0, 1.0),
        (at("03:02"), 1, None, None),
    ]


def test_equal_scores_have_no_z_score(spark):
    standardized = trend.standardize(
        make_archive_table(spark, [("1", 0.1234, "03:00")] * 1001).repartition(7)
    )
    assert collect_tuples(
        standardized.select("std_sentiment", "sentiment_norm").distinct()
    ) == [(0.0, None)]


def test_moving_mean_needs_a_full_frame(spark):
    values = [1, 2, 3, 4, 5, 6, None, 8]
    smoothed = apply_column_function(
        spark,
        lambda value: trend.moving_average(value, F.col("number"), 5),
        values,
        "int",
    )
    assert smoothed == [1, 2, 3, 4, 3, 4, None, 8]


def test_listed_hours_are_pushed_into_the_scan(spark, tables_dir):
    hours = [at("05:00"), at("02:00"), at("03:00")]
    clocks = ["01:59:59", "02:00", "03:59:59", "04:00", "05:30", "06:00"]
    inside = apply_column_function(
        spark,
        lambda instant: times.in_hours(instant, hours),
        [at(clock) for clock in clocks],
        "timestamp",
    )
    assert inside == [False, True, True, False, True, False]
    assert "GreaterThanOrEqual(posted_at" in get_physical_plan(
        archive.sentiment_trend(spark, tables_dir)
    )


def test_archive_sql_binds_parameters_as_values(spark, tmp_path):
    hostile = "x' OR '{1}'='{1}"
    for key in ("plain", hostile):
        append_posts(make_archive_table(spark, [(key, 0.5, "23:59")]), str(tmp_path))
    found = query_posts(
        spark,
        str(tmp_path),
        "SELECT id, posted_date FROM posts WHERE id = :id",
        {"id": hostile},
    )
    assert collect_tuples(found) == [(hostile, at("23:59").date())]


def test_minute_summary_is_within_its_error_bounds(spark, any_dir):
    minutes = defaultdict(list)
    for post in read_table_rows(any_dir, "post_archive"):
        if post["posted_at"]:
            minutes[post["posted_at"].replace(second=0)].append(post)
    summaries = collect_dicts(archive.approx_minute_summary(spark, any_dir))
    sizes = {start: len(rows) for start, rows in minutes.items()}
    assert {row["minute_start"]: row["n_rows"] for row in summaries} == sizes
    for row in summaries:
        rows = minutes[row["minute_start"]]
        for estimate, column in (("approx_posts", "id"), ("approx_users", "user_id")):
            assert row[estimate] == pytest.approx(
                len({post[column] for post in rows} - {None}), rel=0.1
            )
        scores = sorted(
            post["sentiment"] for post in rows if post["sentiment"] is not None
        )
        for name, share in (("p10", 0.1), ("median", 0.5), ("p90", 0.9)):
            slack = 0.01 * len(scores) + 1
            near = [
                score
                for n, score in enumerate(scores, 1)
                if abs(n - share * len(scores)) <= slack
            ]
            assert row[name] in (near or [None])
