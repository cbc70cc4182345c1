"""Tests for WARC parsing, URL canonicalization and revisit resolution. All records are synthetic."""

import random
from datetime import UTC, datetime

from moodreel.llm.revisits import resolve_revisits
from moodreel.llm.warc import canonical_url, parse_records
from tests.llm.support import with_conflicting_columns
from tests.support import apply_column_function, collect_dicts

RECORDS_SCHEMA = """
    record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, is_truncated boolean,
    status int, headers array<struct<name: string, value: string>>, payload binary
"""
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_response_record(name, url, second, headers=(("ETag", '"1"'),), **overrides):
    warc_date = None if second is None else datetime.fromtimestamp(second, UTC)
    fields = {
        "record_id": name,
        "warc_type": "response",
        "target_uri": url,
        "warc_date": warc_date,
        "status": 200,
    }
    return (
        fields
        | {"headers": headers and list(headers), "payload": f"body of {name}".encode()}
        | overrides
    )


def make_revisit_record(*args, **overrides):
    return make_response_record(
        *args,
        **{
            "warc_type": "revisit",
            "profile": NOT_MODIFIED_PROFILE,
            "status": 304,
            "payload": b"",
        }
        | overrides,
    )


def run_resolve_revisits(spark, records):
    records_df = with_conflicting_columns(
        spark.createDataFrame(records, RECORDS_SCHEMA),
        "row",
        "resolution",
        "canonical_url",
        "latest",
    )
    return collect_dicts(resolve_revisits(records_df), "record_id")


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Me:pw@Example.COM.:80": "http://example.com/",
        "https://example.com:443/a/./b/../%7euser/%2f%zz%41": "https://example.com/a/~user/%2F%zzA",
        " <https://example.com/a?b=2&utm_source=x&&a=1#top> ": "https://example.com/a?a=1&b=2",
        "https://example.com:80/A//b/..?gclid=1": "https://example.com:80/A//",
        "http://www.example.com/../a/?utm=1": "http://www.example.com/a/?utm=1",
        "http://[::1]:8080/é": "http://[::1]:8080/é",
        **dict.fromkeys(["example.com/a", "http:///a", "", None]),
    }
    assert apply_column_function(spark, canonical_url, list(cases)) == list(
        cases.values()
    )


def test_parse_records_preserves_payload_bytes(spark):
    block = b'HTTP/1.1 200 OK\r\netag:  "a:b"\r\nX-Long: one\r\n\ttwo\r\n\r\n\xff\x00\r\n\r\nrest'
    warc_header = (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    )
    warc_header += "WARC-Target-URI: http://a.example/é\r\n"
    record = (
        f"{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    raw_df = spark.createDataFrame(
        [(record,), (record[:-9],), (b"\xfe junk",), (b"",), (None,)], "record binary"
    )
    complete, truncated, *malformed = collect_dicts(parse_records(raw_df))
    assert complete["target_uri"] == "http://a.example/é"
    assert complete["warc_date"] == datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert [tuple(field.values()) for field in complete["headers"]] == [
        ("etag", '"a:b"'),
        ("X-Long", "one two"),
    ]
    assert (complete["status"], complete["payload"]) == (200, b"\xff\x00\r\n\r\nrest")
    assert (complete["is_truncated"], truncated["is_truncated"]) == (False, True)
    assert [(row["warc_type"], row["payload"]) for row in malformed] == [
        (None, None)
    ] * 3


def test_cache_validators_determine_resolution(spark):
    strong_etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    other_etag = ("ETag", '"2"')
    modified_monday = ("Last-Modified", "Mon")
    modified_friday = ("last-modified", "Fri")
    cases = [
        ([strong_etag, modified_monday], [strong_etag, modified_friday], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([strong_etag, modified_monday], [modified_monday], "resolved"),
        (None, None, "resolved"),
        ([weak_etag], [strong_etag], "validator_mismatch"),
        (
            [strong_etag, modified_monday],
            [other_etag, modified_monday],
            "validator_mismatch",
        ),
        ([modified_monday], [modified_friday], "validator_mismatch"),
        ([strong_etag], [modified_monday], "unvalidated"),
        ([strong_etag], [], "unvalidated"),
    ]
    records = [
        make_response_record("old", f"http://a.example/{i}", 1, headers)
        for i, (headers, _, _) in enumerate(cases)
    ]
    records += [
        make_revisit_record(str(i), f"http://a.example/{i}", 2, headers)
        for i, (_, headers, _) in enumerate(cases)
    ]
    actual = [
        (row["resolution"], row["payload"])
        for row in run_resolve_revisits(spark, records)
    ]
    assert actual == [
        (resolution, b"body of old" if resolution == "resolved" else None)
        for _, _, resolution in cases
    ]


def test_merges_only_allowed_headers(spark):
    stored_headers = [
        ("Content-Length", "11"),
        ("Vary", "A"),
        ("vary", "B"),
        ("Server", "old"),
        ("Expires", "never"),
    ]
    new_headers = [
        ("Content-Length", "0"),
        ("VARY", "C"),
        ("Vary", "D"),
        ("Connection", "close"),
        ("Date", "today"),
    ]
    records = [
        make_response_record("old", "http://a.example", 1, stored_headers),
        make_revisit_record("new", "HTTP://A.example:80/#x", 2, new_headers),
    ]
    [row] = run_resolve_revisits(spark, records)
    assert [tuple(field.values()) for field in row["headers"]] == [
        stored_headers[0],
        *stored_headers[3:],
        *new_headers[1:3],
        new_headers[4],
    ]


def test_resolves_to_latest_prior_complete_response_with_ties_and_url_skew(spark):
    rng = random.Random(0)
    defects = [
        {},
        {},
        {"status": 404},
        {"is_truncated": True},
        {"payload": None},
        {"warc_type": "request"},
    ]

    def sample_url_and_time():
        return f"http://a.example/{rng.choice([0, rng.randrange(40)])}", rng.randrange(
            300
        )

    responses = [
        (make_response_record(f"r{i}", *sample_url_and_time(), **defect), defect)
        for i, defect in enumerate(rng.choices(defects, k=400))
    ]
    revisits = [
        make_revisit_record(f"v{i:04d}", *sample_url_and_time()) for i in range(2000)
    ]

    def find_original_id(revisit):
        candidates = (
            record
            for record, defect in responses
            if not defect and record["target_uri"] == revisit["target_uri"]
        )
        earlier = [
            (record["warc_date"], record["record_id"])
            for record in candidates
            if record["warc_date"] < revisit["warc_date"]
        ]
        return max(earlier)[1] if earlier else None

    actual = run_resolve_revisits(spark, [record for record, _ in responses] + revisits)
    assert [row["original_id"] for row in actual] == list(
        map(find_original_id, revisits)
    )
    assert {row["resolution"] for row in actual if not row["original_id"]} == {
        "no_earlier_response"
    }


def test_handles_nulls_duplicates_and_empty_input(spark):
    url = "http://a.example/"
    large_payload = b"x" * 5_000_000
    records = [
        *[make_response_record(None, url, 1, payload=large_payload)] * 2,
        make_response_record("x", url, None),
        make_response_record("y", None, 1),
        {},
    ]
    records += [
        *[make_revisit_record("a", url, 2)] * 2,
        make_revisit_record("b", None, 2),
        make_revisit_record("c", url, None),
        make_revisit_record("d", url, 1),
    ]
    records += [
        make_revisit_record("same digest", url, 2, profile="identical-payload-digest"),
        make_revisit_record("e", url, 3, profile=None),
    ]
    assert [
        (row["record_id"], row["resolution"], row["payload"] == large_payload)
        for row in run_resolve_revisits(spark, records)
    ] == [
        *[("a", "resolved", True)] * 2,
        ("b", "unusable", False),
        ("c", "unusable", False),
        ("d", "no_earlier_response", False),
        ("e", "resolved", True),
    ]
    assert run_resolve_revisits(spark, []) == []
