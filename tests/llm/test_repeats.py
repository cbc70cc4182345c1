"""Tests for suffix arrays and repeated passage removal, checked against a brute-force sliding window."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodreel.llm import queries
from moodreel.llm.repeats import remove_repeats
from moodreel.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.support import (
    assert_same_tuples,
    make_docs,
    generate_text,
    sha256_hex,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def remove_repeats_brute_force(docs, min_bytes):
    seen = set()
    for doc_id, text in sorted(docs):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_bytes))
            seen.add(window)
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def collect_results(df):
    rows = df.orderBy(F.asc_nulls_last("doc_id"), "kept").collect()
    return [
        (doc_id, size, [tuple(span) for span in spans], bytes(deduped))
        for doc_id, size, spans, deduped in rows
    ]


def make_docs_with_repeats(seed, n_docs):
    """Generate documents mixing random words, earlier excerpts, a boilerplate line, periodic runs and NUL bytes."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 80)]
    boilerplate = generate_text("common", 14)
    for i in range(n_docs):
        parts = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            excerpt = source[start : start + rng.randint(0, 260)]
            run = rng.choice(["a", "ab", "\0"]) * rng.randint(0, 130)
            parts.append(
                rng.choice(
                    [
                        excerpt,
                        excerpt,
                        boilerplate,
                        run,
                        generate_text(rng.random(), rng.randint(0, 30)),
                    ]
                )
            )
        texts.append("".join(parts) if i % 9 else rng.choice(texts))
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"banana",
        b"\0" * 300,
        b"ab\0" * 200 + b"\xff",
        generate_text(1, 150).encode() * 3,
    ],
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected


def test_merges_sorted_runs():
    keys = np.array([b"b", b"d", b"\xf0", b"a\0b", b"d", b"a", b"c"])
    assert keys[merge_runs(keys, np.array([0, 3, 3, 5, 7]))].tolist() == sorted(keys)


@pytest.mark.parametrize(
    ("min_bytes", "division"),
    [
        (100, {}),
        (100, {"shard_bytes": 5000, "slice_bytes": 700}),
        (100, {"shard_bytes": 20_000, "slice_bytes": 900, "hot_anchor_count": 4}),
        (13, {"shard_bytes": 9000, "slice_bytes": 2000, "hot_anchor_count": 60}),
    ],
)
def test_remove_repeats_matches_brute_force_regardless_of_sharding(
    spark, min_bytes, division
):
    docs = make_docs_with_repeats(min_bytes, 200)
    result_df = remove_repeats(make_docs(spark, docs), min_bytes, **division)
    assert collect_results(result_df) == list(
        remove_repeats_brute_force(docs, min_bytes)
    )


def test_handles_bucket_spanning_multiple_arrow_batches(spark):
    session = spark.newSession()
    docs = make_docs_with_repeats(3, 120)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    result_df = remove_repeats(
        make_docs(session, docs), shard_bytes=10_000, slice_bytes=1000
    )
    assert collect_results(result_df) == list(remove_repeats_brute_force(docs, 100))


def test_matches_respect_document_boundaries_and_min_length(spark):
    docs = [(1, "abcd"), (2, "efgh"), (3, "cdef abc"), (4, "xabcdefghx"), (5, "zzzzzz")]
    deduped = [
        row[3] for row in collect_results(remove_repeats(make_docs(spark, docs), 4))
    ]
    assert deduped == [b"abcd", b"efgh", b"cdef abc", b"xx", b"z"]


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "abcdef"),
        (7, "abcd!"),
        (7, "abcd!"),
        (8, None),
        (9, ""),
        (10, "wxyz1"),
        (10, "wxyz2"),
    ]
    docs_df = with_conflicting_columns(
        make_docs(spark, rows), "shard", "count", "draw", "kept"
    )
    actual = collect_results(remove_repeats(docs_df, 4))
    assert actual[:4] == [
        (7, 5, [], b"abcd!"),
        (7, 5, [], b"abcd!"),
        (8, 0, [], b""),
        (9, 0, [], b""),
    ]
    assert [row[2] for row in actual[4:6]] == [[(0, 4)], []]
    assert actual[6] == (None, 6, [(0, 4)], b"ef")
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_handles_text_exceeding_max_suffix_array_size(spark):
    passage = " ".join(map(str, range(200_000)))
    [(_, _, spans, deduped)] = collect_results(
        remove_repeats(make_docs(spark, [f"{passage}|{passage}"]))
    )
    assert (spans, deduped) == (
        [(len(passage) + 1, 2 * len(passage) + 1)],
        f"{passage}|".encode(),
    )


def test_repeated_passages_query_shuffles_texts_once(spark, tables_dir, sample_docs):
    result_df = queries.repeated_passages(spark, tables_dir)
    rows = remove_repeats_brute_force(sample_docs, 100)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256_hex(deduped))
        for doc_id, size, spans, deduped in rows
    ]
    assert_same_tuples(result_df, expected)
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
