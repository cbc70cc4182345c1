"""Test phrase fingerprints against the exact Jaccard similarity of the full phrase sets."""

import itertools

import pytest
from pyspark.sql import functions as F

from moodreel.llm.phrase_fingerprints import (
    SIGNATURE_SIZE,
    fingerprint,
    estimate_similarity,
    find_phrase_ends,
)
from tests.llm.support import make_docs, generate_text
from tests.support import apply_column_function, collect_column


def extract_phrases(text):
    phrases, phrase = set(), b""
    for byte in (text or "").encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def jaccard(first, second):
    first = extract_phrases(first)
    second = extract_phrases(second)
    return len(first & second) / len(first | second) if first or second else 1.0


def estimate_similarities(spark, pairs, size):
    df = make_docs(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    estimate = estimate_similarity(
        fingerprint(F.col("a"), size), fingerprint(F.col("b"), size), size
    )
    return collect_column(df.withColumn("likeness", estimate), "likeness", "number")


def test_find_phrase_ends_returns_expected_offsets():
    assert find_phrase_ends(b"abaabbaab") == [1, 2, 4, 6, 9]
    assert find_phrase_ends(b"aaaa", 10) == [11, 13, 14]


def test_similarity_is_exact_when_signature_holds_all_phrases(spark):
    texts = [
        None,
        "",
        "a",
        "aa",
        "\0\0\0",
        "\0",
        "é😀",
        generate_text(0, 60),
        generate_text(0, 90),
        generate_text(1, 60),
    ]
    pairs = list(itertools.product(texts, repeat=2))
    assert estimate_similarities(spark, pairs, 4096) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )


def test_long_text_similarity_approximates_jaccard_and_decreases_with_edit_size(spark):
    text = generate_text(0, 20_000)
    replacement = generate_text(1, 20_000, ("ba", "dzi", "ng", "ow", "ph"))
    split_offsets = [len(text) * quarters // 4 for quarters in (4, 3, 2, 1, 0)]
    pairs = [
        (text, text[:offset] + replacement[offset : len(text)])
        for offset in split_offsets
    ]
    estimates = estimate_similarities(spark, pairs, SIGNATURE_SIZE)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.1)
    assert estimates == sorted(set(estimates), reverse=True) and estimates[0] == 1


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    fingerprints = apply_column_function(
        spark,
        fingerprint,
        [
            None,
            "",
            "abc",
            long_text,
            "abc",
            long_text,
            long_text + generate_text(1, 200_000, "xyz"),
        ],
    )
    assert fingerprints[:2] == [b"", b""] and fingerprints[2:4] == fingerprints[4:6]
    assert (
        len(fingerprints[5]) == 4 * SIGNATURE_SIZE
        and fingerprints[5] != fingerprints[6]
    )
    docs = make_docs(spark, [(None, "abc")]).withColumn("fingerprint", F.lit("clash"))
    assert collect_column(
        docs.withColumn("fingerprint", fingerprint(F.col("text"))), "fingerprint"
    ) == [fingerprints[2]]
    assert docs.limit(0).select(fingerprint(F.col("text"))).collect() == []
    assert apply_column_function(
        spark,
        lambda value: estimate_similarity(value, F.lit(b"")),
        [None, fingerprints[2]],
        "binary",
    ) == [1.0, 0.0]
