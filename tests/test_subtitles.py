"""Tests for subtitle links, archives, decoding and cleaning. All dialogue and corrupt files are synthetic."""

import gzip
import hashlib
import random
import re

from moodreel.functions.subtitles import ARTIFACT_PATTERNS, to_transcript
from moodreel.functions.text import decode_utf8
from moodreel.jobs import downloads, films
from moodreel.plans import subtitles
from moodreel.sources.stored import load_table
from tests import brute_force
from tests.support import (
    apply_column_function,
    assert_same_rows,
    make_table,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

FILES = [
    ("001.txt", b"plain"),
    ("001.gz", gzip.compress(b"packed")),
    ("002.gz", gzip.compress(b"two ") + gzip.compress(b"members")),
    ("003.gz", gzip.compress(b"cut off")[:-3]),
    ("004.gz", b""),
    ("005.gz", gzip.compress(b"")),
    ("006.txt", b""),
    ("006.gz", b"not an archive"),
    ("007.TXT", b"other ending"),
]


def test_subtitle_contents_match_reference(spark, tables_dir):
    contents = collect_dicts(subtitles.read_subtitle_files(spark, tables_dir))
    assert_same_rows(contents, brute_force.subtitle_contents(tables_dir))


def test_transcripts_match_reference(spark, tables_dir):
    transcripts = collect_tuples(
        subtitles.clean_subtitles(spark, tables_dir), "film_id"
    )
    assert transcripts == sorted(brute_force.transcripts(tables_dir).items())


def test_artifact_counts_match_reference(spark, tables_dir):
    expected = []
    for film_id, text in brute_force.transcripts(tables_dir).items():
        counts = {
            name: len(re.findall(pattern, text))
            for name, pattern in ARTIFACT_PATTERNS.items()
        }
        if any(counts.values()):
            expected.append({"film_id": film_id, **counts})
    assert_same_rows(
        collect_dicts(subtitles.subtitle_leftovers(spark, tables_dir)), expected
    )


def test_decompression_matches_reference(spark, tables_dir):
    files = dict(
        file.values() for file in read_table_rows(tables_dir, "subtitle_files")
    )

    def get_expected_result(film_id):
        if f"{film_id}.txt" in files:
            return "skipped", None, None
        data = brute_force.gunzip(files[f"{film_id}.gz"])
        return (
            ("failed", None, None)
            if data is None
            else ("unpacked", len(data), hashlib.sha256(data).hexdigest())
        )

    expected = sorted(
        (name[:-3], *get_expected_result(name[:-3]))
        for name in files
        if name.endswith(".gz")
    )
    assert (
        collect_tuples(subtitles.unpack_subtitle_archives(spark, tables_dir), "film_id")
        == expected
    )


def test_to_transcript_cleans_known_examples(spark):
    cues = "1\n00:00:01,000 --> 00:00:03,000\n- <i>HELLO THERE</i>\n\n2\n00:00:04,000 --> 00:00:06,000\n"
    expected = {
        cues
        + "[Ann]: I was going...\n... Home again\n": "hello there I was going home again",
        "...Home\r\n...\rend": "ome end",
        "\N{BYTE ORDER MARK}1\nBOB: <font>hi</ i>\0": "\N{BYTE ORDER MARK}1 BOB: <font>hi</ i>\0",
        "a --> b --> c": "a --> b --> c",
        "": "",
    }
    assert apply_column_function(spark, to_transcript, list(expected)) == list(
        expected.values()
    )


def test_to_transcript_matches_reference_on_random_input(spark):
    fragments = [
        *"\n\n\n\r  -.[]:aZ1İΣß٣😀ⅷǅ\t\x85",
        "\r\n",
        "...",
        " --> ",
        "<i>",
        "</i>",
        "[x]:",
        "\N{NO-BREAK SPACE}",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    for text, cleaned in zip(texts, apply_column_function(spark, to_transcript, texts)):
        assert cleaned == brute_force.build_transcript(text), repr(text)


def test_decode_utf8_replaces_invalid_bytes_per_unicode_recommendation(spark):
    rng = random.Random(0)
    edge_bytes = b"A\0\x80\x90\xa0\xbb\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    samples = [bytes(rng.choices(edge_bytes, k=5)) for _ in range(5000)]
    assert apply_column_function(spark, decode_utf8, samples, "binary") == [
        sample.decode(errors="replace") for sample in samples
    ]


def test_text_files_take_precedence_and_corrupt_archives_are_reported(spark, tmp_path):
    files = make_table(spark, "subtitle_files", FILES)
    expected = [("001", "plain"), ("002", "two members"), ("005", ""), ("006", "")]
    assert (
        collect_tuples(
            downloads.read_subtitles(files, f"{tmp_path}/read").drop("file_name"),
            "film_id",
        )
        == expected
    )
    assert (
        collect_tuples(films.clean_transcripts(files, f"{tmp_path}/clean"), "film_id")
        == expected
    )
    for job in ("read", "clean"):
        unreadable_files = load_table(spark, f"{tmp_path}/{job}/unreadable_files")
        assert collect_tuples(unreadable_files, "file_name") == [
            ("003.gz",),
            ("004.gz",),
        ]


def test_decompression_resumes_and_writes_no_content_for_corrupt_archives(
    spark, tmp_path
):
    downloads.unpack_archives(
        make_table(spark, "subtitle_files", FILES[:3]), str(tmp_path)
    )
    for _ in range(2):
        results = downloads.unpack_archives(
            make_table(spark, "subtitle_files", FILES), str(tmp_path)
        )
        statuses = [row["status"] for row in collect_dicts(results, "film_id")]
        assert statuses == [
            "skipped",
            "unpacked",
            "failed",
            "failed",
            "unpacked",
            "skipped",
        ]
        unpacked_files = downloads.read_unpacked(spark, str(tmp_path)).select(
            "film_id", "file_bytes"
        )
        assert collect_tuples(unpacked_files, "film_id") == [
            ("002", b"two members"),
            ("005", b""),
        ]
    assert collect_tuples(
        load_table(spark, f"{tmp_path}/failed_archives"), "film_id"
    ) == [("003",), ("004",)]


def test_link_upsert_resolves_only_pending_films(spark, tmp_path):
    first_batch = [("01", 1, "en", "a"), ("01", 2, "en", "b"), ("01", 2, "en", "c")]
    first_batch += [("02", 1, "EN", "d"), ("03", 1, "en", None)]
    second_batch = [("01", 9, "en", "newer"), ("02", 2, "en", "e"), ("1", 1, "en", "f")]
    links = downloads.upsert_subtitle_links(
        make_table(spark, "subtitle_links", first_batch), str(tmp_path)
    )
    assert collect_tuples(links, "film_id") == [
        ("01", "c", 2),
        ("02", None, None),
        ("03", None, None),
    ]
    for _ in range(2):
        links = downloads.upsert_subtitle_links(
            make_table(spark, "subtitle_links", second_batch), str(tmp_path)
        )
        assert collect_tuples(links, "film_id") == [
            ("01", "c", 2),
            ("02", "e", 2),
            ("03", None, None),
            ("1", "f", 1),
        ]
