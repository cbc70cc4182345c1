"""Tests for file formats, directory readers and table persistence. All corrupt files are synthetic."""

import gzip
import random
import struct
import zlib
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodreel.operators.subtitles import read_contents
from moodreel.plans import feed
from moodreel.plans.sql import load_statement
from moodreel.sources import files, folders, listing, scratch, stored
from moodreel.sources.labeled_csv import read_labeled_csv, write_labeled_csv
from moodreel.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_column,
    make_table,
    get_physical_plan,
    collect_dicts,
    run_sql,
    collect_tuples,
    measure_peak_memory,
)


def write_files(root, contents):
    for name, data in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    return str(root)


def make_single_row_png(channels, data):
    def encode_chunk(chunk_type, payload):
        return (
            struct.pack(">I", len(payload))
            + chunk_type
            + payload
            + struct.pack(">I", zlib.crc32(chunk_type + payload))
        )

    header = struct.pack(
        ">IIBBBBB", len(data) // channels, 1, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunks = [
        encode_chunk(b"IHDR", header),
        encode_chunk(b"IDAT", zlib.compress(b"\0" + data)),
        encode_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def test_labeled_csv_round_trips_latin1_text(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a,"\\ \t\n\r#é\xa0\0\x85', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        {"id": n, "text": text} for n, text in enumerate([*texts, "", None, "a😀€"])
    ]
    posts = make_table(spark, "labeled_posts", rows)
    write_labeled_csv(posts.repartition(40), f"{tmp_path}/csv")
    assert collect_column(read_labeled_csv(spark, f"{tmp_path}/csv"), "text", "id") == [
        *texts,
        None,
        None,
        "a??",
    ]


@pytest.mark.parametrize("ending", [b"\n", b"\r\n"])
@pytest.mark.parametrize("line_breaks", [True, False])
def test_labeled_csv_dialect(spark, tmp_path, line_breaks, ending):
    line = '"4","7","","","ann","caf\xe9, ""ok"""\n'.encode("latin-1")
    input_dir = write_files(tmp_path / "in", {"posts.csv": line.replace(b"\n", ending)})
    posts = read_labeled_csv(spark, input_dir, line_breaks)
    assert collect_tuples(posts) == [(4, 7, None, None, "ann", 'café, "ok"')]
    write_labeled_csv(posts, f"{tmp_path}/out")
    assert [path.read_bytes() for path in (tmp_path / "out").glob("*.csv")] == [line]


def test_subtitle_folder_includes_empty_and_compressed_files(spark, tmp_path):
    contents = {
        "01.txt": b"a\r\n\xff",
        "02.txt": b"",
        "0 3+%41.gz": gzip.compress(b"b"),
        "04.gz": b"no archive",
    }
    subtitle_files = folders.read_subtitle_folder(
        spark, write_files(tmp_path / "down loads", contents)
    )
    assert dict(collect_tuples(subtitle_files)) == contents
    text_by_film = dict(collect_tuples(read_contents(subtitle_files).drop("file_name")))
    assert text_by_film == {
        "01": "a\r\n\N{REPLACEMENT CHARACTER}",
        "02": "",
        "0 3+%41": "b",
        "04": None,
    }


def test_readers_include_files_spark_treats_as_hidden(spark, tmp_path):
    contents = {
        "1.txt": b"a",
        "_2.txt": b"b",
        ".3.txt": b"c",
        "_4=.txt": b"d",
        "_5.txt": b"",
    }
    input_dir = write_files(
        tmp_path / "flat", contents | {"_SUCCESS": b"", "below/6.txt": b"e"}
    )
    assert sorted(
        collect_tuples(folders.read_subtitle_folder(spark, input_dir))
    ) == sorted(contents.items())
    assert collect_tuples(
        folders.read_numbered_lines(spark, f"{input_dir}/_2.txt")
    ) == [("", 1, "b")]

    logs = {
        "1/a/b/c/_x.json": b"p\nq",
        "1/.a/y.json.gz": gzip.compress(b"r"),
        "1/a/_z=1.json": b"s",
    }
    assert collect_tuples(
        folders.read_log_tree(spark, write_files(tmp_path / "logs", logs)), "line_text"
    ) == [
        (1, "a/b/c", "_x.json", 1, "p"),
        (1, "a/b/c", "_x.json", 2, "q"),
        (1, ".a", "y.json.gz", 1, "r"),
        (1, "a", "_z=1.json", 1, "s"),
    ]
    root = write_files(
        tmp_path / "pictures",
        {"Test/_a/1.png": make_single_row_png(3, b"rgb"), "Test/b/.empty": b""},
    )
    expected_images = [
        ("Test/_a/1.png", 1, 1, 3, b"rgb"),
        ("Test/b/.empty", None, None, None, None),
    ]
    assert (
        collect_tuples(folders.read_image_tree(spark, root), "file_path")
        == expected_images
    )


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    write_files(
        tmp_path,
        {"vectors.txt": "".join(f"line {n}\n" for n in range(1, 5001)).encode()},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = collect_tuples(
            folders.read_numbered_lines(spark, f"{tmp_path}/vectors.txt").drop(
                "file_path"
            ),
            "line_no",
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [(n, f"line {n}") for n in range(1, 5001)]


def test_read_log_tree_accepts_root_or_study_directory(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"3/training_files/512.0/loss copy.json": b"{}\n\r\nlast", "readme.txt": b"x"},
    )
    lines = enumerate(["{}", "", "last"], 1)
    expected = [(3, "training_files/512.0", "loss copy.json", *line) for line in lines]
    assert collect_tuples(folders.read_log_tree(spark, root), "line_no") == expected
    assert (
        collect_tuples(
            folders.read_log_tree(spark, f"file://{root}/3/", study_id=3), "line_no"
        )
        == expected
    )


def test_read_image_tree_decodes_in_rgb_order(spark, tmp_path):
    data = bytes(range(10, 130, 10))
    contents = {
        f"Test/Red Plum/{channels}.png": make_single_row_png(channels, data)
        for channels in (1, 3, 4)
    }
    root = write_files(
        tmp_path,
        {**contents, "Training/a/empty.png": b"", "Training/a/text.jpg": b"no picture"},
    )
    assert collect_tuples(folders.read_image_tree(spark, root), "file_path") == [
        ("Test/Red Plum/1.png", 1, 12, 1, data),
        ("Test/Red Plum/3.png", 1, 4, 3, data),
        ("Test/Red Plum/4.png", 1, 3, 4, data),
        ("Training/a/empty.png", None, None, None, None),
        ("Training/a/text.jpg", None, None, None, None),
    ]


def test_queries_read_multi_file_parquet_tables(spark, tables_dir, tmp_path):
    input_dir = f"{tmp_path}/my tables"
    read_table(spark, tables_dir, "post_messages").repartition(3).write.parquet(
        f"{input_dir}/post_messages.parquet"
    )
    for query in (feed.decode_messages, feed.stream_dedup_messages):
        assert_same_rows(
            collect_dicts(query(spark, input_dir)),
            run_sql(tables_dir, load_statement(query.__name__)),
        )


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stored.load_table(spark, str(tmp_path))
    initial_df = stored.save_table(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped by the test"):
        stored.save_table(
            initial_df.select(
                F.raise_error("stopped by the test").cast("bigint").alias("id")
            ),
            str(tmp_path),
        )
    assert collect_tuples(stored.load_table(spark, str(tmp_path))) == [(0,)]
    stored.save_table(initial_df.withColumn("id", F.col("id") + 1), str(tmp_path))
    assert collect_tuples(stored.load_table(spark, str(tmp_path))) == [(1,)]


def test_scratch_tables_are_written_to_shared_folder(spark):
    (path,) = scratch.materialize(
        spark.range(1, numPartitions=1), "example"
    ).inputFiles()
    assert path.startswith(
        f"file://{spark.conf.get(scratch.SHARED_FOLDER_SETTING)}/example-"
    )


def test_scratch_scope_removes_only_folders_created_in_scope(spark, tmp_path):
    outer_dir = scratch.create_scratch_folder(spark, "outer")
    with scratch.scratch_scope(spark):
        inner_dir = scratch.create_scratch_folder(spark, "inner")
    files.remove_temporary_folder(spark, str(tmp_path))
    assert [
        files.exists(spark, path) for path in (outer_dir, inner_dir, str(tmp_path))
    ] == [True, False, True]


def test_create_scratch_folder_raises_on_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "example"
        )


def test_listing_uses_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.txt").write_bytes(b"ab")
    entries = listing._walk(LocalFileSystem(), str(tmp_path), "", False)
    total_size, peak_bytes = measure_peak_memory(
        lambda: sum(size for _, size, _ in entries)
    )
    assert total_size == 10_000
    assert peak_bytes < 100_000


def test_download_folder_is_read_once(spark, tmp_path):
    write_files(tmp_path, {"1.txt": b"one", "2.gz": gzip.compress(b"two")})
    contents = read_contents(folders.read_subtitle_folder(spark, str(tmp_path)))
    assert "MapInArrow" not in get_physical_plan(contents)
    assert collect_column(contents, "content", "film_id") == ["one", "two"]


def test_listing_excludes_only_checksum_and_commit_artifacts(tmp_path):
    data_files = {
        "é.txt": b"a",
        ".lone.crc": b"bc",
        "...crc": b"",
        "_hidden": b"",
        "sub/x": b"def",
    }
    write_files(
        tmp_path,
        {
            **data_files,
            ".é.txt.crc": b"",
            ".sub.crc": b"",
            "_SUCCESS": b"",
            "_temporary/y": b"",
        },
    )
    (tmp_path / "link").symlink_to("sub/x")
    (tmp_path / "broken").symlink_to("nowhere")
    expected = [
        ("link", 3, False),
        *((name, len(data), False) for name, data in data_files.items()),
    ]
    assert sorted(listing._walk(LocalFileSystem(), str(tmp_path), "", True)) == sorted(
        expected
    )
    subtree_fs = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    assert sorted(listing._walk(subtree_fs, tmp_path.name, "", True)) == sorted(
        expected
    )
