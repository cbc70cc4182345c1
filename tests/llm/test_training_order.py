"""Tests for the keyed permutation and the on-disk format of training shards."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodreel.llm import queries
from moodreel.llm.training_order import (
    permute,
    read_layout,
    read_training_order,
    write_training_order,
)
from tests.llm.support import make_docs
from tests.support import collect_dicts

END_TOKEN_ID = 65_535


def make_token_rows():
    rng = random.Random(0)
    token_lists = [
        [
            rng.randrange(END_TOKEN_ID)
            for _ in range(rng.choice([0, 1, 15, 16, 40, 700]))
        ]
        for _ in range(60)
    ]
    rows = [
        (i % 50, np.array(tokens, "<u2").tobytes())
        for i, tokens in enumerate(token_lists)
    ]
    return [*rows, rows[3], (None, b"END\n\r\n"), (None, None)]


def write(spark, shards_dir, rows, key="key", n_partitions=3):
    docs_df = make_docs(spark, rows, "doc_id bigint, token_ids binary").repartition(
        n_partitions
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["pack", "slot", "shard", "draw"], F.lit("clash"))
    )
    return write_training_order(
        docs_df,
        str(shards_dir),
        key,
        len(rows),
        END_TOKEN_ID,
        2,
        16,
        shard_sequences=50,
        pack_documents=10,
    )


def shard_bytes(shards_dir):
    return {
        int(path.parent.name.removeprefix("shard=")): path.read_bytes()
        for path in shards_dir.glob("shard=*/part-*")
    }


def read_shard_records(shards_dir, layout):
    return np.frombuffer(
        b"".join(data for _, data in sorted(shard_bytes(shards_dir).items())),
        layout.record_type,
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shards_dir = tmp_path_factory.mktemp("order") / "shards"
    return shards_dir, write(spark, shards_dir, make_token_rows())


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_keyed_uncorrelated_and_elementwise():
    indices = np.arange(20_000)
    slots = permute(indices, len(indices), "key")
    correlations = np.corrcoef(
        [slots, indices, np.roll(slots, 1), permute(indices, len(indices), "other key")]
    )[0, 1:]
    assert np.abs(correlations).max() < 0.03
    assert np.array_equal(
        permute(indices[777:780], len(indices), "key"), slots[777:780]
    )
    assert permute(indices, 10**15, "key").max() < 10**15


def test_shards_contain_all_documents_in_slot_order(spark, written):
    shards_dir, layout = written
    records = read_shard_records(shards_dir, layout)
    assert read_layout(spark, str(shards_dir)) == layout and layout.n_sequences > 300
    assert records["slot"].tolist() == list(range(layout.n_sequences))
    assert np.array_equal(
        permute(records["sequence"], layout.n_sequences, "key"), records["slot"]
    )

    token_stream = np.concatenate(
        [
            row["tokens"][: row["n_tokens"]]
            for row in records[np.argsort(records["sequence"])]
        ]
    )
    documents = [
        tokens[:-1].tobytes()
        for tokens in np.split(
            token_stream, np.flatnonzero(token_stream == END_TOKEN_ID)[:-1] + 1
        )
    ]
    assert Counter(documents) == Counter(
        tokens or b"" for _, tokens in make_token_rows()
    )


def test_read_resumes_from_given_slot(spark, written):
    shards_dir, layout = written
    shard, offset = layout.locate(137)
    assert (
        np.frombuffer(shard_bytes(shards_dir)[shard], layout.record_type, 1, offset)[
            "slot"
        ]
        == 137
    )
    rows = collect_dicts(
        read_training_order(spark, str(shards_dir), first_slot=137), "slot"
    )
    assert [(row["shard"], row["offset"]) for row in rows] == list(
        map(layout.locate, range(137, layout.n_sequences))
    )
    assert (
        b"".join(row["token_ids"] for row in rows)
        == read_shard_records(shards_dir, layout)["tokens"][137:].tobytes()
    )


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, written, tmp_path):
    write(spark, tmp_path / "again", make_token_rows()[::-1], n_partitions=7)
    write(spark, tmp_path / "other", make_token_rows(), key="other key")
    assert (
        shard_bytes(tmp_path / "again")
        == shard_bytes(written[0])
        != shard_bytes(tmp_path / "other")
    )


def test_read_raises_on_truncated_shard(spark, written, tmp_path):
    shards_dir, layout = written
    (tmp_path / "_manifest.json").write_bytes(
        (shards_dir / "_manifest.json").read_bytes()
    )
    (tmp_path / "shard=0").mkdir()
    (tmp_path / "shard=0" / "part-0").write_bytes(
        shard_bytes(shards_dir)[0][: -layout.record_type.itemsize]
    )
    with pytest.raises(PythonException, match="damaged"):
        read_training_order(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write(spark, tmp_path / "none", []).n_sequences == 0
    assert read_training_order(spark, str(tmp_path / "none")).count() == 0


def test_training_shards_query_preserves_token_count(spark, tables_dir):
    rows = collect_dicts(queries.training_shards(spark, tables_dir), "slot")
    assert (
        [row["slot"] for row in rows]
        == sorted(row["sequence"] for row in rows)
        == list(range(len(rows)))
    )
    token_count_df = queries.token_round_trip(spark, tables_dir).agg(
        F.sum(F.col("n_tokens") + 1)
    )
    assert sum(row["n_tokens"] for row in rows) == token_count_df.first()[0]
