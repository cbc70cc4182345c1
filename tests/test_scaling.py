"""Test the code paths for large or skewed tables by lowering thresholds so that small tables trigger them."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodreel.functions.values import value_counts
from moodreel.models.arrays import FAN_IN, sum_over_partitions
from moodreel.operators.lookups import TokenLookup, fits_broadcast, join_lookup
from moodreel.operators.ordering import order_groups
from tests.support import apply_column_function, get_physical_plan, collect_dicts


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast joins and AQE partition coalescing, which would mask a small table's partitioning."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_max_partition_fraction(rows):
    return max(Counter(row["partition"] for row in rows).values()) / len(rows)


def test_fits_broadcast_checks_row_and_byte_limits(spark):
    df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert fits_broadcast(df, max_rows=10)
    assert not fits_broadcast(df, max_rows=9)
    assert not fits_broadcast(df, max_bytes=9999)


@pytest.mark.usefixtures("plain_shuffles")
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    join_key = F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(9000).withColumn("key", join_key)
    lookup_df = spark.range(6000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], max_rows=100)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    result = collect_dicts(
        joined_df.withColumn("partition", F.spark_partition_id()), "id"
    )
    assert [row["value"] for row in result] == [
        [-5, -n if n < 6000 else None, None][n % 3] for n in range(9000)
    ]
    assert get_max_partition_fraction(result) < 0.17


@pytest.mark.usefixtures("plain_shuffles")
def test_hot_key_is_salted_when_value_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("moodreel.operators.lookups.fits_broadcast", lambda *_: False)
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 9 == 0, F.col("id")).otherwise(5)
    )
    lookup_df = spark.range(9000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    result = collect_dicts(
        join_lookup(df, lookup_df, ["key"]).withColumn(
            "partition", F.spark_partition_id()
        ),
        "id",
    )
    assert [row["value"] for row in result] == [
        -5 if n % 9 else -n for n in range(9000)
    ]
    assert get_max_partition_fraction(result) < 0.4


@pytest.mark.parametrize(
    ("max_rows", "longest"), [(1000, 50_000), (1000, 50_001), (10, 2)]
)
def test_token_lookup_inline_and_join_paths_match(spark, max_rows, longest):
    tokens = [
        "",
        '"',
        "\\",
        "é😀",
        "A",
        "a",
        "null",
        "x" * longest,
        *map(str, range(200)),
    ]
    mapping = {token: n / 7 for n, token in enumerate(tokens)}
    entries = [(token, (value, None)) for token, value in mapping.items()]
    lookup_df = spark.createDataFrame(
        entries, "token string, value struct<x double, y string>"
    )
    rng = random.Random(0)
    texts = [[], *(rng.choices([*mapping, "missing"], k=30) for _ in range(50))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<string>")
    translated = collect_dicts(
        TokenLookup(lookup_df, max_rows).translate(
            df, ["id"], F.col("tokens"), "values"
        ),
        "id",
    )
    expected = [
        [
            {"x": mapping[token], "y": None} if token in mapping else None
            for token in text
        ]
        for text in texts
    ]
    assert [row["values"] for row in translated] == expected


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("group_by", [["group"], []])
def test_running_aggregates_split_skewed_group_across_partitions(spark, group_by):
    rng = random.Random(0)
    data = [
        (rng.choice([None, None, None, "a", str(n)]), n, rng.randint(-(n**2), n))
        for n in range(6000)
    ]
    df, ordering = order_groups(
        spark.createDataFrame(data, "group string, n int, x int"), group_by, ["n"], 500
    )
    df = ordering.position(df, "position")
    df = ordering.min_before(
        ordering.sum_before(df, "total", F.col("x")), "least", F.col("x")
    )
    result = collect_dicts(df.withColumn("partition", F.spark_partition_id()), "n")
    assert get_max_partition_fraction(result) < 0.25

    groups = {}
    for row in result:
        groups.setdefault(row["group"] if group_by else None, []).append(row)
    for group_rows in groups.values():
        values = [row["x"] for row in group_rows[:-1]]
        assert [row["position"] for row in group_rows] == list(range(len(group_rows)))
        assert [row["total"] for row in group_rows] == [0, *accumulate(values)]
        assert [row["least"] for row in group_rows] == [None, *accumulate(values, min)]


def test_tree_aggregation_merges_partial_sums(spark):
    def compute_partial_sums(batches, shared):
        for batch in batches:
            yield {"total": batch["id"].to_numpy().sum() * shared["factors"]}

    df = spark.range(1000, numPartitions=2 * FAN_IN + 1)
    assert list(
        sum_over_partitions(df, compute_partial_sums, {"factors": np.array([1, 2])})[
            "total"
        ]
    ) == [499_500, 999_000]
    assert sum_over_partitions(df.filter("id < 0"), compute_partial_sums, {}) == {}


def test_value_counts_counts_array_elements_per_row(spark):
    actual = apply_column_function(
        spark, value_counts, [["b", "a", "b", "c", "b"], []], "array<string>"
    )
    assert actual == [
        [{"value": "a", "n": 1}, {"value": "b", "n": 3}, {"value": "c", "n": 1}],
        [],
    ]
