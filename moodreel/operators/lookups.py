"""Lookup joins that handle tables of any size and skewed join keys.

A lookup table is only broadcast or inlined after a size check. Larger tables fall back to a shuffle join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from moodreel.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_INLINE_BYTES = 8 * 2**20
HOT_KEY_SHARE = 0.01
# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8

# Field name length limit of Spark's JSON parser, which parses inlined lookup tables.
_MAX_JSON_NAME_LENGTH = 50_000


def fits_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Return whether `df` is within the row and byte limits. Each task stops reading once it exceeds `max_rows`."""
    row_sizes = df.select(
        F.octet_length(F.to_json(F.struct("*"))).alias("n_bytes")
    ).limit(max_rows + 1)
    n_rows, n_bytes = row_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("n_bytes"))
    ).first()
    return n_rows <= max_rows and n_bytes <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a lookup table that has one row per `join_key`.

    A small lookup table is broadcast. For a large one, the join is split: hot keys, including null, use a broadcast
    join against their matching lookup rows, and only the remaining rows are shuffled. If that subset is still too
    large to broadcast, the hot keys are salted. Spark's adaptive skew join handles milder skew. Both inputs are read
    more than once, so materialize expensive ones first.
    """
    if fits_broadcast(lookup, max_rows):
        return df.join(F.broadcast(lookup), list(join_key), "left")

    key_hash = F.xxhash64(*join_key)
    salt_counts = _find_hot_keys(df, key_hash)
    is_hot = key_hash.isin(list(salt_counts))
    if fits_broadcast(lookup.filter(is_hot)):
        hot_joined = df.filter(is_hot).join(
            F.broadcast(lookup.filter(is_hot)), list(join_key), "left"
        )
    else:
        n_salts = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )[key_hash]
        salted = df.filter(is_hot).withColumn(
            "_salt", F.pmod(F.xxhash64(F.to_json(F.struct("*"))), n_salts)
        )
        replicated_lookup = lookup.filter(is_hot).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        hot_joined = salted.join(replicated_lookup, [*join_key, "_salt"], "left").drop(
            "_salt"
        )
    return hot_joined.unionByName(
        df.filter(~is_hot).join(lookup, list(join_key), "left")
    )


class TokenLookup:
    """Map arrays of tokens to values using a two-column lookup table of unique tokens and their values.

    A small table is inlined in the query plan as a constant hash table, avoiding both a shuffle and a Python UDF.
    A large table is joined to the exploded tokens, which are then collected in their original order.
    """

    def __init__(self, lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
        self._table = lookup.toDF("_token", "_value")
        self._max_rows = max_rows
        self._value_type = self._table.schema["_value"].dataType
        self._look_up = (
            self._inline()
            if fits_broadcast(self._table, max_rows, MAX_INLINE_BYTES)
            else None
        )

    def translate(
        self, df: DataFrame, row_key: Sequence[str], tokens: Column, output_col: str
    ) -> DataFrame:
        """Add the array column `output_col` with the value of each non-null token, or null for unmatched tokens."""
        if self._look_up is None:
            return self._translate_by_join(df, row_key, tokens, output_col)
        return df.withColumn(output_col, F.transform(tokens, self._look_up))

    def _inline(self) -> Callable[[Column], Column] | None:
        # Spark map lookups are linear scans, so hash the entries into many small buckets.
        entry_json = F.to_json(F.create_map("_token", "_value"))
        entries = self._table.select(
            F.hash("_token"), F.octet_length("_token"), entry_json
        ).toArrow()
        bucket_entries: list[list[str]] = [[] for _ in range(entries.num_rows // 4 + 1)]
        for token_hash, token_bytes, entry in zip(
            *(column.to_pylist() for column in entries.columns)
        ):
            if token_bytes > _MAX_JSON_NAME_LENGTH:
                return None
            bucket_entries[token_hash % len(bucket_entries)].append(entry[1:-1])
        buckets_json = ",".join(
            "{" + ",".join(bucket) + "}" for bucket in bucket_entries
        )
        data_type = ArrayType(MapType(StringType(), self._value_type))
        buckets = F.from_json(
            F.lit(f"[{buckets_json}]"), data_type, {"mode": "FAILFAST"}
        )
        return lambda token: buckets[F.pmod(F.hash(token), len(bucket_entries))][token]

    def _translate_by_join(
        self, df: DataFrame, row_key: Sequence[str], tokens: Column, output_col: str
    ) -> DataFrame:
        materialized = materialize(df.withColumn("_wanted", tokens), "tokens")
        exploded = materialized.select(
            *row_key, F.posexplode("_wanted").alias("_position", "_token")
        )
        joined = join_lookup(exploded, self._table, ["_token"], self._max_rows)
        # Each group holds one row's tokens, so the collected list is no longer than the input array.
        ordered_values = F.sort_array(F.collect_list(F.struct("_position", "_value")))[
            "_value"
        ]
        regrouped = joined.groupBy(*row_key).agg(ordered_values.alias(output_col))
        translated = materialized.drop("_wanted").join(regrouped, list(row_key), "left")
        return translated.withColumn(
            output_col,
            F.coalesce(output_col, F.array().cast(ArrayType(self._value_type))),
        )


def _find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Return a mapping from each hot key to the number of salts it needs.

    A key is hot if it covers at least `min(HOT_KEY_SHARE, 1 / n_partitions)` of the rows, which bounds the result size.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key.alias("value")).count()
    frequencies = counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = frequencies.filter(
        F.col("share") >= min(HOT_KEY_SHARE, 1 / n_partitions)
    )
    return dict(
        hot_keys.select(
            "value", F.ceil(F.col("share") * n_partitions * SALTS_PER_PARTITION)
        ).collect()
    )
