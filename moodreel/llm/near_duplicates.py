"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers, with exact verification.

1. Sketch every document. Documents with identical shingle sets collapse into one node.
2. Bucket nodes by each band of registers. Small buckets emit all their pairs as candidates, while large buckets
   only pair each member with the most central one.
3. Compute the exact Jaccard similarity of candidates whose likelihood estimate is near or above the threshold, and
   build connected components from the verified edges.
4. Search large buckets that still span several components for missed edges. Prune members with too many unique
   shingles, and compare the rest tile by tile within tasks, which return only edges that merge components.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from moodreel.functions.randomness import splitmix64_mix
from moodreel.llm import set_sketch
from moodreel.llm.batches import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    sanitize_text,
    with_computed_columns,
)
from moodreel.llm.components import connected_components, with_root
from moodreel.llm.words import split_at_bytes, hash_words
from moodreel.sources.scratch import materialize

WHITESPACE = b" \t\n\v\f\r"
MAX_REGISTERS = 252
MAX_MISS_RATE = 5e-6

_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
_EDGE_COLUMNS = ["one", "other"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band about three times in a million, and is even less
    likely to be underestimated by `margin` standard errors. More similar pairs are missed far less often, and there
    are no false positives. A different threshold needs different banding, which `at_least` computes.
    `paired_members` and `tile_bytes` only control how the work is partitioned.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 42
    band_registers: int = 6
    margin: float = 6.0
    paired_members: int = 8
    tile_bytes: int = 2**20

    @classmethod
    def at_least(
        cls,
        percent: int,
        max_miss_rate: float = MAX_MISS_RATE,
        max_registers: int = MAX_REGISTERS,
    ) -> Self:
        """Build a config for `percent` with the widest bands (fewest false candidates) that satisfy `max_miss_rate`."""
        for width in range(max_registers, 0, -1):
            config = cls(percent, n_bands=max_registers // width, band_registers=width)
            if 0 < percent <= 100 and config.miss_rate <= max_miss_rate:
                return config
        raise ValueError(
            f"{max_registers} registers cannot find pairs of {percent}% at a miss rate of {max_miss_rate}"
        )

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers

    @property
    def miss_rate(self) -> float:
        """The probability that a pair exactly at the threshold shares no band."""
        return (1 - (self.percent / 100) ** self.band_registers) ** self.n_bands

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full set of word shingles in a text."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two non-empty sets meets the threshold."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def may_link(
        self, left: np.ndarray, right: np.ndarray, *sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair could meet the threshold, as estimated from its registers and set sizes."""
        threshold = self.percent / 100
        std_error = math.sqrt(max(threshold * (1 - threshold), 0.01) / self.n_registers)
        return set_sketch.exceeds_similarity(
            max(threshold - self.margin * std_error, 0), left, right, *sizes
        )

    def registers(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a binary column of sketches into a register matrix."""
        return (
            flatten_bytes(column)[0]
            .view(set_sketch.REGISTER_TYPE)
            .reshape(-1, self.n_registers)
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and a `kept` flag for each row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields a single
    shingle of all its words, and long texts are never truncated. Null and blank texts match nothing.

    Duplicate rows get the same result, and different texts with the same id are separate documents. A null `doc_id`
    sorts last, so such a row is kept only if every id in its group is null. Other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, with all its columns. If rows tie, keep exactly one."""
    representatives = _assign_components(docs, config).filter(_is_representative())
    first_keys = representatives.groupBy("root").agg(
        F.min(F.struct(*_ROW_KEY_COLUMNS)).alias("first")
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_build_row_key())
    retained_docs = keyed_docs.join(
        first_keys.select("first.*").hint("shuffle_hash"), _ROW_KEY_COLUMNS, "left_semi"
    )
    return retained_docs.dropDuplicates(_ROW_KEY_COLUMNS).select("doc.*")


def sketch_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `set_digest` and `registers` (the binary sketch) for the shingle set of each `text`."""
    schema = "n_shingles bigint, set_digest binary, registers binary"
    return with_computed_columns(
        docs, sanitize_text(), lambda texts: _compute_sketches(texts, config), schema
    )


def _build_row_key() -> list[Column]:
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _is_representative() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


def _shuffle_hash_join(
    df: DataFrame, lookup: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join a lookup table with one row per key. It grows with the corpus, so it is never broadcast."""
    return df.join(lookup.hint("shuffle_hash"), join_key, how)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    keyed_docs = docs.select("doc_id", "text", *_build_row_key())
    # Materializing the sketches also keeps their row ids stable across task retries.
    with_row_ids = (
        sketch_documents(keyed_docs, config)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    sketches = materialize(with_row_ids, "sketches")
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("row").alias("node")),
        "sets",
    )
    roots = _find_component_roots(
        sketches.withColumnRenamed("row", "node"), distinct_sets, keyed_docs, config
    )

    with_nodes = _shuffle_hash_join(
        sketches, distinct_sets, "set_digest", "left"
    ).withColumn("node", F.coalesce("node", "row"))
    doc_roots = materialize(
        with_root(with_nodes, roots).select(
            "doc_id", "n_shingles", "root", *_ROW_KEY_COLUMNS
        ),
        "rooted",
    )
    component_ids = materialize(
        doc_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "components",
    )
    return _shuffle_hash_join(doc_roots, component_ids, "root")


def _find_component_roots(
    sketches: DataFrame,
    distinct_sets: DataFrame,
    docs: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a smaller node."""
    members = materialize(
        _assign_lsh_buckets(sketches, distinct_sets, config), "buckets"
    )
    candidate_sketches = _shuffle_hash_join(
        sketches, members.select("node").distinct(), "node", "left_semi"
    )
    with_texts = _shuffle_hash_join(
        docs, candidate_sketches, _ROW_KEY_COLUMNS
    ).withColumn("text", sanitize_text().cast("binary"))
    nodes = materialize(
        with_texts.select("node", "registers", "n_shingles", "text").distinct(),
        "candidates",
    )

    is_large_bucket = F.col("size") > config.paired_members
    large_buckets = materialize(
        _with_bucket_leader(members.filter(is_large_bucket)), "crowded"
    )
    leader_pairs = large_buckets.select(
        F.least("node", "leader"), F.greatest("node", "leader")
    )
    small_buckets = (
        members.filter(~is_large_bucket)
        .groupBy("bucket")
        .agg(F.collect_list("node").alias("all"))
    )
    pairs = small_buckets.select(F.explode("all").alias("one"), "all").select(
        "one", F.explode("all").alias("other")
    )
    roots = connected_components(
        _verify_candidate_pairs(
            pairs.union(leader_pairs).filter("one < other").distinct(), nodes, config
        )
    )

    unresolved_members = _filter_multi_component_buckets(
        with_root(large_buckets, roots)
    )
    if unresolved_members.isEmpty():
        return roots
    missed_edges = _find_cross_component_edges(unresolved_members, nodes, config)
    return (
        roots
        if missed_edges.isEmpty()
        else connected_components(roots.union(missed_edges))
    )


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> list[pa.Array]:
    words = split_at_bytes(texts, WHITESPACE)
    padding = config.shingle_words - 1
    # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
    padded_hashes = np.insert(
        hash_words(words.distinct)[words.ids], np.repeat(words.bounds[1:], padding), 0
    )
    hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for offset in range(config.shingle_words):
        hashes = splitmix64_mix(hashes + padded_hashes[offset : offset + len(hashes)])

    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - padding, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    shingle_sets = [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]
    bounds = lengths_to_bounds([len(values) for values in shingle_sets])
    registers = set_sketch.sketch_sets(
        np.concatenate(shingle_sets), bounds, config.n_registers
    )
    packed = binary_array(
        registers.ravel(), np.arange(len(bounds)) * config.n_registers
    ).cast(pa.binary())
    return [
        pa.array(np.diff(bounds)),
        pa.array([xxh3_128_digest(values) for values in shingle_sets], pa.binary()),
        packed,
    ]


def _assign_lsh_buckets(
    sketches: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `bucket`, `band`, `node` and bucket `size` for the members of LSH buckets with more than one node."""
    band_bytes = config.band_registers * set_sketch.REGISTER_TYPE.itemsize
    bands = [
        F.substring("registers", band * band_bytes + 1, band_bytes)
        for band in range(config.n_bands)
    ]
    bucket_keys = F.array(
        *(F.xxhash64(F.lit(band), values) for band, values in enumerate(bands))
    )
    banded = materialize(
        _shuffle_hash_join(sketches, distinct_sets, "node", "left_semi").select(
            "node", bucket_keys.alias("keys")
        ),
        "bands",
    )
    members = banded.select("node", F.posexplode("keys").alias("band", "bucket"))
    bucket_sizes = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "sizes",
    )
    return _shuffle_hash_join(members, bucket_sizes, "bucket")


def _with_bucket_leader(members: DataFrame) -> DataFrame:
    """Add each bucket's `leader`: the member with the largest total bucket size, typically the source of the copies."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("reach"))
    leaders = (
        _shuffle_hash_join(members, centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    )
    return _shuffle_hash_join(
        members.drop("size"), materialize(leaders, "leaders"), "bucket"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs (`one`, `other`) by the sketch estimate, then by exact Jaccard similarity."""

    @F.arrow_udf("boolean")
    def passes_estimate(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        sketches = config.registers(left), config.registers(right)
        return pa.array(
            config.may_link(*sketches, left_size.to_numpy(), right_size.to_numpy())
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        set_pairs = (
            (config.shingles(a.as_py()), config.shingles(b.as_py()))
            for a, b in zip(left, right)
        )
        return pa.array([config.links(*pair) for pair in set_pairs], pa.bool_())

    def filter_pairs(
        df: DataFrame, predicate: Callable[..., Column], *columns: str
    ) -> DataFrame:
        for side in _EDGE_COLUMNS:
            df = _shuffle_hash_join(
                df,
                nodes.select("node", *columns).toDF(
                    side, *(f"{side}_{name}" for name in columns)
                ),
                side,
            )
        return df.filter(
            predicate(*(f"{side}_{name}" for name in columns for side in _EDGE_COLUMNS))
        ).select(*_EDGE_COLUMNS)

    return filter_pairs(
        materialize(
            filter_pairs(pairs, passes_estimate, "registers", "n_shingles"), "pairs"
        ),
        is_near_duplicate,
        "text",
    )


def _find_cross_component_edges(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components that share a large bucket."""

    def compare_tiles(table: pa.Table) -> pa.Table:
        return pa.table(
            list(
                np.array(list(_find_spanning_edges(table, config)), np.int64)
                .reshape(-1, 2)
                .T
            ),
            _EDGE_COLUMNS,
        )

    nodes = materialize(
        _shuffle_hash_join(
            nodes, members.select("node").distinct(), "node", "left_semi"
        ),
        "unsettled",
    )
    members = _filter_multi_component_buckets(
        _shuffle_hash_join(
            members, _find_isolated_nodes(nodes, config), "node", "left_anti"
        )
    )
    node_sizes = nodes.select(
        "node", (F.length("text") + F.length("registers")).alias("n_bytes")
    )
    tiled_members = _shuffle_hash_join(
        _assign_tiles(
            _shuffle_hash_join(members, node_sizes, "node"), config.tile_bytes
        ),
        nodes,
        "node",
    )
    edges = tiled_members.groupBy("bucket", "low_tile", "high_tile").applyInArrow(
        compare_tiles, "one bigint, other bigint"
    )
    return materialize(edges, "hidden")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return materialize(
        _shuffle_hash_join(
            members, materialize(mixed_buckets, "mixed"), "bucket", "left_semi"
        ),
        "members",
    )


def _find_isolated_nodes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find nodes that cannot match any other because too many of their shingles are unique to them.

    Pruning these eliminates buckets that are large only because of shared boilerplate.
    """

    def hash_shingles(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = pa.array(
            [list(config.shingles(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )
        return [
            pa.ListArray.from_arrays(
                shingle_sets.offsets, hash_words(shingle_sets.values).view(np.int64)
            )
        ]

    hashed = with_computed_columns(
        nodes, F.col("text"), hash_shingles, "shingles array<bigint>"
    )
    by_shingle = hashed.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    counts = _shuffle_hash_join(
        unique_shingles.groupBy("node").count(),
        nodes.select("node", "n_shingles"),
        "node",
    )
    return materialize(
        counts.filter(
            100 * F.col("count") > (100 - config.percent) * F.col("n_shingles")
        ),
        "loners",
    )


def _assign_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash-partition each bucket into tiles and replicate each member per tile pair, including its `tile` with itself.

    The largest component is assigned the last tiles, which need not be compared with each other.
    """
    in_largest_component = F.col("root") == F.col("leading_root")
    component_weights = members.groupBy("bucket", "root").agg(
        (F.sum("n_bytes") / tile_bytes).alias("weight")
    )
    tile_counts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("leading_root"),
        F.ceil(F.max("weight")).alias("n_led"),
        F.greatest(F.ceil(F.sum("weight") - F.max("weight")), F.lit(1)).alias(
            "n_loose"
        ),
    )
    node_hash = F.xxhash64("node")
    tile = F.when(
        in_largest_component, F.col("n_loose") + F.pmod(node_hash, "n_led")
    ).otherwise(F.pmod(node_hash, "n_loose"))
    partner_tiles = F.sequence(
        F.lit(0),
        F.col("n_loose")
        + F.when(in_largest_component, 0).otherwise(F.col("n_led"))
        - 1,
    )
    with_tile_counts = _shuffle_hash_join(
        members, materialize(tile_counts, "tiles"), "bucket"
    )
    replicated = with_tile_counts.select(
        "bucket",
        "band",
        "node",
        "root",
        tile.alias("tile"),
        F.explode(partner_tiles).alias("partner"),
    )
    return replicated.withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": F.greatest("tile", "partner"),
        }
    )


def _find_spanning_edges(
    table: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges between component roots across two tiles or within one, skipping already connected pairs."""
    band, low_tile, high_tile = (
        table[name][0].as_py() for name in ("band", "low_tile", "high_tile")
    )
    roots, tiles, sizes = (
        table[name].to_numpy().copy() for name in ("root", "tile", "n_shingles")
    )
    registers = config.registers(table["registers"])
    bands = registers.view(f"V{config.band_registers * registers.itemsize}")[:, :band]
    earlier_buckets = np.unique(bands, return_inverse=True)[1].reshape(bands.shape)
    get_shingles = cache(lambda member: config.shingles(table["text"][member].as_py()))

    is_pending = tiles == high_tile
    for member in np.flatnonzero(tiles == low_tile):
        is_pending[member] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[member]))
        # Compare each pair only in the first bucket it shares.
        candidates = candidates[
            ~(earlier_buckets[candidates] == earlier_buckets[member]).any(axis=1)
        ]
        if len(candidates):
            candidates = candidates[
                config.may_link(
                    registers[member],
                    registers[candidates],
                    sizes[member],
                    sizes[candidates],
                )
            ]
        for candidate in candidates:
            if roots[candidate] != roots[member] and config.links(
                get_shingles(member), get_shingles(candidate)
            ):
                yield roots[member], roots[candidate]
                roots[roots == roots[candidate]] = roots[member]
