"""Exact substring deduplication with suffix arrays.

A window is a substring of length `min_bytes` within one document. Documents are partitioned into shards, and a suffix
array is built for each slice of a shard. Its longest common prefix (LCP) array identifies duplicate windows within the
slice. The suffix arrays are then merged across shards by binary search to find the remaining duplicates.

Merging every suffix would shuffle `min_bytes` times the corpus size. However, equal windows have the same anchor (the
position of their minimizer, the short substring with the smallest hash), so it is enough to merge the suffixes that
start at anchors, together with their preceding bytes, and only for anchors that occur in multiple slices. Hashes are
used only for partitioning; all comparisons are on bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.randomness import splitmix64_mix
from moodreel.llm import batches
from moodreel.llm.batches import (
    SHUFFLE_BLOCK_SCHEMA,
    from_shuffle_blocks,
    make_records,
    run_bounds,
    to_shuffle_blocks,
)
from moodreel.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from moodreel.llm.words import hash_words

SHARD_BYTES = 4 * 2**20
SLICE_BYTES = 2**19
HOT_ANCHOR_COUNT = 100_000

RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary, copies bigint
"""

_ANCHOR = np.dtype([("hash", "u8"), ("shard", "u4"), ("count", "u4")])
_SHARED_ANCHOR = np.dtype([("hash", "u8"), ("is_hot", "?")])
_SPAN = np.dtype([("start", "u4"), ("end", "u4")])
_POSITION_MASK = np.uint64(2**21 - 1)
_MERGE_STEP_BYTES = 8 * 2**20


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
    slice_bytes: int = SLICE_BYTES,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length `min_bytes` that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by offset within the document. Returns, for each row, `doc_id`,
    `n_bytes`, the maximal `removed_spans` as byte offsets, and the `kept` bytes, which may split a character.
    The other parameters only control partitioning.

    Null text is treated as empty, and text of any length is sorted slice by slice. A null `doc_id` sorts last.
    Rows with the same id and text count as one document and all get the same result; different texts with the same
    id are ordered by a hash. Other columns are ignored, and empty input returns no rows.
    """
    if not 2 <= min_bytes < 2**16:
        raise ValueError("min_bytes must lie between 2 and 65535")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + F.lit(16).cast("bigint"))).first()[0]
        or 1
    )
    job = _DedupJob(
        min_bytes, math.ceil(total_bytes / shard_bytes), slice_bytes, hot_anchor_count
    )
    # Assign shards to tasks round-robin. Hash partitioning so few shard ids would cause heavy skew.
    n_tasks = min(
        job.n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    # Shards are hash ranges, so the order of texts with the same id does not depend on the shard count.
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12)
    sharded = texts.withColumn("draw", doc_hash).withColumn(
        "shard", (F.col("draw") / 2**52 * job.n_shards).cast("int")
    )
    # All three passes over the shards are part of one plan and reuse the same shuffle.
    shards = (
        sharded.repartitionById(n_tasks, "shard")
        .groupBy("shard", "doc_id", "draw", "text")
        .count()
        .groupBy("shard")
    )

    # Spark infers the UDF type from the function signature, which it misreads for a bound method.
    def merge(
        key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return job.merge_shards(key, record_batches)

    anchors = shards.applyInArrow(
        lambda key, rows: job.list_anchors(key, rows), SHUFFLE_BLOCK_SCHEMA
    )
    shared = anchors.groupBy("address").applyInArrow(
        lambda parcels: job.find_shared_anchors(parcels), SHUFFLE_BLOCK_SCHEMA
    )
    with_shared = shards.cogroup(
        shared.repartitionById(n_tasks, "address").groupBy("address")
    )
    runs = with_shared.applyInArrow(
        lambda key, rows, blocks: job.sort_shard(key, rows, blocks),
        SHUFFLE_BLOCK_SCHEMA,
    )
    spans = runs.groupBy("address").applyInArrow(merge, SHUFFLE_BLOCK_SCHEMA)
    with_spans = shards.cogroup(
        spans.repartitionById(n_tasks, "address").groupBy("address")
    )
    results = with_spans.applyInArrow(_remove_shard_spans, RESULT_SCHEMA)
    return results.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


@dataclass(frozen=True)
class _DedupJob:
    """Executor-side deduplication steps. They exchange shuffle blocks keyed by shard or by anchor bucket."""

    min_bytes: int
    n_shards: int
    slice_bytes: int
    hot_anchor_count: int

    @property
    def anchor_bytes(self) -> int:
        return 1 << max(self.min_bytes // 3, 1).bit_length() - 1

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.min_bytes - self.anchor_bytes

    @property
    def suffix_type(self) -> np.dtype:
        """Dtype of a suffix at an anchor, representing the windows starting `nearest` to `farthest` bytes before it."""
        context = [("ahead", f"S{self.min_bytes}"), ("behind", f"S{self.reach}")]
        location = [("doc_id", "i8"), ("shard", "u4"), ("position", "u4")]
        return np.dtype([*context, *location, ("nearest", "u2"), ("farthest", "u2")])

    def list_anchors(self, key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        """Count the anchors in each slice and bucket the counts by anchor hash."""
        slice_anchors = [np.zeros(0, _ANCHOR)]
        for _, data, windows in self._slices(
            *batches.flatten_bytes(_sort_documents(docs)["text"])
        ):
            hashes, counts = np.unique(
                self._anchors(data, windows)[2], return_counts=True
            )
            slice_anchors.append(
                make_records(_ANCHOR, hash=hashes, shard=key[0].as_py(), count=counts)
            )
        anchors = np.concatenate(slice_anchors)
        return pa.table(to_shuffle_blocks(anchors, anchors["hash"] % self.n_shards))

    def find_shared_anchors(self, parcels: pa.Table) -> pa.Table:
        """Return each shard's anchors that occur in multiple slices, flagging those too frequent for one bucket."""
        anchors, _ = from_shuffle_blocks(parcels["parcel"], _ANCHOR)
        anchor_ids, _ = pd.factorize(anchors["hash"])
        is_hot = np.bincount(anchor_ids, anchors["count"]) > self.hot_anchor_count
        shared = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
        shared_anchors = make_records(
            _SHARED_ANCHOR,
            hash=anchors["hash"][shared],
            is_hot=is_hot[anchor_ids[shared]],
        )
        return pa.table(to_shuffle_blocks(shared_anchors, anchors["shard"][shared]))

    def sort_shard(
        self, key: tuple[pa.Scalar, ...], docs: pa.Table, anchor_blocks: pa.Table
    ) -> pa.Table:
        """Find duplicates within each slice and emit its sorted suffixes at shared anchors to their buckets."""
        shard = key[0].as_py()
        docs = _sort_documents(docs)
        shared_anchors, _ = from_shuffle_blocks(anchor_blocks["parcel"], _SHARED_ANCHOR)
        shard_data, bounds = batches.flatten_bytes(docs["text"])
        doc_ids = docs["doc_id"].fill_null(2**63 - 1).to_numpy()
        blocks = [to_shuffle_blocks(np.zeros(0, _SPAN), np.zeros(0))]
        for offset, data, windows in self._slices(shard_data, bounds):
            suffix_array = build_suffix_array(data)
            is_duplicate = self._repeats_in_slice(data, suffix_array, windows)
            starts = offset + windows[is_duplicate]
            starts, ends = batches.merge_spans(starts, starts + self.min_bytes, bounds)
            # Blocks with a negative address pass through the merge step and are routed back to this shard.
            blocks.append(
                to_shuffle_blocks(
                    make_records(_SPAN, start=starts, end=ends),
                    np.full(len(starts), ~shard),
                )
            )

            suffixes, buckets = self._shared_suffixes(
                data, suffix_array, windows[~is_duplicate], shared_anchors
            )
            suffixes["position"] += offset
            suffixes["shard"] = shard
            suffixes["doc_id"] = doc_ids[
                np.searchsorted(bounds, suffixes["position"], "right") - 1
            ]
            blocks.append(to_shuffle_blocks(suffixes, buckets))
        return pa.Table.from_batches(blocks)

    def merge_shards(
        self, key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a bucket's sorted runs and yield duplicate spans, retaining only suffixes with a first occurrence."""
        retained = np.zeros(0, self.suffix_type)
        for batch in record_batches:
            if key[0].as_py() < 0:
                yield pa.record_batch(
                    {"address": ~batch["address"].to_numpy(), "parcel": batch["parcel"]}
                )
                continue
            for blocks in batches.iter_chunks(batch["parcel"], _MERGE_STEP_BYTES):
                incoming, bounds = from_shuffle_blocks(blocks, self.suffix_type)
                suffixes = np.concatenate([incoming, retained])
                suffixes = suffixes.take(
                    merge_runs(suffixes["ahead"], np.append(bounds, len(suffixes)))
                )
                is_duplicate = self._repeats_in_merge(suffixes)
                suffix_indices, edges = np.nonzero(
                    np.diff(is_duplicate, prepend=False, append=False)
                )
                anchors = suffixes["position"][suffix_indices[::2]]
                spans = make_records(
                    _SPAN,
                    start=anchors - edges[1::2] + 1,
                    end=anchors - edges[::2] + self.min_bytes,
                )
                yield to_shuffle_blocks(spans, suffixes["shard"][suffix_indices[::2]])
                retained = suffixes[
                    is_duplicate.sum(axis=1)
                    <= suffixes["farthest"] - suffixes["nearest"]
                ]

    def _slices(
        self, shard_data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the offset, bytes and window starts of each slice. Slices overlap so that every window fits in one."""
        for offset in range(0, len(shard_data), self.slice_bytes):
            starts = np.clip(bounds[:-1] - offset, 0, self.slice_bytes)
            ends = np.clip(
                bounds[1:] - offset - self.min_bytes + 1, starts, self.slice_bytes
            )
            windows = batches.concat_ranges(starts, ends - starts)
            if len(windows):
                yield offset, shard_data[
                    offset : offset + self.slice_bytes + self.min_bytes - 1
                ], windows

    def _anchors(
        self, data: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds of the runs of `windows` that share an anchor, and each anchor's position and hash."""
        hashes = data.astype(np.uint64)
        multipliers = splitmix64_mix(
            np.arange(1, self.anchor_bytes.bit_length(), dtype=np.uint64)
        ) | np.uint64(1)
        for level, multiplier in enumerate(multipliers):
            hashes = hashes[: -(1 << level)] * multiplier + hashes[1 << level :]
        hashes = splitmix64_mix(hashes)

        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        minimizers = minimizers[windows]
        bounds = run_bounds(minimizers)
        positions = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        return bounds, positions, hashes[positions]

    def _repeats_in_slice(
        self, data: np.ndarray, suffix_array: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that duplicate an earlier window in the slice."""
        matches_previous = np.append(
            build_lcp_array(data, suffix_array) >= self.min_bytes, False
        )
        match_indices = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        group_ids = np.cumsum(~matches_previous[match_indices])
        starts = suffix_array[match_indices]
        is_window, is_duplicate = np.zeros((2, len(data)), bool)
        is_window[windows] = True
        group_ids = group_ids[is_window[starts]]
        starts = starts[is_window[starts]]
        bounds = run_bounds(group_ids)
        is_duplicate[starts] = True
        is_duplicate[np.minimum.reduceat(starts, bounds[:-1])] = False
        return is_duplicate[windows]

    def _shared_suffixes(
        self,
        data: np.ndarray,
        suffix_array: np.ndarray,
        windows: np.ndarray,
        shared_anchors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted suffixes that must be compared with other slices, and the bucket of each suffix."""
        bounds, positions, hashes = self._anchors(data, windows)
        is_hot = pd.Index(hashes).isin(shared_anchors["hash"][shared_anchors["is_hot"]])
        cold_indices = np.flatnonzero(
            pd.Index(hashes).isin(shared_anchors["hash"]) & ~is_hot
        )

        # To avoid skew, shuffle a hot anchor's windows individually, spread over more buckets by full content hash.
        counts = np.diff(bounds)[is_hot]
        hot_windows = windows[batches.concat_ranges(bounds[:-1][is_hot], counts)]
        contents = sliding_window_view(data, self.min_bytes)[hot_windows].ravel()
        window_hashes = hash_words(
            batches.binary_array(
                contents, np.arange(len(hot_windows) + 1) * self.min_bytes
            )
        )

        n_hot_buckets = min(self.n_shards * self.reach, 2**31)
        buckets = np.concatenate(
            [hashes[cold_indices] % self.n_shards, window_hashes % n_hot_buckets]
        )
        first_starts = np.concatenate([windows[bounds[cold_indices]], hot_windows])
        last_starts = np.concatenate(
            [windows[bounds[cold_indices + 1] - 1], hot_windows]
        )
        positions = np.concatenate(
            [positions[cold_indices], np.repeat(positions[is_hot], counts)]
        )

        padded = np.pad(data, (self.reach, self.min_bytes))
        context = sliding_window_view(padded, self.reach + self.min_bytes)[positions]
        left_context = context[:, self.reach - 1 :: -1] * (
            np.arange(self.reach) < (positions - first_starts)[:, None]
        )
        suffixes = make_records(
            self.suffix_type,
            ahead=_as_strings(context[:, self.reach :]),
            behind=_as_strings(left_context),
            position=positions,
            nearest=positions - last_starts,
            farthest=positions - first_starts,
        )
        ranks = np.empty(len(suffix_array), np.int32)
        ranks[suffix_array] = np.arange(len(suffix_array), dtype=np.int32)
        sort_order = np.argsort(ranks[positions])
        return suffixes.take(sort_order), buckets[sort_order]

    def _repeats_in_merge(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of windows that duplicate an earlier one, indexed by merged suffix and distance before it.

        Two windows are equal if their bytes match both before the anchor and from the anchor onward.
        """
        corpus_order = np.lexsort(
            [suffixes[name] for name in ("position", "shard", "doc_id")]
        )
        left_order = np.argsort(suffixes["behind"])
        left_ranks = np.argsort(left_order)
        right_lcp = _adjacent_lcp_lengths(suffixes["ahead"])
        left_lcp = _adjacent_lcp_lengths(suffixes["behind"][left_order])
        min_distance = suffixes["nearest"][corpus_order]
        max_distance = suffixes["farthest"][corpus_order]
        is_duplicate = np.zeros((self.reach + 1, len(suffixes)), bool)
        for distance in range(self.reach + 1):
            active = corpus_order[
                (min_distance <= distance) & (distance <= max_distance)
            ]
            right_groups = np.cumsum(right_lcp < self.min_bytes - distance)[active]
            left_groups = np.cumsum(left_lcp < distance)[left_ranks[active]]
            is_duplicate[distance, active] = pd.Index(
                right_groups * (len(suffixes) + 1) + left_groups
            ).duplicated()
        return is_duplicate.T


def _remove_shard_spans(docs: pa.Table, parcels: pa.Table) -> pa.Table:
    docs = _sort_documents(docs)
    data, bounds = batches.flatten_bytes(docs["text"])
    spans, _ = from_shuffle_blocks(parcels["parcel"], _SPAN)
    starts, ends = batches.merge_spans(
        spans["start"].astype(np.int64), spans["end"].astype(np.int64), bounds
    )
    span_bounds = np.searchsorted(starts, bounds)
    doc_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed_spans": batches.build_struct_lists(
                span_bounds, start=starts - doc_offsets, end=ends - doc_offsets
            ),
            "kept": batches.remove_spans(data, bounds, starts, ends).cast(pa.binary()),
            "copies": docs["count"],
        }
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([(name, "ascending") for name in ("doc_id", "draw", "text")])


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(rows.tobytes(), f"S{rows.shape[1]}")


def _adjacent_lcp_lengths(strings: np.ndarray) -> np.ndarray:
    rows = np.frombuffer(strings.tobytes(), np.uint8).reshape(
        len(strings), strings.itemsize
    )
    is_mismatch = np.ones((len(rows), strings.itemsize + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1)
