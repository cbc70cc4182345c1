"""Compression-based text fingerprints, following the Lempel-Ziv Jaccard distance of Raff and Nicholas.

Each text is parsed into its LZ78 dictionary phrases, and its fingerprint is a bottom-k sketch of the phrase hashes.
Texts that would compress well together have many phrases in common. Both steps are computed per row.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodreel.functions.randomness import splitmix64_mix
from moodreel.llm.batches import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    iter_chunks,
    concat_ranges,
    run_bounds,
)

SIGNATURE_SIZE = 256

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**18


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 32-bit phrase hashes of the full text, in ascending order as little-endian binary.

    The result depends only on the text, so identical texts and duplicate rows get the same fingerprint. Null and
    empty texts get an empty fingerprint. The LZ78 dictionary is never reset, regardless of text length.
    """

    @F.arrow_udf("binary")
    def phrase_signature(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signatures(chunk, size)
                for chunk in iter_chunks(texts, _CHUNK_BYTES)
            ]
        )

    return phrase_signature(F.coalesce(text.cast("binary"), F.lit(b"")))


def estimate_similarity(
    first: Column, second: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of the given `size`.

    Two empty texts have similarity 1. A null fingerprint is treated as empty.
    """

    @F.arrow_udf("double")
    def jaccard_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _estimate_jaccard(left + right, size)
                for left, right in zip(left_batch.to_pylist(), right_batch.to_pylist())
            ]
        )

    return jaccard_similarity(
        F.coalesce(first, F.lit(b"")), F.coalesce(second, F.lit(b""))
    )


def find_phrase_ends(text: bytes, offset: int = 0) -> list[int]:
    """Return the end position of each LZ78 phrase, shifted by `offset`.

    Each phrase is the shortest string not yet in the dictionary, except that the last may repeat an earlier one.
    """
    ends = []
    node = root = {}
    for end, byte in enumerate(text, offset + 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = root
            ends.append(end)
    if node is not root:
        ends.append(offset + len(text))
    return ends


def _compute_signatures(texts: pa.Array, size: int) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    phrase_bounds = [0]
    for start, end in pairwise(bounds.tolist()):
        phrase_bounds += find_phrase_ends(data[start:end].tobytes(), start)
    phrase_bounds = np.fromiter(phrase_bounds, np.int64, len(phrase_bounds))

    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)
    key_prefixes = np.repeat(
        row_prefixes[:-1], np.diff(np.searchsorted(phrase_bounds, bounds))
    )
    keys = np.sort(key_prefixes | _hash_phrases(data, phrase_bounds) >> np.uint64(32))
    keys = keys[run_bounds(keys)[:-1]]
    row_starts = np.searchsorted(keys, row_prefixes)
    counts = np.minimum(np.diff(row_starts), size)
    return binary_array(
        keys[concat_ranges(row_starts[:-1], counts)].astype("<u4"),
        lengths_to_bounds(counts),
    ).cast(pa.binary())


def _hash_phrases(data: np.ndarray, phrase_bounds: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the bytes between each pair of consecutive phrase boundaries."""
    lengths = np.diff(phrase_bounds)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE, np.uint64))
    steps = np.ones(len(data), np.int64)
    steps[:1] = 0
    steps[phrase_bounds[1:-1]] -= lengths[:-1]
    prefix_sums = np.cumsum(powers[np.cumsum(steps)] * (data + np.uint64(1)))
    return splitmix64_mix(
        np.diff(prefix_sums[phrase_bounds[1:] - 1], prepend=np.uint64(0))
    )


def _estimate_jaccard(signatures: bytes, size: int) -> float:
    """Given two concatenated signatures, return the fraction of the `size` smallest distinct hashes found in both."""
    counts = np.diff(run_bounds(np.sort(np.frombuffer(signatures, "<u4")))[: size + 1])
    return np.count_nonzero(counts == 2) / len(counts) if signatures else 1.0
