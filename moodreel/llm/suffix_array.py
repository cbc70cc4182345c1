"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs of suffixes."""

from itertools import pairwise

import numpy as np

# Two ranks and a position are packed into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 1

_WORDS_PER_STEP = 2**16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first `depth` symbols form a group and share a rank. Each round sorts only the groups
    with multiple members, by the rank of the suffix `depth` symbols later, which doubles the depth.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"A suffix array holds at most {MAX_SYMBOLS} symbols, not {size}"
        )
    bits = size.bit_length()
    keys, depth = _pack_leading_symbols(symbols, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = starts = np.arange(size)
    while len(slots):
        keys <<= bits
        keys |= starts
        keys.sort()
        starts = keys & (1 << bits) - 1
        keys >>= bits
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        suffix_array[slots] = starts
        ranks[starts] = group_ranks.astype(np.int32)

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, starts = slots[tied], starts[tied]
        keys = group_ranks[tied] << bits | ranks[starts + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, following Kasai et al. (2001).

    Suffixes are processed in text order. When a suffix and its predecessor both continue the previous pair, their
    LCP is one byte shorter than that pair's. Only the remaining pairs are compared, in a vectorized batch.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (np.diff(predecessors) != 1) | (
        data[:-1] != data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def merge_runs(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return indices that sort `keys`, merging the sorted runs delimited by `bounds` pairwise by binary search."""
    runs = [np.arange(start, end) for start, end in pairwise(bounds)]
    while len(runs) > 1:
        merged = [
            np.insert(left, np.searchsorted(keys[left], keys[right], "right"), right)
            for left, right in zip(runs[::2], runs[1::2])
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]


def _pack_leading_symbols(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit in `bits`. Return the integer keys and symbols per key."""
    codes = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    base = max(int(codes[-1]) + 1, 2)
    digits = codes[symbols]
    keys, depth = digits.copy(), 1
    while base ** (depth + 1) <= 1 << bits:
        keys *= base
        keys[:-depth] += digits[depth:]
        depth += 1
    return keys, depth


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8-byte words in longer strides as fewer pairs remain."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_equal_bytes(words[left] ^ words[right])
    active = np.flatnonzero(lengths == 8)
    n_compared = 8
    while len(active):
        offsets = n_compared + 8 * np.arange(
            np.clip(_WORDS_PER_STEP // len(active), 1, n_compared // 8)
        )
        xor_words = words.take(left[active, None] + offsets, mode="clip")
        xor_words ^= words.take(right[active, None] + offsets, mode="clip")
        n_equal = _count_equal_bytes(xor_words)
        n_equal[:, 1:] *= np.logical_and.accumulate(n_equal[:, :-1] == 8, axis=1)
        n_matched = n_compared + n_equal.sum(axis=1)
        lengths[active] = n_matched
        n_compared += 8 * len(offsets)
        active = active[(n_matched == n_compared) & (n_compared < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _count_equal_bytes(xor_words: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(~xor_words & xor_words - np.uint64(1)) >> 3).astype(
        np.int64
    )
