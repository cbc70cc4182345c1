"""An FM-index (Ferragina and Manzini, 2000) over the symbols of one shard. Searches are vectorized across queries."""

import numpy as np

from moodreel.llm.batches import lengths_to_bounds, run_bounds
from moodreel.llm.suffix_array import build_suffix_array

SAMPLE_STEP = 16


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence that answers rank queries with one bit vector rank per level.

    The nodes of each level are concatenated into one bit vector, all left children first, so no pointers are needed.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        starts = run_bounds(symbols)[:-1]
        self._leaf_starts = np.zeros(int(symbols.max()) + 1, np.int64)
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must be present in the sequence."""
        for level, bits in enumerate(self._levels):
            positions = _descend(bits, positions, symbols >> level & 1 != 0)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            goes_right = bits.at(positions)
            symbols += goes_right * (1 << level)
            positions = _descend(bits, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """Finds patterns in a sequence of positive symbols using only its Burrows-Wheeler transform."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._counts = np.append(np.bincount(text), 0)
        self._first_rows = lengths_to_bounds(self._counts)
        is_sampled = suffix_array.astype(np.int32) % sample_step == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern, using backward search.

        `patterns` has one zero-padded pattern per row.
        """
        lows = np.zeros(len(patterns), np.int64)
        highs = np.full(len(patterns), self._first_rows[-1])
        highs[(self._counts.take(patterns, mode="clip") == 0).any(axis=1)] = 0
        for column in patterns.T[::-1]:
            active = np.flatnonzero((column > 0) & (lows < highs))
            symbols = column[active]
            for rows in (lows, highs):
                rows[active] = self._first_rows[symbols] + self._preceding.rank(
                    symbols, rows[active]
                )
        return lows, highs - lows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            active = active[~is_sampled]
            steps = steps + 1
        return positions


def _descend(
    bits: BitVector, positions: np.ndarray, goes_right: np.ndarray
) -> np.ndarray:
    ones = bits.rank(positions)
    return np.where(goes_right, bits.n_zeros + ones, positions - ones)
