"""Smoothed character n-grams as sparse arrays: the form in which tasks use the counts.

Each context's counts are blended with the distribution of the next shorter one by absolute discounting, and those of
the empty context with a uniform one. So every character keeps a probability above zero, and an unseen context falls
back on the longest known one. Memory follows the number of n-grams, whatever the size of the alphabet.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DISCOUNT = 0.85

# Rows of counts are turned into ids this many at a time, because ids take far more room than the finished arrays.
_ROW_BATCH_SIZE = 2**14
# Likewise for the ids that are turned back into text.
_ID_BATCH_SIZE = 2**17


class _NgramLevel(NamedTuple):
    """The contexts of one length and their n-grams, each sorted by key."""

    context_keys: np.ndarray
    shorter: np.ndarray
    backoff: np.ndarray
    best_id: np.ndarray
    peak: np.ndarray
    gram_keys: np.ndarray
    kept: np.ndarray
    probability: np.ndarray


class NGrams:
    """Built from an ascending alphabet and `(context, next_char, n)` rows that include every ending of a context."""

    def __init__(self, code_points: np.ndarray, counts: pa.Table | None = None):
        self._code_points = code_points
        self._base = len(code_points) + 1
        self._uniform = 1 / max(len(code_points), 1)
        self._levels: list[_NgramLevel] = []
        self._tempered: dict[float, list[tuple]] = {}
        if counts is not None:
            for length in sorted(
                pc.utf8_length(counts["context"]).unique().to_pylist()
            ):
                self._levels.append(self._next_level(counts, length))

    def to_arrays(
        self, temperatures: Sequence[float] = ()
    ) -> tuple[np.ndarray, list[tuple], dict]:
        """What it takes to predict, and to sample at `temperatures`. A task can unpickle it without this package."""
        levels = [
            tuple(level._replace(shorter=None, peak=None, kept=None))
            for level in self._levels
        ]
        return (
            self._code_points,
            levels,
            {temperature: self._temper(temperature) for temperature in temperatures},
        )

    @classmethod
    def from_arrays(
        cls, code_points: np.ndarray, levels: list[tuple], tempered: dict
    ) -> "NGrams":
        """The model of `to_arrays`. Nothing is computed or copied."""
        grams = cls(code_points)
        grams._levels, grams._tempered = [
            _NgramLevel(*level) for level in levels
        ], tempered
        return grams

    def encode(self, texts: pa.Array, length: int) -> np.ndarray:
        """The ids of each text's last `length` characters. Unknown and missing ones get the alphabet's size."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
            0
        ].as_py()
        codes = np.append(np.frombuffer(joined.encode("utf-32-le"), "<i4"), -1)
        sizes = pc.utf8_length(texts).to_numpy()[:, None]
        from_end = np.arange(length, 0, -1)
        ids = _find_key_indices(
            self._code_points,
            codes[np.where(from_end <= sizes, sizes.cumsum(axis=0) - from_end, -1)],
        )
        return ids % self._base

    def decode(self, ids: np.ndarray) -> list[str]:
        """One text per row of ids."""
        texts, length = [], ids.shape[1]
        for part in np.array_split(ids, ids.size // _ID_BATCH_SIZE + 1):
            joined = self._code_points[part].astype("<i4").tobytes().decode("utf-32-le")
            texts += (
                joined[row * length : (row + 1) * length] for row in range(len(part))
            )
        return texts

    def probabilities(self, ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """The probability that each of `next_ids` follows its row of `ids`; 0 for one outside the alphabet."""
        found = np.where(next_ids < len(self._code_points), self._uniform, 0)
        for level, rows, contexts in self._matches(ids):
            grams = _find_key_indices(
                level.gram_keys, contexts * self._base + next_ids[rows]
            )
            found[rows] = np.where(
                grams >= 0,
                level.probability[grams],
                level.backoff[contexts] * found[rows],
            )
        return found

    def likeliest(self, ids: np.ndarray) -> np.ndarray:
        """The id that most probably follows each row."""
        best = np.zeros(len(ids), np.int64)
        for level, rows, contexts in self._matches(ids):
            best[rows] = level.best_id[contexts]
        return best

    def sampler(
        self, temperature: float
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function from rows of ids, and a uniform draw for each, to next ids at this temperature.

        Raised to a power, a context's distribution is still a multiple of the shorter context's plus something for
        each of its own n-grams. A draw either falls on one of those, or is stretched and passed to the shorter one.
        """
        tables = self._tempered.get(temperature) or self._temper(temperature)

        def sample(ids: np.ndarray, draws: np.ndarray) -> np.ndarray:
            chosen = np.full(len(ids), -1)
            draws = draws.copy()
            for (level, rows, contexts), (passed, firsts, bounds) in reversed(
                list(zip(self._matches(ids), tables))
            ):
                is_open = chosen[rows] < 0
                is_own = draws[rows] >= passed[contexts]
                draws[rows[is_open & ~is_own]] /= passed[contexts[is_open & ~is_own]]
                rows = rows[is_open & is_own]
                contexts = contexts[is_open & is_own]
                grams = np.searchsorted(
                    bounds,
                    bounds[firsts[contexts]] + (draws[rows] - passed[contexts]),
                    "right",
                )
                chosen[rows] = (
                    level.gram_keys[np.minimum(grams, firsts[contexts + 1]) - 1]
                    % self._base
                )
            return np.where(
                chosen < 0,
                np.minimum(draws // self._uniform, self._base - 2).astype(np.int64),
                chosen,
            )

        return sample

    def _temper(self, temperature: float) -> list[tuple[np.ndarray, ...]]:
        """For each length: the share that each context passes on, its first n-gram, and the n-grams' running shares."""
        power = 1 / temperature
        peaks = np.array([self._uniform])
        totals = np.array([1 / self._uniform])
        tables = []
        for level in self._levels:
            owners = level.gram_keys // self._base
            blended = level.probability / level.peak[owners]
            kept = level.kept / level.peak[owners]
            extra = blended**power - (blended - kept) ** power
            passed = (
                level.backoff * peaks[level.shorter] / level.peak
            ) ** power * totals[level.shorter]
            peaks = level.peak
            totals = np.bincount(owners, extra) + passed
            firsts = np.searchsorted(owners, np.arange(len(peaks) + 1))
            tables.append(
                (
                    passed / totals,
                    firsts,
                    np.append(0, np.cumsum(extra / totals[owners])),
                )
            )
        return tables

    def _matches(
        self, ids: np.ndarray
    ) -> list[tuple[_NgramLevel, np.ndarray, np.ndarray]]:
        """For each length: the level, the rows that end in one of its contexts, and which context that is."""
        rows = np.arange(len(ids))
        contexts = np.zeros(len(ids), np.int64)
        found = []
        for length, level in enumerate(self._levels[: ids.shape[1] + 1]):
            if length:
                contexts = _find_key_indices(
                    level.context_keys, contexts * self._base + ids[rows, -length]
                )
                rows = rows[contexts >= 0]
                contexts = contexts[contexts >= 0]
            found.append((level, rows, contexts))
        return found

    def _numbered(
        self, counts: pa.Table, length: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """In parts, for the n-grams of one length: context key, next id, count, and probability by shorter contexts."""
        for batch in counts.to_batches(_ROW_BATCH_SIZE):
            rows = batch.filter(pc.equal(pc.utf8_length(batch["context"]), length))
            if rows.num_rows:
                ids = self.encode(rows["context"], length)
                next_ids = self.encode(rows["next_char"], 1)[:, 0]
                keys = (
                    self._matches(ids)[-1][2] * self._base + ids[:, 0]
                    if self._levels
                    else np.zeros_like(next_ids)
                )
                yield keys, next_ids, rows["n"].to_numpy(), self.probabilities(
                    ids, next_ids
                )

    def _next_level(self, rows: pa.Table, length: int) -> _NgramLevel:
        keys, next_ids, counts, by_shorter = map(
            np.concatenate, zip(*self._numbered(rows, length))
        )
        context_keys, owners = np.unique(keys, return_inverse=True)
        gram_keys, order = np.unique(owners * self._base + next_ids, return_index=True)
        owners = owners[order]
        next_ids = next_ids[order]
        counts = counts[order]
        shorter = context_keys // self._base
        totals = np.bincount(owners, counts)
        kept = (counts - DISCOUNT) / totals[owners]
        backoff = DISCOUNT * np.bincount(owners) / totals
        probability = kept + backoff[owners] * by_shorter[order]

        best = np.lexsort((-probability, owners))[
            np.searchsorted(owners, np.arange(len(context_keys)))
        ]
        best_id, peak = next_ids[best], probability[best]
        if self._levels:
            inherited = backoff * self._levels[-1].peak[shorter]
            best_id = np.where(
                inherited > peak, self._levels[-1].best_id[shorter], best_id
            )
            peak = np.maximum(inherited, peak)
        return _NgramLevel(
            context_keys, shorter, backoff, best_id, peak, gram_keys, kept, probability
        )


def _find_key_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among the sorted keys, or -1."""
    if not len(keys):
        return np.full(wanted.shape, -1)
    places = np.searchsorted(keys, wanted)
    return np.where(keys.take(places, mode="clip") == wanted, places, -1)
