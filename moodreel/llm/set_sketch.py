"""SetSketch (Ertl, 2021): registers that are mergeable like HyperLogLog's and locality-sensitive like MinHash's.

For each register, every element is hashed to an exponentially distributed value, and the register stores the minimum,
quantized to a power of BASE. The probability that two sets match in a register approximates their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np

from moodreel.functions.randomness import splitmix64_mix

# The paper's setting for two-byte registers, which covers sets of one to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")

_ELEMENTS_PER_STEP = 512
_BISECTIONS = 14


def sketch_sets(hashes: np.ndarray, bounds: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute registers for each set of well-mixed 64-bit `hashes` delimited by `bounds`. Empty sets get all zeros."""
    # Multiplying by an odd number permutes the odd numbers, giving a different permutation per register.
    multipliers = splitmix64_mix(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    elements = (hashes.astype(np.uint32) | np.uint32(1))[:, None]
    min_hashes = np.full((len(bounds) - 1, n_registers), 2**32 - 1, np.uint32)
    for row, (set_start, end) in zip(min_hashes, pairwise(bounds.tolist())):
        for start in range(set_start, end, _ELEMENTS_PER_STEP):
            np.minimum(
                row,
                (
                    elements[start : min(start + _ELEMENTS_PER_STEP, end)] * multipliers
                ).min(axis=0),
                out=row,
            )
    # The uniform-to-exponential transform is monotonic, so it only needs to be applied to the minimum.
    samples = -np.log1p(min_hashes / -(2.0**32)) / RATE
    return np.clip(np.floor(1 - np.log(samples) / np.log(BASE)), 0, 2**16 - 1).astype(
        REGISTER_TYPE
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the registers of the union of two sets."""
    return np.maximum(left, right)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the number of distinct elements for each row of registers."""
    return (1 - 1 / BASE) / (
        RATE * np.log(BASE) * np.mean(BASE ** -registers.astype(np.float64), axis=-1)
    )


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood Jaccard similarity of non-empty sets, given their registers and sizes.

    The likelihood is concave, so this bisects on its slope. The estimate is at most the ratio of the sizes.
    """
    stats = _compare_registers(left, right, left_size, right_size)
    low = 0.0
    high = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        is_increasing = _log_likelihood_slope(middle, *stats) > 0
        low = np.where(is_increasing, middle, low)
        high = np.where(is_increasing, high, middle)
    return high


def exceeds_similarity(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Check whether `estimate_similarity` would exceed `threshold`, using the slope of the likelihood at that point."""
    is_feasible = np.minimum(left_size, right_size) > threshold * np.maximum(
        left_size, right_size
    )
    return is_feasible & (
        _log_likelihood_slope(
            threshold * is_feasible,
            *_compare_registers(left, right, left_size, right_size)
        )
        > 0
    )


def _compare_registers(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple:
    masks = left > right, left < right
    n_above, n_below = (
        np.bitwise_count(np.packbits(mask, axis=-1)).sum(axis=-1) for mask in masks
    )
    return (
        n_above,
        n_below,
        left.shape[-1] - n_above - n_below,
        left_size / (left_size + right_size),
    )


def _log_likelihood_slope(
    similarity: np.ndarray,
    n_above: np.ndarray,
    n_below: np.ndarray,
    n_equal: np.ndarray,
    left_frac: np.ndarray,
):
    """Return a positive multiple of the log-likelihood derivative for the given register comparison counts."""
    log_args = [
        1 - (u - v * similarity) * (1 - 1 / BASE)
        for u, v in ((left_frac, 1 - left_frac), (1 - left_frac, left_frac))
    ]
    p_above, p_below = (-np.log(log_arg) / np.log(BASE) for log_arg in log_args)
    equal_term = n_equal / (1 - p_above - p_below)
    return (equal_term - n_above / p_above) / log_args[0] + (
        equal_term - n_below / p_below
    ) / log_args[1]
