"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand()`, the results are stable across repartitioning and task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Generate a pseudorandom 64-bit integer. Different salts give independent values for the same seed and key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(seed, salt, *key_cols), 12) + 0.5) / float(
        2**52
    )


def standard_normals(
    count: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Generate an array of `count` independent standard normal samples using the Box-Muller transform."""

    def sample_normal(_: Column, index: Column) -> Column:
        radius = F.sqrt(-2 * F.log(uniform(seed, f"{salt} radius", *key_cols, index)))
        return radius * F.cos(
            math.tau * uniform(seed, f"{salt} angle", *key_cols, index)
        )

    return F.transform(F.array_repeat(F.lit(0), count), sample_normal)


def random_split(
    fractions: Mapping[str, float], seed: int, *key_cols: Column | str
) -> Column:
    """Assign each row a split name, given a mapping of split names to row fractions."""
    if not math.isclose(sum(fractions.values()), 1) or min(fractions.values()) < 0:
        raise ValueError(
            f"Shares must not be negative and must sum to 1, not {dict(fractions)}"
        )
    sample = uniform(seed, "split", *key_cols)
    *names, last_name = fractions
    split_cases = (
        F.when(sample < bound, name)
        for name, bound in zip(names, accumulate(fractions.values()))
    )
    return F.coalesce(*split_cases, F.lit(last_name))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function used for executor-side sampling."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
