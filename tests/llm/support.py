"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def make_docs(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a documents DataFrame with up to three partitions. Non-tuple rows use their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "su", "te", "ré", "no", "vü")
):
    """Generate `n_words` space-separated words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sha256_hex(value):
    """Return the lowercase SHA-256 hex digest of bytes or a UTF-8 encoded string."""
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def assert_same_tuples(df, expected):
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual = Counter(tuple(row) for row in df.collect())
    expected = Counter(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
