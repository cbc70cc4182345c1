"""Character-level text operators: alphabets, sliding windows and next-character statistics.

A character is one Unicode code point. Input documents have a key column and a `text` column.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodreel.functions.randomness import random_split, uniform
from moodreel.functions.text import find_all
from moodreel.operators.lookups import TokenLookup, join_lookup
from moodreel.operators.ordering import order_groups
from moodreel.sources.scratch import materialize

WINDOW_LENGTH = 40
WINDOW_STEP = 5
WINDOW_SPLITS = {"train": 0.2, "test": 0.2, "unused": 0.6}
TEMPERATURE = 0.5

# Texts are split into overlapping chunks before windowing. `substring` scans from the start of a string, so text
# chunks are very short. Encoded chunks are stored, so they are long enough to make the overlap overhead negligible.
_WINDOWS_PER_TEXT_CHUNK = 8
_WINDOWS_PER_ENCODED_CHUNK = 64


def concatenate_texts(documents: DataFrame, key: str) -> DataFrame:
    """Return each non-null text's `piece` and `start_offset` in a space-separated concatenation ordered by `key`.

    The full string is never built, and the running sum only processes text lengths.
    """
    non_null_docs = documents.filter(F.col("text").isNotNull())
    text_lengths = materialize(
        non_null_docs.select(key, F.length("text").alias("n")), "lengths"
    )
    prepared_lengths, ordering = order_groups(text_lengths, [], [key])
    offsets = ordering.sum_before(
        prepared_lengths, "text_start", F.col("n") + 1
    ).select(key, "text_start")
    is_first = F.col("text_start") == 0
    return non_null_docs.join(offsets, key).select(
        key,
        F.when(is_first, 0).otherwise(F.col("text_start") - 1).alias("start_offset"),
        F.when(is_first, F.col("text"))
        .otherwise(F.concat(F.lit(" "), "text"))
        .alias("piece"),
    )


def fit_alphabet(documents: DataFrame) -> DataFrame:
    """Return `(char_id, symbol, code_point)` for each distinct character, indexed from 0 in code-point order."""
    # Deduplicating with a set per task is several times faster than exploding to one row per character.
    symbols = (
        documents.select("text")
        .mapInArrow(_distinct_symbols, "symbol string")
        .distinct()
    )
    # The unpartitioned window is safe because the row count is bounded by the number of Unicode code points.
    char_id = F.row_number().over(Window.orderBy("symbol")) - 1
    return symbols.select(
        char_id.alias("char_id"), "symbol", F.ascii("symbol").alias("code_point")
    )


def build_sliding_windows(
    documents: DataFrame, key: str, length: int = WINDOW_LENGTH, step: int = WINDOW_STEP
) -> DataFrame:
    """Return `(key, start_offset, window_text, next_char)` every `step` characters, where a next character exists."""
    chunks = _split_into_chunks(documents, key, length, step, _WINDOWS_PER_TEXT_CHUNK)
    return _explode_window_starts(chunks, F.length("piece"), length, step).select(
        key,
        "start_offset",
        F.substring("piece", F.col("start") + 1, length).alias("window_text"),
        F.substring("piece", F.col("start") + length + 1, 1).alias("next_char"),
    )


def build_context_windows(
    documents: DataFrame,
    key: str,
    context_length: int,
    window_length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Build sliding windows, keeping only the last `context_length` characters of each as `context`."""
    # Equivalent to dropping the text's leading characters and building shorter windows.
    shifted = documents.withColumn(
        "text", F.substr("text", F.lit(window_length - context_length + 1))
    )
    return build_sliding_windows(shifted, key, context_length).withColumnRenamed(
        "window_text", "context"
    )


def encode_chunks(documents: DataFrame, key: str, alphabet: DataFrame) -> DataFrame:
    """Encode texts as character ID chunks, `(key, piece_offset, ids)`: the compact input to `build_encoded_windows`."""
    chunks = _split_into_chunks(
        documents, key, WINDOW_LENGTH, WINDOW_STEP, _WINDOWS_PER_ENCODED_CHUNK
    )
    char_id_lookup = TokenLookup(alphabet.select("symbol", "char_id"))
    return char_id_lookup.translate(
        chunks, [key, "piece_offset"], F.split("piece", ""), "ids"
    ).drop("piece")


def build_encoded_windows(chunks: DataFrame, key: str) -> DataFrame:
    """Expand encoded chunks into `(key, start_offset, input_ids, target_id)`, matching `build_sliding_windows`."""
    return _explode_window_starts(
        chunks, F.size("ids"), WINDOW_LENGTH, WINDOW_STEP
    ).select(
        key,
        "start_offset",
        F.slice("ids", F.col("start") + 1, WINDOW_LENGTH).alias("input_ids"),
        F.get("ids", F.col("start") + WINDOW_LENGTH).alias("target_id"),
    )


def with_one_hot(encoded_windows: DataFrame, alphabet_size: int) -> DataFrame:
    """Add dense one-hot encodings of each window: the Boolean matrix `inputs` and the Boolean vector `target`."""

    def one_hot(char_id: Column) -> Column:
        return F.array_insert(
            F.array_repeat(F.lit(False), alphabet_size - 1), char_id + 1, True
        )

    return encoded_windows.withColumns(
        {
            "inputs": F.transform("input_ids", one_hot),
            "target": one_hot(F.col("target_id")),
        }
    )


def with_window_split(
    windows: DataFrame,
    key: str,
    seed: int = 0,
    train_fraction: float = WINDOW_SPLITS["train"],
) -> DataFrame:
    """Add a random `split` based on each window's key and offset. The test set is independent of `train_fraction`."""
    test_fraction = WINDOW_SPLITS["test"]
    fractions = {
        "test": test_fraction,
        "train": train_fraction,
        "unused": 1 - (test_fraction + train_fraction),
    }
    return windows.withColumn(
        "split", random_split(fractions, seed, key, "start_offset")
    )


def compute_next_char_distribution(
    windows: DataFrame, temperature: float = TEMPERATURE
) -> DataFrame:
    """Compute `n_windows`, `probability` and its temperature-scaled form `tempered` per `context` and `next_char`."""
    # After aggregation, each window partition has at most one row per character in the alphabet.
    by_context = Window.partitionBy("context")
    return (
        windows.groupBy("context", "next_char")
        .agg(F.count("*").alias("n_windows"))
        .withColumn(
            "probability", F.col("n_windows") / F.sum("n_windows").over(by_context)
        )
        .withColumn(
            "tempered",
            F.pow(
                F.col("n_windows") / F.max("n_windows").over(by_context),
                1 / temperature,
            ),
        )
        .withColumn("tempered", F.col("tempered") / F.sum("tempered").over(by_context))
    )


def sample_from_char_distribution(
    windows: DataFrame, key: str, distribution: DataFrame, seed: int = 0
) -> DataFrame:
    """Add `drawn_char`, sampled independently and reproducibly from each context's temperature-scaled distribution."""
    by_probability_desc = Window.partitionBy("context").orderBy(
        F.desc("tempered"), "next_char"
    )
    lower_bound = F.zeroifnull(
        F.sum("tempered").over(
            by_probability_desc.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    choices = F.sort_array(F.collect_list(F.struct("lower_bound", "next_char")))
    cdf_by_context = (
        distribution.withColumn("lower_bound", lower_bound)
        .groupBy("context")
        .agg(
            choices["lower_bound"].alias("lower_bounds"),
            choices["next_char"].alias("choices"),
        )
    )
    cdf_by_context = materialize(cdf_by_context, "choices")
    max_choices = cdf_by_context.agg(F.max(F.size("choices"))).first()[0] or 1

    # Unroll the binary search into column expressions, because a lambda would disable whole-stage codegen.
    initial_state = {
        "draw": uniform(seed, "next character", key, "start_offset"),
        "choice": F.lit(0),
    }
    sampled = join_lookup(windows, cdf_by_context, ["context"]).withColumns(
        initial_state
    )
    for power in reversed(range((max_choices - 1).bit_length())):
        candidate_index = F.col("choice") + 2**power
        should_advance = F.get("lower_bounds", candidate_index) <= F.col("draw")
        sampled = sampled.withColumn(
            "choice", F.when(should_advance, candidate_index).otherwise(F.col("choice"))
        )
    return sampled.select(
        *windows.columns, F.get("choices", "choice").alias("drawn_char")
    )


def _distinct_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols: set[str] = set()
    for batch in batches:
        symbols.update(*batch["text"].drop_null().to_pylist())
    yield pa.record_batch({"symbol": pa.array(symbols, pa.string())})


def _split_into_chunks(
    documents: DataFrame, key: str, length: int, step: int, windows_per_chunk: int
) -> DataFrame:
    # Each chunk overlaps the next by enough to include its last window and the following character.
    stride = windows_per_chunk * step
    chunk_pattern = (
        rf"(?s)\G(?=(.{{{length + 1},{stride - step + length + 1}}})).{{1,{stride}}}"
    )
    chunks = documents.select(
        key,
        F.posexplode(find_all(F.col("text"), chunk_pattern, 1)).alias(
            "piece_no", "piece"
        ),
    )
    return chunks.select(
        key, (F.col("piece_no") * stride).alias("piece_offset"), "piece"
    )


def _explode_window_starts(
    chunks: DataFrame, chunk_length: Column, length: int, step: int
) -> DataFrame:
    """Return one row per window, with its `start` in the chunk and its `start_offset` in the text."""
    starts = chunks.withColumn(
        "start", F.explode(F.sequence(F.lit(0), chunk_length - length - 1, F.lit(step)))
    )
    return starts.withColumn("start_offset", F.col("piece_offset") + F.col("start"))
