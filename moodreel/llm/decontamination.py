"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index per shard of its input words, runs a backward search for every benchmark phrase,
locates the matches and merges them into spans. The documents are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import let
from moodreel.llm import batches
from moodreel.llm.batches import concat_ranges, sanitize_text, with_computed_columns
from moodreel.llm.expressions import replace_spans
from moodreel.llm.fm_index import FMIndex
from moodreel.llm.words import Words, to_code_point_spans, split_at_bytes
from moodreel.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_WORDS = 2**19
BLOCK_BYTES = 4 * 2**20

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CONTAMINATION_SCHEMA = """
    n_words bigint, item_ids array<string>,
    hit_spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>
"""
_TEXT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans of each `text` that match a word window from `benchmark_df` (`item_id`, `text`).

    Words are split on ASCII punctuation, whitespace and control characters, with only A to Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Adds `n_words`, `n_hit`, the
    merged `hit_spans` as word and code point offsets, and the matched `item_ids` as sorted strings.

    The benchmark is measured and broadcast in blocks of about `block_bytes`, each costing one pass over the documents.

    Rows are processed independently, including duplicates, and texts are never truncated. Null and empty texts have no
    words. Benchmark rows sharing an id count as one item; items with a null id still match but are omitted from
    `item_ids`. Existing columns with the output names are replaced. An empty benchmark matches nothing, and empty
    input returns no rows.
    """
    blocks = _iter_benchmark_blocks(benchmark_df, block_bytes)
    hits_df = _search_block(
        docs_df.select(F.struct("*").alias("doc")),
        next(blocks),
        window_words,
        shard_words,
    )
    for block in blocks:
        prev_df = materialize(
            hits_df.select("doc", F.struct("item_ids", "hit_spans").alias("earlier")),
            "contamination",
        )
        hits_df = _search_block(prev_df, block, window_words, shard_words).withColumns(
            {
                "item_ids": F.array_union("earlier.item_ids", "item_ids"),
                "hit_spans": _merge_spans(F.concat("earlier.hit_spans", "hit_spans")),
            }
        )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    new_cols = {
        "n_words": F.col("n_words"),
        "n_hit": n_hit,
        "hit_spans": F.col("hit_spans"),
    }
    new_cols["item_ids"] = F.sort_array("item_ids")
    passthrough_cols = [
        F.col("doc")[name].alias(name) for name in docs_df.drop(*new_cols).columns
    ]
    return hits_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def redact_contamination(hits_df: DataFrame, replacement: str = "") -> DataFrame:
    """Replace the `hit_spans` in `text` with `replacement`. Texts without hits, including nulls, are unchanged."""
    return hits_df.withColumn(
        "text", replace_spans(F.col("text"), F.col("hit_spans"), replacement)
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()


def _search_block(
    df: DataFrame, items: pa.Table, window_words: int, shard_words: int
) -> DataFrame:
    windows_bc = df.sparkSession.sparkContext.broadcast(
        _build_windows(items, window_words)
    )
    text = sanitize_text("doc.text")
    return with_computed_columns(
        df,
        text,
        lambda texts: _find_hits(texts, windows_bc.value, shard_words),
        _CONTAMINATION_SCHEMA,
    )


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Build the distinct windows as rows of word ids padded with -1, and map each window to its benchmark items."""
    words = split_at_bytes(items["text"], SEPARATORS)
    word_counts = np.diff(words.bounds)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    item_indices = np.repeat(np.arange(len(word_counts)), window_counts)
    positions = concat_ranges(words.bounds[:-1], window_counts)[:, None] + np.arange(
        window_words
    )
    phrases = np.where(
        positions < words.bounds[item_indices + 1, None],
        words.ids.take(positions, mode="clip"),
        -1,
    )
    phrases, phrase_ids = np.unique(phrases, axis=0, return_inverse=True)

    item_ids = items["item_id"].combine_chunks().dictionary_encode()
    postings = np.unique(
        np.column_stack(
            [phrase_ids, item_ids.indices.fill_null(-1).to_numpy()[item_indices]]
        ),
        axis=0,
    )
    postings = postings[postings[:, 1] >= 0]
    return {
        "vocabulary": words.distinct,
        "phrases": phrases,
        "item_bounds": np.searchsorted(postings[:, 0], np.arange(len(phrases) + 1)),
        "items": postings[:, 1],
        "item_ids": item_ids.dictionary,
    }


def _find_hits(texts: pa.Array, windows: dict, shard_words: int) -> list[pa.Array]:
    words = split_at_bytes(texts, SEPARATORS)
    phrase_ids, doc_indices, starts = _find_occurrences(words, windows, shard_words)

    starts, ends = batches.merge_spans(
        starts, starts + (windows["phrases"] >= 0).sum(axis=1)[phrase_ids], words.bounds
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    doc_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
    char_starts, char_ends = to_code_point_spans(
        *batches.flatten_bytes(texts), words.starts[starts], words.ends[ends - 1]
    )
    spans = batches.build_struct_lists(
        span_offsets,
        first_word=starts - doc_starts,
        end_word=ends - doc_starts,
        start=char_starts,
        end=char_ends,
    )

    doc_indices, phrase_ids = np.divmod(
        np.unique(doc_indices << 32 | phrase_ids), 2**32
    )
    item_counts = np.diff(windows["item_bounds"])[phrase_ids]
    item_indices = windows["items"][
        concat_ranges(windows["item_bounds"][phrase_ids], item_counts)
    ]
    doc_indices, item_indices = np.divmod(
        np.unique(np.repeat(doc_indices, item_counts) << 32 | item_indices), 2**32
    )
    item_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    item_ids = pa.ListArray.from_arrays(
        item_offsets, windows["item_ids"].take(item_indices)
    )
    return [pa.array(np.diff(words.bounds)), item_ids, spans]


def _find_occurrences(
    words: Words, windows: dict, shard_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase id, document index and starting word offset of every match."""
    symbols = np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _TEXT_END)
    batch_word_ids = (
        pc.index_in(windows["vocabulary"], words.distinct)
        .fill_null(len(words.distinct))
        .to_numpy()
    )
    patterns = np.append(batch_word_ids + _FIRST_WORD, 0)[windows["phrases"]]
    phrase_ids, positions = [], []
    # Shards overlap by a window, so a match may be found twice but is never lost at a shard boundary.
    for offset in range(0, len(symbols), shard_words):
        index = FMIndex(symbols[offset : offset + shard_words + patterns.shape[1] - 1])
        rows, counts = index.search(patterns)
        phrase_ids.append(np.repeat(np.arange(len(patterns)), counts))
        positions.append(offset + index.locate(concat_ranges(rows, counts)))
    positions = np.concatenate(positions)
    doc_indices = np.searchsorted(np.flatnonzero(symbols == _TEXT_END), positions)
    return np.concatenate(phrase_ids), doc_indices, positions - doc_indices


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent word spans.

    With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    """

    def sort_endpoints(*names: str) -> Column:
        return F.sort_array(
            F.transform(
                spans,
                lambda span: F.struct(*(span[name].alias(name) for name in names)),
            )
        )

    def build_span(start: Column, end: Column) -> Column:
        fields = {"first_word": start, "end_word": end, "start": start, "end": end}
        return F.struct(
            *(endpoint[name].alias(name) for name, endpoint in fields.items())
        )

    def merge(starts: Column, ends: Column) -> Column:
        def is_gap(i: Column) -> Column:
            return F.coalesce(
                F.get(starts, i)["first_word"] > F.get(ends, i - 1)["end_word"],
                F.lit(True),
            )

        return F.zip_with(
            F.filter(starts, lambda _, i: is_gap(i)),
            F.filter(ends, lambda _, i: is_gap(i + 1)),
            build_span,
        )

    endpoints = F.struct(
        sort_endpoints("first_word", "start").alias("starts"),
        sort_endpoints("end_word", "end").alias("ends"),
    )
    return let(
        endpoints,
        lambda sorted_endpoints: merge(
            sorted_endpoints["starts"], sorted_endpoints["ends"]
        ),
    )
