"""Spark expressions over the spans of a text, with near-linear cost regardless of the number of spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodreel.functions.values import let, prefix_scan

_BLOCK_CHARS = 1024


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each span (`start`, `end`), given as code point offsets.

    Seeking to a code point requires a scan from the start of the string, so the text is first split into short blocks.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            F.floor(span[field] / _BLOCK_CHARS).cast("int")
            for field in ("start", "end")
        )
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        offset = span["start"] % _BLOCK_CHARS
        length = span["end"] - span["start"]
        return F.substring(block_text, offset.cast("int") + 1, length.cast("int"))

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return let(
        text_blocks,
        lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each range covered by `spans`, which must be sorted by start. Overlapping spans are merged."""

    def find_gaps(sorted_spans: Column, running_max_ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("bigint")), running_max_ends)
        ends = F.concat(sorted_spans["start"], F.array(F.length(text).cast("bigint")))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def apply_replacement(sorted_spans: Column) -> Column:
        gap_texts = extract_span_texts(
            text, find_gaps(sorted_spans, prefix_scan(sorted_spans["end"], F.greatest))
        )
        return F.when(
            F.size(sorted_spans) > 0, F.array_join(gap_texts, replacement)
        ).otherwise(text)

    return let(spans, apply_replacement)
