"""Subtitle file decompression and conversion to plain-text transcripts."""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from moodreel.functions.text import find_all

# Known artifacts that can remain in a transcript after cleaning.
ARTIFACT_PATTERNS = {
    "n_speakers": r"[A-Z]{2,}:",
    "n_tags": r"<[^<>]*>",
    "n_brackets": r"\[[^\[\]]*\]",
    "n_nuls": r"\x00",
    "n_marks": r"\ufeff",
    "n_replaced": r"\ufffd",
}

# Matches a line and its terminator. A trailing newline does not produce an extra empty line.
_LINE = r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"
# A cue line is either a cue number or a time range (a line with exactly one " --> " separator).
_NO_ARROW = r"(?:[^ ]++| (?!--> ))*+"
_CUE_LINE = rf"\A(?:\p{{Nd}}++|{_NO_ARROW} --> {_NO_ARROW})\z"
_ALL_UPPERCASE = (
    r"\A[^\p{IsLowercase}\p{IsUppercase}]*+\p{IsUppercase}\P{IsLowercase}*+\z"
)
_SPEAKER = r"(?U)\[\S+\]:"
_DECOMPRESSED_BATCH_BYTES = 16 * 2**20


def gunzip(data: Column) -> Column:
    """Decompress gzip data, returning null if the stream is incomplete or invalid."""
    return F.arrow_udf(_gunzip_batches, BinaryType())(data)


def to_transcript(content: Column) -> Column:
    """Join the dialogue lines of a subtitle file into a single transcript.

    Cue numbers, time ranges, dialogue dashes, italic tags, speaker tags and continuation ellipses between cues are
    removed, and all-caps lines are lowercased.
    """
    lines = find_all(content, _LINE, 1)
    dialogue_lines = F.filter(
        F.transform(lines, _strip_formatting), lambda line: ~line.rlike(_CUE_LINE)
    )
    for clean_line in (
        _lowercase_all_caps,
        _strip_leading_ellipsis,
        _strip_trailing_ellipsis,
    ):
        dialogue_lines = F.transform(dialogue_lines, clean_line)
    # Speaker tags contain no spaces, so a match cannot span two joined lines.
    text = F.regexp_replace(F.array_join(dialogue_lines, " "), _SPEAKER, "")
    return _replace_double_spaces(_replace_double_spaces(text))


def _strip_formatting(line: Column) -> Column:
    return F.replace(F.replace(F.btrim(line, F.lit(" -")), F.lit("<i>")), F.lit("</i>"))


def _lowercase_all_caps(line: Column) -> Column:
    return F.when(line.rlike(_ALL_UPPERCASE), F.lower(line)).otherwise(line)


def _strip_leading_ellipsis(line: Column) -> Column:
    # The character after the ellipsis is assumed to be a space and is also removed.
    continuation = F.concat(F.lower(F.substring(line, 5, 1)), F.substr(line, F.lit(6)))
    return F.when(line.startswith("..."), continuation).otherwise(line)


def _strip_trailing_ellipsis(line: Column) -> Column:
    return F.when(line.endswith("..."), F.btrim(line, F.lit("."))).otherwise(line)


def _replace_double_spaces(text: Column) -> Column:
    return F.replace(text, F.lit("  "), F.lit(" "))


def _gunzip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        contents, n_bytes = [], 0
        for n_processed, archive in enumerate(batch, 1):
            contents.append(_gunzip_or_none(archive.as_py()))
            n_bytes += len(contents[-1] or b"")
            if n_bytes >= _DECOMPRESSED_BATCH_BYTES or n_processed == len(batch):
                yield pa.array(contents, pa.binary())
                contents, n_bytes = [], 0


def _gunzip_or_none(archive: bytes | None) -> bytes | None:
    try:
        return gzip.decompress(archive) if archive else None
    except (OSError, EOFError, zlib.error):
        return None
