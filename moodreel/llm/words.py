"""Vectorized word tokenization for batches of UTF-8 texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moodreel.llm.batches import as_list, binary_array, flatten_bytes, concat_ranges


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    distinct: pa.Array


def split_at_bytes(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII `separators`."""
    data, bounds = flatten_bytes(pc.ascii_lower(texts))
    classes = _translate(data, bytes(byte not in separators for byte in range(256)))
    return split_at_boundaries(
        data, bounds, classes, mark_class_boundaries(classes, bounds)
    )


def mark_class_boundaries(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte class changes or a text ends, including the final offset."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[bounds] = True
    return is_boundary


def split_at_boundaries(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> Words:
    """Split `data` at the offsets marked in `is_boundary`, dropping spans of class 0."""
    offsets = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(classes[offsets[:-1]] != 0)
    encoded = binary_array(data, offsets).take(word_indices).dictionary_encode()
    starts = offsets[word_indices]
    ends = offsets[1:][word_indices]
    return Words(
        starts,
        ends,
        np.searchsorted(starts, bounds),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte with the class of its character. Each distinct character is classified only once."""
    classes = _translate(
        data, bytes(classify(chr(byte)) for byte in range(128)) + bytes(128)
    ).copy()
    starts, widths, characters = find_non_ascii_characters(data)
    class_lookup = np.array(
        [classify(character) for character in characters.dictionary.to_pylist()],
        np.uint8,
    )
    classes[concat_ranges(starts, widths)] = np.repeat(
        class_lookup[characters.indices.to_numpy()], widths
    )
    return classes


def find_non_ascii_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the byte offsets, byte lengths and values of all non-ASCII characters."""
    offsets = np.flatnonzero(data >= 0x80)
    non_ascii = data[offsets]
    bounds = np.append(np.flatnonzero(non_ascii >= 0xC0), len(non_ascii))
    return (
        offsets[bounds[:-1]],
        np.diff(bounds),
        binary_array(non_ascii, bounds).cast(pa.string()).dictionary_encode(),
    )


def to_code_point_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-empty byte spans to code point spans, each relative to the start of its text."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = bounds[np.searchsorted(bounds, starts, "right") - 1]
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (text_starts, starts, ends)
    )
    return starts - text_starts, ends - text_starts


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(words.cast(pa.large_binary()))),
        np.uint64,
        len(words),
    )


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)
