"""Handing texts and fixed-width records to NumPy inside tasks, in pieces of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 2**20
SHUFFLE_BLOCK_SCHEMA = "address int, parcel binary"


def sanitize_text(column: str = "text") -> Column:
    """A text column with null as the empty string and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `compute` derives row by row from pieces of the non-null `source`.

    Only `source` travels to Python. Columns that already have one of the new names are replaced.
    """
    fields = StructType.fromDDL(schema)
    names = fields.names

    @F.arrow_udf(fields)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for piece in iter_chunks(batch, piece_bytes):
                yield pa.StructArray.from_arrays(compute(piece), names)

    # A generator keeps later filters from being pushed down with a second copy of the call.
    return rows.select(
        *columns_except(rows, names), F.inline(F.array(computed(source)))
    )


def columns_except(rows: DataFrame, names: list[str]) -> list[Column]:
    """The columns that are not called any of `names`, whatever characters their own names hold."""
    return [
        rows["`" + name.replace("`", "``") + "`"] for name in rows.drop(*names).columns
    ]


def iter_chunks(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut strings or lists into slices of whole values. A slice exceeds `size` by less than its last value."""
    starts = (
        values.offsets.to_numpy()[:-1]
        if pa.types.is_list(values.type)
        else flatten_bytes(values)[1][:-1]
    )
    for first, end in pairwise(run_bounds(starts // size)):
        yield values[first:end]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the bounds between which each of them lies."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Strings or bytes as Python objects, several times faster than by `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive element `bounds`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """One list of structs between each two `bounds`."""
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32),
        pa.StructArray.from_arrays(fields.values(), list(fields)),
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    opens = np.ones(len(values) + 1, bool)
    opens[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of stretches with these lengths, laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and unite those that overlap or touch, but never across one of the texts' `bounds`."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts) + 1, bool)
    opens[1:-1] = (starts[1:] > ends[:-1]) | (
        np.diff(np.searchsorted(bounds, starts, "right")) > 0
    )
    return starts[opens[:-1]], ends[opens[1:]]


def remove_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The texts without the bytes of merged spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    is_kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return binary_array(
        data[is_kept],
        bounds - lengths_to_bounds(ends - starts)[np.searchsorted(starts, bounds)],
    )


def to_shuffle_blocks(records: np.ndarray, addresses: np.ndarray) -> pa.RecordBatch:
    """One compressed row of PARCEL_SCHEMA per address, holding its records in their given order."""
    order = np.argsort(addresses, kind="stable")
    records, addresses = records.take(order), addresses[order]
    bounds = run_bounds(addresses)
    compress = zstandard.ZstdCompressor(level=1).compress
    parcels = [
        compress(records[first:end].tobytes()) for first, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "address": addresses[bounds[:-1]].astype(np.int32),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def from_shuffle_blocks(
    parcels: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The records of all parcels end to end, and the bounds of each parcel among them."""
    decompress = zstandard.ZstdDecompressor().decompress
    contents = [decompress(parcel) for parcel in as_list(parcels)]
    return np.frombuffer(b"".join(contents), dtype), lengths_to_bounds(
        [len(part) // dtype.itemsize for part in contents]
    )


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Fixed-width records from their fields, the first of which gives their number."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
