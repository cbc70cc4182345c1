"""Write token sequences in the order a training run will read them.

Documents are packed into numbered, fixed-length sequences. A keyed Feistel permutation maps each sequence id to its
slot in the training order without a global sort, and each slot range is written as one shard file of fixed-size
records. Readers scan the files sequentially and can resume at any slot with a single seek.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.functions.randomness import splitmix64_mix
from moodreel.llm.batches import (
    CHUNK_BYTES,
    binary_array,
    flatten_bytes,
    build_struct_lists,
    with_computed_columns,
)
from moodreel.session import default_setting
from moodreel.sources import files
from moodreel.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
SHARD_SEQUENCES = 2048
PACK_DOCUMENTS = 2048
FEISTEL_ROUNDS = 8
RECORD_END = "END\n"
MANIFEST = "_manifest.json"

# Pack sizes are collected to the driver, so cap the pack count. Past the cap, packs get larger; they are streamed.
_MAX_PACKS = 2**20
_RECORD_FIELDS = (
    "offset: bigint, slot: bigint, sequence: bigint, n_tokens: int, token_ids: binary"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored in that folder as MANIFEST."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int

    @property
    def record_type(self) -> np.dtype:
        """The record dtype. `tokens` is padded after `n_tokens` entries; RECORD_END lets readers check alignment."""
        tokens = ("tokens", f"<u{self.id_bytes}", (self.sequence_length,))
        header = [("slot", "<i8"), ("sequence", "<i8"), ("n_tokens", "<i4")]
        return np.dtype([*header, tokens, ("end", f"S{len(RECORD_END)}")])

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard number and byte offset of a slot's record."""
        shard, record_index = divmod(slot, self.shard_sequences)
        return shard, record_index * self.record_type.itemsize


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)`.

    The Feistel network's domain is `size` rounded up to a power of four. Out-of-range results are cycle-walked
    back into range, which takes fewer than four steps on average.
    """
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ splitmix64_mix(right + round_key) & mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_training_order(
    encoded_df: DataFrame,
    folder: str,
    key: str,
    n_documents: int,
    eos_id: int,
    id_bytes: int,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    pack_documents: int = PACK_DOCUMENTS,
) -> ShardLayout:
    """Write `doc_id` and binary `token_ids` rows (from `bpe.encode` with `id_bytes`) as shards in a new `folder`.

    Documents are hashed into packs of about `pack_documents`, so `n_documents` must approximate the row count.
    Each pack is sorted by `doc_id`. `eos_id` terminates each document and pads the pack's last sequence.
    The same rows and arguments produce identical bytes on any cluster; a different `key` changes the order. Each
    shard is a single file under `shard=<number>`. The manifest is written last and marks the folder as complete.

    A document with null or empty tokens yields only its EOS token, and long documents span multiple sequences. Null
    ids sort first, ties are broken by a hash of the tokens, and duplicate rows are kept. Other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    n_packs = min(max(math.ceil(n_documents / pack_documents), 1), _MAX_PACKS)
    # The JVM and the Python worker each buffer a batch or two, and batches larger than a chunk bring no benefit here.
    with default_setting(
        encoded_df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(CHUNK_BYTES),
    ):
        sequences_df = materialize(
            _pack_sequences(encoded_df, n_packs, eos_id, id_bytes, sequence_length),
            "sequences",
        )
    pack_sizes = sequences_df.groupBy("pack").count().toArrow()
    shifted_sizes = np.zeros(n_packs + 1, np.int64)
    shifted_sizes[pack_sizes["pack"].to_numpy() + 1] = pack_sizes["count"].to_numpy()
    layout = ShardLayout(
        int(shifted_sizes.sum()), sequence_length, shard_sequences, id_bytes
    )
    pack_offsets = encoded_df.sparkSession.sparkContext.broadcast(
        np.cumsum(shifted_sizes)
    )

    @F.arrow_udf("sequence bigint, slot bigint")
    def assign_slots(packs: pa.Array, positions: pa.Array) -> pa.Array:
        seq_ids = pack_offsets.value[packs.to_numpy()] + positions.to_numpy()
        return pa.StructArray.from_arrays(
            [seq_ids, permute(seq_ids, layout.n_sequences, key)], ["sequence", "slot"]
        )

    @F.arrow_udf("binary")
    def serialize(slots: pa.Array, seq_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        records = np.empty(len(slots), layout.record_type.descr[:-1])
        records["slot"], records["sequence"], records["tokens"] = slots, seq_ids, eos_id
        decompress = zstandard.ZstdDecompressor().decompress
        for row, payload in zip(records, payloads):
            tokens = np.frombuffer(decompress(payload.as_py()), f"<u{id_bytes}")
            row["n_tokens"], row["tokens"][: len(tokens)] = len(tokens), tokens
        return binary_array(
            records.view(np.uint8), np.arange(len(records) + 1) * records.itemsize
        ).cast(pa.binary())

    slotted_df = sequences_df.select(
        "tokens", F.inline(F.array(assign_slots("pack", "number")))
    )
    sharded_df = slotted_df.withColumn(
        "shard", F.expr(f"int(slot div {shard_sequences})")
    )
    partitioned_df = sharded_df.repartitionById(
        max(math.ceil(layout.n_sequences / shard_sequences), 1), "shard"
    )
    records_df = partitioned_df.select(
        "shard",
        "slot",
        serialize("slot", "sequence", "tokens").cast("string").alias("record"),
    )
    # The text writer copies string bytes verbatim and uses Spark's commit protocol on every file system.
    sorted_df = records_df.sortWithinPartitions("shard", "slot").drop("slot")
    sorted_df.write.partitionBy("shard").text(
        folder, compression="none", lineSep=RECORD_END
    )
    files.write_json(encoded_df.sparkSession, f"{folder}/{MANIFEST}", asdict(layout))
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the manifest of a completed shard folder."""
    return ShardLayout(**files.read_json(spark, f"{folder}/{MANIFEST}"))


def read_training_order(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read records from `first_slot` on as `shard`, `offset`, `slot`, `sequence`, `n_tokens` and binary `token_ids`.

    Earlier shards are pruned without being opened. A truncated or misaligned shard raises an error.
    """
    layout = read_layout(spark, folder)

    def parse_shards(contents: pa.Array) -> list[pa.Array]:
        data, bounds = flatten_bytes(contents)
        records = data.view(layout.record_type)
        stride = layout.record_type.itemsize
        shard_starts = bounds[:-1] // stride
        counts = np.diff(bounds) // stride
        positions = np.arange(len(records)) - np.repeat(shard_starts, counts)
        is_complete = counts == np.minimum(
            layout.n_sequences - records["slot"][shard_starts], layout.shard_sequences
        )
        is_aligned = (records["end"] == RECORD_END.encode()) & (
            records["slot"] % layout.shard_sequences == positions
        )
        if not (is_complete.all() and is_aligned.all()):
            raise ValueError(f"A shard in {folder} is damaged")
        tokens = binary_array(
            records["tokens"].ravel(),
            np.arange(len(records) + 1) * layout.sequence_length,
        )
        fields = {
            name: records[name].copy() for name in ("slot", "sequence", "n_tokens")
        }
        return [
            build_struct_lists(
                bounds // stride,
                offset=positions * stride,
                **fields,
                token_ids=tokens.cast(pa.binary()),
            )
        ]

    shards_df = spark.createDataFrame([], "shard int, content binary")
    if layout.n_sequences:
        files_df = spark.read.format("binaryFile").load(folder)
        shards_df = files_df.filter(
            F.col("shard") >= layout.locate(first_slot)[0]
        ).select(shards_df.columns)
    records_df = with_computed_columns(
        shards_df,
        F.col("content"),
        parse_shards,
        f"records array<struct<{_RECORD_FIELDS}>>",
    )
    return records_df.select("shard", F.inline("records")).filter(
        F.col("slot") >= first_slot
    )


def _pack_sequences(
    encoded_df: DataFrame,
    n_packs: int,
    eos_id: int,
    id_bytes: int,
    sequence_length: int,
) -> DataFrame:
    """Pack documents into sequences: `pack`, `number` within the pack, and `tokens` (compressed until written)."""
    eos_bytes = eos_id.to_bytes(id_bytes, "little")
    stride = sequence_length * id_bytes

    def iter_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, bytes]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["pack"].to_pylist(), batch["token_ids"])
        )
        for pack, documents in groupby(rows, itemgetter(0)):
            buffer, positions = bytearray(), count()
            for _, tokens in documents:
                buffer += (tokens.as_py() or b"") + eos_bytes
                while len(buffer) >= stride:
                    yield pack, next(positions), buffer[:stride]
                    del buffer[:stride]
            if buffer:
                yield pack, next(positions), buffer

    def pack_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        sequences = iter_sequences(batches)
        while rows := list(islice(sequences, max(CHUNK_BYTES // stride, 1))):
            packs, positions, payloads = zip(*rows)
            yield pa.record_batch(
                {
                    "pack": packs,
                    "number": positions,
                    "tokens": [compress(data) for data in payloads],
                }
            )

    hashed_df = encoded_df.select(
        "doc_id", "token_ids", F.xxhash64("doc_id", "token_ids").alias("draw")
    )
    partitioned_df = hashed_df.withColumn(
        "pack", F.pmod("draw", F.lit(n_packs))
    ).repartition("pack")
    sorted_df = partitioned_df.sortWithinPartitions("pack", "doc_id", "draw").select(
        "pack", "token_ids"
    )
    return sorted_df.mapInArrow(
        pack_and_compress, "pack bigint, number bigint, tokens binary"
    )
