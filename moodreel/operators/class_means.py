"""Per-class mean training images, used as a baseline reconstruction that any autoencoder should beat."""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions import pixels
from moodreel.operators.lookups import MAX_BROADCAST_BYTES, join_lookup
from moodreel.operators.picture_index import TRAINING
from moodreel.operators.pictures import map_pictures
from moodreel.sources.scratch import materialize

# Limit on the number of per-class sums (eight bytes per value) that a task buffers or receives by broadcast.
MAX_CLASSES = MAX_BROADCAST_BYTES // (8 * pixels.N_VALUES)

_SUMS_SCHEMA = "class_name string, n_pictures bigint, byte_sums binary"


def sum_pixels_by_class(files: DataFrame) -> DataFrame:
    """Return each class's training image count and exact element-wise pixel sums, packed as 64-bit integers.

    Each task pre-aggregates its images, so only partial sums are shuffled. There are few classes and many tasks, so
    the sums are merged in two stages, the first of which salts each class across several tasks.
    """
    training_files = files.filter(F.col("split") == TRAINING).select(
        "class_name", *pixels.PICTURE_COLUMNS
    )
    sums = training_files.mapInArrow(_compute_partial_sums, _SUMS_SCHEMA)
    salt = F.pmod(
        F.xxhash64("byte_sums"),
        math.isqrt(files.sparkSession.sparkContext.defaultParallelism),
    )
    for partition_key in (["class_name", salt], ["class_name"]):
        sums = (
            sums.repartition(*partition_key)
            .sortWithinPartitions("class_name")
            .mapInArrow(_merge_sums, _SUMS_SCHEMA)
        )
    return sums


def cross_entropy_to_class_mean(
    files: DataFrame, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Compute each file's `cross_entropy` against its class's mean training image, or null if the class has none."""
    sums = sum_pixels_by_class(files)
    if files.select("class_name").distinct().count() <= max_classes:
        means = {
            row["class_name"]: _compute_mean_image(row["n_pictures"], row["byte_sums"])
            for row in sums.toArrow().to_pylist()
        }
        broadcast_means = files.sparkSession.sparkContext.broadcast(means)

        def get_class_mean(batch: pa.RecordBatch, row_index: int) -> np.ndarray | None:
            return broadcast_means.value.get(batch["class_name"][row_index].as_py())

    else:
        files = join_lookup(
            files, materialize(sums, "class-sums"), ["class_name"], max_classes
        )

        def get_class_mean(batch: pa.RecordBatch, row_index: int) -> np.ndarray | None:
            return _compute_mean_image(
                batch["n_pictures"][row_index].as_py(),
                batch["byte_sums"][row_index].as_py(),
            )

    def score_batch(images: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
        losses = np.ma.masked_all(len(images))
        for _, indices in _group_indices_by_class(batch):
            if (mean := get_class_mean(batch, indices[0])) is not None:
                losses[indices] = pixels.cross_entropies(
                    pixels.to_values(images[indices], np.float64), mean
                )
        return [losses]

    return map_pictures(files, score_batch, "cross_entropy double").drop(
        "n_pictures", "byte_sums"
    )


def _compute_mean_image(
    n_images: int | None, byte_sums: bytes | None
) -> np.ndarray | None:
    return np.frombuffer(byte_sums, np.int64) / (255 * n_images) if n_images else None


def _group_indices_by_class(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    classes = batch["class_name"].dictionary_encode()
    for class_index, class_name in enumerate(classes.dictionary.to_pylist()):
        yield class_name, np.flatnonzero(classes.indices.to_numpy() == class_index)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[int, np.ndarray]] = {}
    for batch, images in pixels.picture_batches(batches):
        for class_name, indices in _group_indices_by_class(batch):
            n_images, byte_sums = totals.get(class_name, (0, 0))
            totals[class_name] = n_images + len(indices), byte_sums + images[
                indices
            ].sum(axis=0, dtype=np.int64)
        if len(totals) > MAX_CLASSES:
            yield from (
                _build_sums_batch(class_name, *total)
                for class_name, total in totals.items()
            )
            totals = {}
    yield from (
        _build_sums_batch(class_name, *total) for class_name, total in totals.items()
    )


def _merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for class_name, partials in groupby(rows, lambda row: row["class_name"]):
        n_images = 0
        byte_sums = np.zeros(pixels.N_VALUES, np.int64)
        for partial in partials:
            n_images += partial["n_pictures"]
            byte_sums += np.frombuffer(partial["byte_sums"], np.int64)
        yield _build_sums_batch(class_name, n_images, byte_sums)


def _build_sums_batch(
    class_name: str, n_images: int, byte_sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "class_name": [class_name],
            "n_pictures": [n_images],
            "byte_sums": [byte_sums.tobytes()],
        }
    )
