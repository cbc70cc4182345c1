"""Fully connected image autoencoders, standard and variational, with a linear encoder and decoder.

Linear layers have a known optimum: both models use the principal axes of the training images, and the variational
model is probabilistic PCA (Tipping and Bishop, 1999). Each epoch is therefore one step of subspace iteration, a
single pass whose partial sums combine exactly. A few epochs replace thousands of synchronized gradient descent
steps.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.functions import losses, pixels
from moodreel.functions.matrices import to_list_array, to_matrix
from moodreel.functions.randomness import standard_normals
from moodreel.models.arrays import (
    Arrays,
    choose_num_partitions,
    load_arrays,
    save_arrays,
    sum_over_partitions,
)
from moodreel.models.experiment import Experiment
from moodreel.models.subspace import (
    SubspaceStep,
    generate_random_basis,
    compute_subspace_step,
)
from moodreel.operators.picture_index import N_EPOCHS, TEST, TRAINING
from moodreel.operators.pictures import map_pictures, with_warps
from moodreel.session import default_setting

LATENT_DIM = 64
MIN_IMPROVEMENT = 0.02
# The sum of squared errors is the negative log-likelihood under Gaussian pixel noise with this variance.
NOISE_VARIANCE = 0.5
# Images and partial sums are wide rows. Batches of this size fill immediately, keeping task memory usage flat.
BATCH_BYTES = 2 * 2**20


class Autoencoder(NamedTuple):
    """A linear autoencoder: a `mean` image, orthonormal `axes`, and per-axis encoder and decoder scales.

    A variational model samples latent codes around the encoder output with log-variances `logvar`.
    """

    mean: np.ndarray
    axes: np.ndarray
    encoder_scale: np.ndarray
    decoder_scale: np.ndarray
    logvar: np.ndarray

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode each row of pixel values as a latent code."""
        return ((values - self.mean) @ self.axes.T) * self.encoder_scale

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Decode each latent code to pixel values clipped to [0, 1]."""
        return np.clip(
            self.mean + (codes * self.decoder_scale).astype(np.float32) @ self.axes,
            0,
            1,
        )


def train(
    experiment: Experiment,
    files_df: DataFrame,
    variational: bool = False,
    latent_dim: int = LATENT_DIM,
    max_epochs: int = N_EPOCHS,
    seed: int = 0,
    on_epoch_end: Callable[[int, Autoencoder], None] | None = None,
    min_improvement: float = MIN_IMPROVEMENT,
    patience: int = 1,
    augment: bool = False,
) -> None:
    """Fit on the training images, resuming from the last logged epoch. Test images only affect the logged loss.

    Logged losses are per-image means before clipping: the squared error, plus the KL divergence if variational.
    Training stops early after `patience` consecutive epochs whose relative drop in training loss is at most
    `min_improvement`. Subspace iteration has steadily diminishing returns, so a patience of one is usually enough.

    With `augment`, the training images get a new random shear, zoom and flip each epoch.
    """

    def get_epoch_images(epoch: int) -> DataFrame:
        if augment:
            return with_warps(files_df, seed, epoch).select(
                "split", *pixels.PICTURE_COLUMNS, *pixels.WARP_COLUMNS
            )
        return files_df.select("split", *pixels.PICTURE_COLUMNS)

    spark = experiment.spark
    n_partitions = choose_num_partitions(files_df)
    completed_epochs = len(experiment.history)
    if completed_epochs:
        state = load_arrays(spark, experiment.model_folder(completed_epochs))
    else:
        state = _init_subspace(get_epoch_images(0), latent_dim, seed, n_partitions)
    for epoch in range(completed_epochs + 1, max_epochs + 1):
        if experiment.has_stalled("loss", min_improvement, patience):
            break
        basis = state["next_basis"]
        moments = _sum_moments(
            get_epoch_images(epoch), state["mean"], basis, n_partitions
        )
        step = _update_subspace(basis, moments)
        model = _build_autoencoder(state["mean"], step, variational)
        state = {**model._asdict(), "next_basis": step.next_basis.astype(np.float32)}
        save_arrays(spark, state, experiment.model_folder(epoch))
        if on_epoch_end:
            on_epoch_end(epoch, model)
        loss, val_loss = (
            _mean_loss(model, basis, moments, split, variational)
            for split in (TRAINING, TEST)
        )
        experiment.log_epoch(epoch, loss, val_loss)


def load_best(experiment: Experiment) -> Autoencoder:
    """Load the checkpoint with the lowest test loss."""
    arrays = load_arrays(
        experiment.spark, experiment.model_folder(experiment.best_epoch())
    )
    return Autoencoder(*(arrays[name] for name in Autoencoder._fields))


def encode_images(files_df: DataFrame, model: Autoencoder) -> DataFrame:
    """Compute each image's latent `code` and the `squared_error` and `cross_entropy` of its reconstruction."""
    broadcast = files_df.sparkSession.sparkContext.broadcast(tuple(model))

    def encode_and_score(images: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        local_model = Autoencoder(*broadcast.value)
        values = pixels.to_values(images)
        codes = local_model.encode(values)
        decoded = local_model.decode(codes)
        return [
            codes,
            pixels.squared_errors(values, decoded),
            pixels.cross_entropies(values, decoded),
        ]

    return map_pictures(
        files_df,
        encode_and_score,
        "code array<double>, squared_error double, cross_entropy double",
    )


def encode_distributions(files_df: DataFrame, model: Autoencoder) -> DataFrame:
    """Compute each image's `mu`, `logvar`, `squared_error`, KL `divergence` and `loss` under a variational model."""
    return (
        encode_images(files_df, model)
        .withColumnRenamed("code", "mu")
        .withColumn("logvar", F.lit(model.logvar))
        .withColumn("divergence", losses.divergence(F.col("mu"), F.col("logvar")))
        .withColumn("loss", F.col("squared_error") + F.col("divergence"))
    )


def reconstruct(files_df: DataFrame, model: Autoencoder) -> DataFrame:
    """Return each image's `original` pixel values and their `reconstruction`."""
    broadcast = files_df.sparkSession.sparkContext.broadcast(tuple(model))

    def reconstruct_batch(images: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        local_model = Autoencoder(*broadcast.value)
        values = pixels.to_values(images)
        return [values, local_model.decode(local_model.encode(values))]

    return map_pictures(
        files_df,
        reconstruct_batch,
        "original array<float>, reconstruction array<float>",
    )


def sample_images(
    spark: SparkSession, model: Autoencoder, n_samples: int, seed: int = 0
) -> DataFrame:
    """Generate `(sample_no, code, pixels)` rows by decoding standard normal codes with a variational model."""
    broadcast = spark.sparkContext.broadcast(tuple(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pixels",
                to_list_array(
                    Autoencoder(*broadcast.value).decode(to_matrix(batch["code"]))
                ),
            )

    ids_df = spark.range(n_samples, numPartitions=n_samples // 256 + 1).select(
        F.col("id").cast("int").alias("sample_no")
    )
    codes_df = ids_df.withColumn(
        "code", standard_normals(len(model.axes), seed, "new picture", "sample_no")
    )
    return codes_df.mapInArrow(
        decode, "sample_no int, code array<double>, pixels array<float>"
    )


def _init_subspace(
    images_df: DataFrame, latent_dim: int, seed: int, n_partitions: int
) -> Arrays:
    """Compute the mean training image and refine a random basis with one step of subspace iteration."""
    grey = np.full(pixels.N_VALUES, 0.5, np.float32)
    basis = generate_random_basis(latent_dim, pixels.N_VALUES, seed).astype(np.float32)
    train_df = images_df.filter(F.col("split") == TRAINING)
    step = _update_subspace(basis, _sum_moments(train_df, grey, basis, n_partitions))
    return {
        "mean": (grey + step.mean).astype(np.float32),
        "next_basis": step.next_basis.astype(np.float32),
    }


def _sum_moments(
    images_df: DataFrame, centre: np.ndarray, basis: np.ndarray, n_partitions: int
) -> Arrays:
    with default_setting(
        images_df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(BATCH_BYTES),
    ):
        return sum_over_partitions(
            images_df,
            _compute_moments,
            {"centre": centre, "basis": basis},
            n_partitions,
        )


def _compute_moments(
    batches: Iterator[pa.RecordBatch], shared: Arrays
) -> Iterator[Arrays]:
    for rows, images in pixels.full_groups(batches, 256):
        if set(pixels.WARP_COLUMNS) <= set(rows.column_names):
            images = pixels.warp(images, rows)
        splits = rows["split"].to_numpy(zero_copy_only=False)
        for split in set(splits):
            yield _compute_split_moments(split, images[splits == split], shared)


def _compute_split_moments(split: str, images: np.ndarray, shared: Arrays) -> Arrays:
    """Compute moments for one split. The pixel matrix is centred and squared in place to keep only one in memory."""
    centred = pixels.to_values(images)
    centred -= shared["centre"]
    coordinates = centred @ shared["basis"].T
    moments = {
        f"{split} count": np.array(len(centred)),
        f"{split} coordinates": coordinates.T.astype(np.float64) @ coordinates,
    }
    if split == TRAINING:
        moments |= {
            "row_sum": centred.sum(axis=0, dtype=np.float64),
            "product": coordinates.T @ centred,
        }
    return moments | {
        f"{split} squares": np.square(centred, out=centred).sum(dtype=np.float64)
    }


def _update_subspace(basis: np.ndarray, moments: Arrays) -> SubspaceStep:
    if "product" not in moments:
        return SubspaceStep(
            np.zeros(pixels.N_VALUES), basis, np.zeros(len(basis)), basis
        )
    return compute_subspace_step(
        basis, moments[f"{TRAINING} count"], moments["row_sum"], moments["product"]
    )


def _build_autoencoder(
    mean: np.ndarray, step: SubspaceStep, variational: bool
) -> Autoencoder:
    axes = step.axes.astype(np.float32)
    ones = np.ones(len(step.axes))
    if not variational:
        return Autoencoder(mean, axes, ones, ones, np.zeros_like(ones))
    # An axis with variance at or below the noise variance carries no information, so its code stays standard normal.
    variances = np.maximum(step.variances, NOISE_VARIANCE)
    signal_std = np.sqrt(variances - NOISE_VARIANCE)
    return Autoencoder(
        mean,
        axes,
        signal_std / variances,
        signal_std,
        np.log(NOISE_VARIANCE / variances),
    )


def _mean_loss(
    model: Autoencoder,
    basis: np.ndarray,
    moments: Arrays,
    split: str,
    variational: bool,
) -> float | None:
    """Compute a split's mean loss from the training pass's second moments, avoiding an extra pass over the data."""
    if f"{split} count" not in moments:
        return None
    count = moments[f"{split} count"]
    rotation = model.axes @ basis.T
    axis_moments = (
        np.diag(rotation @ moments[f"{split} coordinates"] @ rotation.T) / count
    )
    shrinkage = model.encoder_scale * model.decoder_scale
    loss = moments[f"{split} squares"] / count - axis_moments @ (
        shrinkage * (2 - shrinkage)
    )
    if variational:
        loss += (
            np.sum(
                model.encoder_scale**2 * axis_moments
                + np.expm1(model.logvar)
                - model.logvar
            )
            / 2
        )
    if variational and split == TRAINING:
        # Training decodes a sample from the posterior rather than its mean.
        loss += model.decoder_scale**2 @ np.exp(model.logvar)
    return max(float(loss), 0.0)
