"""Model-agnostic variational autoencoder (VAE) computations on array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions import losses
from moodreel.functions.randomness import standard_normals
from moodreel.functions.values import finite_or_null


def is_valid_vector(vector: Column, length: int) -> Column:
    """Check that an array has exactly `length` values and that all are finite."""
    return (F.size(vector) == length) & F.forall(
        vector, lambda value: finite_or_null(value).isNotNull()
    )


def aggregate_vae_losses(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Sum squared error, KL divergence and loss per group from the `x`, `reconstruction`, `mu` and `logvar` arrays."""
    totals = df.groupBy(*group_by).agg(
        F.count("*").alias("n_vectors"),
        F.sum(losses.squared_error(F.col("x"), F.col("reconstruction"))).alias(
            "squared_error"
        ),
        F.sum(losses.divergence(F.col("mu"), F.col("logvar"))).alias("divergence"),
    )
    loss = F.col("squared_error") + F.col("divergence")
    return totals.withColumns({"loss": loss, "mean_loss": loss / F.col("n_vectors")})


def with_latent_codes(df: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """Add `eval_code`, reproducible standard normal `noise` and `train_code` reparameterized from `mu` and `logvar`."""
    noise = standard_normals(F.size("mu"), seed, "latent noise", key)
    with_noise = df.withColumns({"eval_code": F.col("mu"), "noise": noise})
    return with_noise.withColumn(
        "train_code",
        losses.reparameterize(F.col("mu"), F.col("logvar"), F.col("noise")),
    )
