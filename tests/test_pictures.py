"""Check image preprocessing against per-pixel reference calculations, and evaluate autoencoder quality."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from moodreel.models import autoencoder
from moodreel.operators import latents
from moodreel.sources.stored import load_table
from moodreel.sources.tables import read_table
from tests.support import apply_column_function, collect_tuples, measure_peak_memory


@pytest.fixture(scope="module")
def image_files(spark, tables_dir):
    return read_table(spark, tables_dir, "image_files")


def cross_entropy(targets, reconstruction):
    clipped = np.clip(np.float64(reconstruction), 1e-7, 1 - 1e-7)
    return np.mean(-(targets * np.log(clipped) + (1 - targets) * np.log(1 - clipped)))


def to_pandas(df, *order_by):
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def assert_standard_normal(samples):
    standard_error = 1 / math.sqrt(np.size(samples))
    assert abs(np.mean(samples)) <= 5 * standard_error
    assert abs(np.var(samples) - 1) <= 8 * standard_error
    assert abs(np.mean(np.abs(samples) < 1) - 0.6827) <= 3 * standard_error


def test_moments_use_bounded_memory_and_are_independent_of_batch_size():
    rng, n = np.random.default_rng(0), 600
    shapes = {"height": [4] * n, "width": [5] * n, "channels": [3] * n}
    images = pa.table(
        {
            "split": ["Training"] * n,
            **shapes,
            "pixel_bytes": [rng.bytes(60) for _ in range(n)],
        }
    )
    shared = {
        "centre": np.full(30_000, 0.5, np.float32),
        "basis": rng.random((2, 30_000), np.float32),
    }

    def compute_products(batch_size):
        partials = autoencoder._compute_moments(
            iter(images.to_batches(batch_size)), shared
        )
        return [partial["product"] for partial in partials if "product" in partial]

    multi_batch_products = compute_products(70)
    single_batch_products, peak_bytes = measure_peak_memory(lambda: compute_products(n))
    assert np.array_equal(multi_batch_products, single_batch_products)
    assert peak_bytes < 64 * 2**20


def test_valid_vector_requires_expected_length_and_finite_values(spark):
    vectors = [[1.0, 2.0], [1.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    is_valid = apply_column_function(
        spark,
        lambda vector: latents.is_valid_vector(vector, 2),
        vectors,
        "array<float>",
    )
    assert is_valid == [True, False, False, False, False]


def test_vae_losses_match_known_values(spark):
    row = ("a", [1.0, 0.0], [0.5, 0.5], [1.0, 0.0], [0.0, 0.0])
    df = spark.createDataFrame(
        [row, row], ["label", "x", "reconstruction", "mu", "logvar"]
    )
    assert collect_tuples(latents.aggregate_vae_losses(df, ["label"])) == [
        ("a", 2, 1.0, 1.0, 2.0, 1.0)
    ]


def test_latent_codes_are_sampled_from_gaussian_posterior(spark):
    df = spark.range(3000).select(
        "id", F.lit([1.0, -2.0]).alias("mu"), F.lit([0.0, math.log(4)]).alias("logvar")
    )
    result, repartitioned = (
        to_pandas(latents.with_latent_codes(df.repartition(n), "id"), "id")
        for n in (1, 7)
    )
    noise = np.stack(result["noise"])
    assert_standard_normal(noise)
    assert abs(np.corrcoef(noise.T)[0, 1]) < 0.08
    assert np.array_equal(noise, np.stack(repartitioned["noise"]))
    assert np.allclose(np.stack(result["train_code"]), [1, -2] + noise * [1, 2])
    assert (np.stack(result["eval_code"]) == [1, -2]).all()
