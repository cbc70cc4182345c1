"""A smoothed character n-gram language model for next-character prediction and text generation.

Training only requires counts, which Spark computes exactly at any scale: epoch k appends all contexts of length k to
a counts table, without pruning. The table is broadcast if its row count is small enough. Otherwise it is joined, so
each chunk of rows receives only the contexts matching its suffixes. In both cases, `ngrams` computes the probabilities.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodreel.functions.randomness import random_bits, splitmix64_mix
from moodreel.models.experiment import Experiment
from moodreel.models.ngrams import NGrams
from moodreel.operators.characters import TEMPERATURE
from moodreel.sources import files
from moodreel.sources.scratch import materialize, create_scratch_folder
from moodreel.sources.stored import load_table, save_table, run_stage

MAX_CONTEXT_LENGTH = 6
MAX_BROADCAST_NGRAMS = 2**21
CHUNK_ROWS = 10_000
MIN_IMPROVEMENT = 0.01
GENERATED_LENGTH = 1000


@dataclass(frozen=True)
class CharModel:
    """A sorted alphabet and persisted `(context, next_char, n)` n-gram `counts` for contexts up to `context_length`."""

    code_points: np.ndarray
    counts: DataFrame
    context_length: int
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS

    @cached_property
    def is_small(self) -> bool:
        """Whether the counts table is small enough to broadcast."""
        return self.counts.count() <= self.max_broadcast_ngrams


def train(
    experiment: Experiment,
    windows_df: DataFrame,
    alphabet_df: DataFrame,
    max_context_length: int = MAX_CONTEXT_LENGTH,
    min_improvement: float = MIN_IMPROVEMENT,
    patience: int = 2,
) -> None:
    """Fit on the 'train' rows of `(split, context, next_char)` and validate on the 'test' rows.

    Training stops early after `patience` consecutive context lengths whose relative drop in validation loss is at
    most `min_improvement`. If the experiment has logged epochs, training resumes from the last one.
    """
    spark = experiment.spark
    code_points = _code_points(
        run_stage(spark, f"{experiment.folder}/alphabet", lambda: alphabet_df)
    )
    # Aggregate the windows once; every epoch reuses these totals.
    used_df = windows_df.filter(F.col("split") != "unused")
    totals_df = materialize(
        used_df.groupBy("split", "context", "next_char").agg(F.count("*").alias("n")),
        "n-grams",
    )

    first_epoch = len(experiment.history)
    counts_df = (
        load_table(spark, experiment.model_folder(first_epoch - 1))
        if first_epoch
        else None
    )
    for epoch in range(first_epoch, max_context_length + 1):
        if experiment.has_stalled("val_loss", min_improvement, patience):
            break
        suffix = F.right("context", F.lit(epoch)).alias("context")
        new_counts_df = (
            totals_df.filter(F.col("split") == "train")
            .groupBy(suffix, "next_char")
            .agg(F.sum("n").alias("n"))
        )
        counts_df = save_table(
            counts_df.unionByName(new_counts_df) if epoch else new_counts_df,
            experiment.model_folder(epoch),
        )
        scored_df = predict(totals_df, CharModel(code_points, counts_df, epoch))
        losses = dict(
            scored_df.groupBy("split")
            .agg(F.sum(-F.log("probability") * F.col("n")) / F.sum("n"))
            .collect()
        )
        experiment.log_epoch(epoch, losses.get("train"), losses.get("test"))


def load_best(experiment: Experiment) -> CharModel:
    """Load the checkpoint with the lowest validation loss, along with its alphabet."""
    alphabet_df = load_table(experiment.spark, f"{experiment.folder}/alphabet")
    epoch = experiment.best_epoch()
    return CharModel(
        _code_points(alphabet_df),
        load_table(experiment.spark, experiment.model_folder(epoch)),
        epoch,
    )


def predict(windows_df: DataFrame, model: CharModel) -> DataFrame:
    """Add the `probability` of `next_char` given `context`, and the most likely character as `best_char`."""
    context_length = model.context_length

    def predict_batch(ngrams: NGrams, contexts: pa.Array, next_chars: pa.Array) -> list:
        ids = ngrams.encode(contexts, context_length)
        next_ids = ngrams.encode(next_chars, 1)[:, 0]
        return [
            ngrams.probabilities(ids, next_ids),
            ngrams.decode(ngrams.likeliest(ids)[:, None]),
        ]

    return _apply_model(
        windows_df,
        "context",
        "next_char",
        model,
        predict_batch,
        "probability double, best_char string",
    )


def generate(
    prompts_df: DataFrame,
    key_col: str,
    model: CharModel,
    length: int = GENERATED_LENGTH,
    temperature: float = TEMPERATURE,
    seed: int = 0,
) -> DataFrame:
    """Add `generated_text`: each `seed_text` plus `length` sampled characters, deterministic per `key_col` value.

    A broadcast model generates all characters in one pass. A joined model needs one pass per character.
    """
    context_length = model.context_length
    chars_per_pass = max(length, 1) if model.is_small else 1

    def generate_batch(ngrams: NGrams, texts: pa.Array, rng_counters: pa.Array) -> list:
        sample = ngrams.sampler(temperature)
        counters = rng_counters.to_numpy().astype(np.uint64)
        ids = np.empty((context_length + chars_per_pass, len(texts)), np.int32)
        ids[:context_length] = ngrams.encode(texts, context_length).T
        for step in range(chars_per_pass):
            ids[context_length + step] = sample(
                ids[step : step + context_length].T,
                (splitmix64_mix(counters + np.uint64(step)) >> 11) / 2**53,
            )
        return [ngrams.decode(ids[context_length:].T)]

    initial_counter = F.shiftrightunsigned(random_bits(seed, "generation", key_col), 2)
    texts_df = prompts_df.withColumns(
        {"_text": F.coalesce("seed_text", F.lit("")), "_draw_no": initial_counter}
    )
    checkpoint_folders: list[str] = []
    for n_generated in range(0, length, chars_per_pass):
        texts_df = (
            _replace_checkpoint(checkpoint_folders, texts_df)
            if n_generated
            else texts_df
        )
        extended_df = _apply_model(
            texts_df,
            "_text",
            "_draw_no",
            model,
            generate_batch,
            "_new string",
            [temperature],
        )
        updates = {
            "_text": F.concat("_text", "_new"),
            "_draw_no": F.col("_draw_no") + chars_per_pass,
        }
        texts_df = extended_df.withColumns(updates).drop("_new")
    generated = F.when(F.col("seed_text").isNotNull(), F.col("_text"))
    return texts_df.withColumn("generated_text", generated).drop("_text", "_draw_no")


def _replace_checkpoint(checkpoint_folders: list[str], df: DataFrame) -> DataFrame:
    """Checkpoint `df` to a new scratch folder and delete earlier checkpoints, so long loops keep only one."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "texts")
    checkpoint_df = save_table(df, folder)
    while checkpoint_folders:
        files.remove_temporary_folder(spark, checkpoint_folders.pop())
    checkpoint_folders.append(folder)
    return checkpoint_df


def _apply_model(
    df: DataFrame,
    text_col: str,
    extra_col: str,
    model: CharModel,
    batch_fn: Callable[..., list],
    schema: str,
    temperatures: Sequence[float] = (),
) -> DataFrame:
    """Add the columns in `schema`, computed by `batch_fn` from the n-grams, `text_col` and `extra_col`.

    `temperatures` lists the sampling temperatures that `batch_fn` uses.
    """
    result_schema = StructType.fromDDL(schema)
    code_points = model.code_points
    if model.is_small:
        # Smoothing needs several times the memory of its result, so run it once on the driver, not in every task.
        arrays = NGrams(code_points, model.counts.toArrow()).to_arrays(temperatures)
        broadcast = df.sparkSession.sparkContext.broadcast(arrays)

        @F.arrow_udf(result_schema)
        def apply_broadcast_model(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            ngrams = NGrams.from_arrays(*broadcast.value)
            for batch in batches:
                yield pa.StructArray.from_arrays(
                    batch_fn(ngrams, *batch), result_schema.names
                )

        return df.withColumn(
            "_added", apply_broadcast_model(text_col, extra_col)
        ).select(*df.columns, "_added.*")

    def apply_joined_model(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        columns = batch_fn(
            NGrams(code_points, counts),
            chunk[text_col].combine_chunks(),
            chunk[extra_col].combine_chunks(),
        )
        return pa.table(
            [*chunk.columns, *columns], [*chunk.column_names, *result_schema.names]
        )

    n_chunks = max(math.ceil(df.count() / CHUNK_ROWS), 1)
    chunked_df = df.withColumn(
        "_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(n_chunks))
    )
    suffixes = F.array(
        *(
            F.right(text_col, F.lit(length))
            for length in range(model.context_length + 1)
        )
    )
    contexts_df = chunked_df.select(
        F.col("_chunk").alias("chunk"), F.explode(suffixes).alias("context")
    ).distinct()
    cogrouped = chunked_df.groupBy("_chunk").cogroup(
        contexts_df.join(model.counts, "context").groupBy("chunk")
    )
    return cogrouped.applyInArrow(
        apply_joined_model,
        StructType([*chunked_df.schema, *result_schema]).toNullable(),
    ).drop("_chunk")


def _code_points(alphabet_df: DataFrame) -> np.ndarray:
    return np.sort(alphabet_df.select("code_point").toArrow()["code_point"].to_numpy())
