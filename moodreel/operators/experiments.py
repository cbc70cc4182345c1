"""Compare experiments by their epoch records, and runs by their batch losses and learning rate sweeps."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.operators.ordering import MAX_GROUP_ROWS, GroupOrdering, order_groups

EXPERIMENT_KEY = ("study_id", "experiment")
CHECKPOINT_PERIOD = 5


def format_experiment_name(units: int, dropout: float, layers: int) -> str:
    """The folder name of a model setting: units and dropout once per layer, as in '512.0.7.512.0.7'."""
    return ".".join(f"{units}.{dropout}" for _ in range(layers))


def build_loss_curves(
    records: DataFrame, analyses: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the 'training' and 'test' loss by `record_no` for the experiments in each named analysis."""
    selected_records = records.filter(
        F.col("experiment").isin(sorted(set().union(*analyses.values())))
    )
    numbered, _ = _numbered(selected_records)
    analysis_labels = [
        F.when(F.col("experiment").isin(*experiments), name)
        for name, experiments in analyses.items()
    ]
    return (
        numbered.withColumn(
            "analysis", F.explode(F.array_compact(F.array(*analysis_labels)))
        )
        .withColumnsRenamed({"loss": "training", "val_loss": "test"})
        .unpivot(
            ["study_id", "analysis", "experiment", "record_no", "epoch"],
            ["training", "test"],
            "series",
            "loss",
        )
        .select(
            "study_id", "analysis", "experiment", "series", "record_no", "epoch", "loss"
        )
    )


def mark_checkpoints(
    records: DataFrame,
    period: int = CHECKPOINT_PERIOD,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Flag each record that strictly improves on the best validation loss so far, and every `period`-th record."""
    numbered, ordering = _numbered(records, max_group_rows)
    is_new_best = F.coalesce(
        F.col("val_loss") < F.col("earlier_best"), F.col("val_loss").isNotNull()
    )
    return ordering.min_before(numbered, "earlier_best", F.col("val_loss")).select(
        *EXPERIMENT_KEY,
        "record_no",
        "epoch",
        "val_loss",
        is_new_best.alias("is_best"),
        ((F.col("record_no") + 1) % period == 0).alias("is_periodic"),
    )


def compute_epoch_durations(records: DataFrame) -> DataFrame:
    """Compute each experiment's mean seconds between timestamped records, including pauses between resumed runs.

    In epoch order, the intervals sum to the last timestamp minus the first, so no sort is needed.
    """
    epoch_time = F.when(F.col("unix_time").isNotNull(), F.struct("epoch", "unix_time"))
    n_records = F.count("unix_time")
    elapsed_seconds = F.max(epoch_time)["unix_time"] - F.min(epoch_time)["unix_time"]
    return records.groupBy(*EXPERIMENT_KEY).agg(
        n_records.alias("n_records"),
        F.try_divide(elapsed_seconds, n_records - 1).alias("mean_seconds"),
    )


def summarize_grid_search(
    records: DataFrame,
    units: Sequence[int],
    dropouts: Sequence[float],
    layers: Sequence[int],
) -> DataFrame:
    """Return the record count, best validation loss and best epoch per study and hyperparameter combination."""
    param_grid = list(product(units, dropouts, layers))
    names = [format_experiment_name(*params) for params in param_grid]
    grid = F.arrays_zip(*(F.lit(list(values)) for values in (names, *zip(*param_grid))))

    best = F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch")))
    # Group experiments outside the grid under an empty name, so the grid size bounds the size of each study's map.
    study_results = (
        records.withColumn(
            "name",
            F.when(F.col("experiment").isin(names), F.col("experiment")).otherwise(""),
        )
        .groupBy("study_id", "name")
        .agg(
            F.struct(F.count("*").alias("n_records"), best.alias("best")).alias(
                "result"
            )
        )
        .groupBy("study_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "result"))).alias(
                "results"
            )
        )
    )
    result = F.col("results")[F.col("experiment")]
    return study_results.select(
        "*", F.inline(grid).alias("experiment", "units", "dropout", "layers")
    ).select(
        *EXPERIMENT_KEY,
        "units",
        "dropout",
        "layers",
        F.zeroifnull(result["n_records"]).alias("n_records"),
        result["best"]["val_loss"].alias("best_val_loss"),
        result["best"]["epoch"].alias("best_epoch"),
    )


def compute_epoch_losses(batches: DataFrame) -> DataFrame:
    """Compute the mean loss per example for each run, epoch and split, so batches are weighted by size."""
    return batches.groupBy("study_id", "file_name", "epoch", "split").agg(
        F.count("*").alias("n_batches"),
        F.sum("size").alias("n_examples"),
        (F.sum("loss") / F.sum("size")).alias("mean_loss"),
    )


def explode_sweep_steps(sweeps: DataFrame) -> DataFrame:
    """Zip each sweep's `rates` and `losses` into one row per 0-based step, padding the shorter array with nulls."""
    rates, losses = (F.coalesce(name, F.array()) for name in ("rates", "losses"))
    pairs = F.zip_with(
        rates,
        losses,
        lambda rate, loss: F.struct(rate.alias("learning_rate"), loss.alias("loss")),
    )
    steps = sweeps.select(
        "study_id", "sweep", F.posexplode(pairs).alias("step", "pair")
    )
    return steps.select("study_id", "sweep", "step", "pair.*")


def _numbered(
    records: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, GroupOrdering]:
    order_by = ["epoch", F.asc_nulls_last("unix_time"), "file_name", "line_no"]
    df, ordering = order_groups(records, EXPERIMENT_KEY, order_by, max_group_rows)
    return (
        ordering.position(df, "record_no").withColumn(
            "record_no", F.col("record_no").cast("int")
        ),
        ordering,
    )
