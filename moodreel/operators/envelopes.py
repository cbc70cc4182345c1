"""Min/max metric envelopes across each optimizer's runs, and rescaling of runs logged on a different scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.operators.lookups import join_lookup

RUN_KEY = ("study_id", "file_name")


def get_first_runs(runs: DataFrame, optimizer: str) -> DataFrame:
    """Return `(study_id, file_name)` for each study's first run with `optimizer`, by file name."""
    return (
        runs.filter(F.col("optimizer") == optimizer)
        .groupBy("study_id")
        .agg(F.min("file_name").alias("file_name"))
    )


def repair_runs(
    metrics: DataFrame, runs: DataFrame, metric: str, divisor: float, max_epoch: int
) -> DataFrame:
    """Divide `metric` by `divisor` and drop epochs after `max_epoch` for the given `runs`, matched on `RUN_KEY`."""
    target_runs = runs.select(*RUN_KEY).distinct().withColumn("is_named", F.lit(True))
    rescaled = F.when(
        F.col("is_named") & (F.col("metric") == metric), F.col("metric_value") / divisor
    )
    return (
        join_lookup(metrics, target_runs, RUN_KEY)
        .filter(F.col("is_named").isNull() | (F.col("epoch") <= max_epoch))
        .withColumn("metric_value", F.coalesce(rescaled, "metric_value"))
        .select(*metrics.columns)
    )


def compute_metric_envelopes(
    metrics: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Compute the run count, minimum and maximum of each requested metric per study, optimizer and epoch."""
    return (
        metrics.filter(F.col("metric").isin(*metric_names))
        .groupBy("study_id", "optimizer", "metric", "epoch")
        .agg(
            F.count("*").alias("n_runs"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
    )
