"""Jobs that load training logs, quarantine malformed lines in `work_dir` and compare runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.operators import envelopes, experiments, run_logs
from moodreel.sources.scratch import materialize
from moodreel.sources.stored import save_table

# The run that logs accuracy as a percentage also trained beyond the epoch count shared by the other runs.
PERCENT_OPTIMIZER = "adam"
COMPARED_EPOCHS = 150


def load_epoch_records(lines: DataFrame, work_dir: str) -> DataFrame:
    """Parse experiment epoch logs into typed records."""
    return run_logs.get_valid_epoch_records(
        _quarantine_invalid_records(run_logs.parse_epoch_lines(lines), work_dir)
    )


def load_run_metrics(lines: DataFrame, work_dir: str, *folders: str) -> DataFrame:
    """Return one row per run, epoch and metric from the given folders, which contain one log file per run."""
    parsed = _quarantine_invalid_records(
        run_logs.parse_run_lines(lines, folders), work_dir
    )
    return run_logs.unpivot_metrics(run_logs.get_valid_run_epochs(parsed))


def compare_vanilla_runs(
    lines: DataFrame, work_dir: str, percent_runs: DataFrame | None = None
) -> DataFrame:
    """Compute accuracy envelopes for runs trained from scratch.

    Runs listed by `(study_id, file_name)` in `percent_runs` (by default, each study's first Adam run) are first
    rescaled from percentages to fractions and truncated to `COMPARED_EPOCHS`.
    """
    if percent_runs is None:
        percent_runs = envelopes.get_first_runs(
            run_logs.select_run_lines(lines, ["vanilla"]), PERCENT_OPTIMIZER
        )
    metrics = load_run_metrics(lines, work_dir, "vanilla")
    normalized_metrics = envelopes.repair_runs(
        metrics, percent_runs, "acc", 100, COMPARED_EPOCHS
    )
    return envelopes.compute_metric_envelopes(normalized_metrics, ["acc", "val_acc"])


def compare_pretrained_runs(lines: DataFrame, work_dir: str) -> DataFrame:
    """Compute accuracy envelopes for fine-tuning runs."""
    return envelopes.compute_metric_envelopes(
        load_run_metrics(lines, work_dir, "pretrained"), ["acc_train", "acc_val"]
    )


def align_lr_sweeps(lines: DataFrame, work_dir: str) -> DataFrame:
    """Explode learning rate sweeps into steps. Report missing, malformed or unequal-length lists in `odd_sweeps`."""
    sweeps = materialize(run_logs.parse_sweeps(lines), "sweeps")
    invalid_sweeps = sweeps.filter(F.col("defect").isNotNull()).select(
        "study_id", "sweep", F.col("defect").alias("reason")
    )
    save_table(invalid_sweeps, f"{work_dir}/odd_sweeps")
    return experiments.explode_sweep_steps(sweeps)


def _quarantine_invalid_records(parsed: DataFrame, work_dir: str) -> DataFrame:
    # Materialize so each line is parsed only once. The raw text is only needed for invalid lines.
    text_if_invalid = F.when(F.col("defect").isNotNull(), F.col("line_text"))
    materialized = materialize(parsed.withColumn("line_text", text_if_invalid), "lines")
    save_table(run_logs.get_rejected_lines(materialized), f"{work_dir}/quarantine")
    return materialized
