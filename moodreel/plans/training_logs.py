"""Queries that load training logs and compare runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodreel.jobs import training_logs as jobs
from moodreel.operators import experiments, replay, run_logs
from moodreel.operators.experiments import format_experiment_name
from moodreel.operators.layout import ensure_parallelism
from moodreel.sources.epoch_logs import append_epoch_logs, read_collected_logs
from moodreel.sources.scratch import materialize, create_scratch_folder
from moodreel.sources.tables import read_table, stream_table
from moodreel.streaming.log_collector import start_log_collector

# Hyperparameter grid. Each analysis varies one factor from the baseline of 512 units, 0.7 dropout and two layers.
UNITS = (128, 256, 512)
DROPOUTS = (0.0, 0.35, 0.7)
LAYERS = (1, 2, 3)
ANALYSES = {
    "dropout": [format_experiment_name(512, dropout, 2) for dropout in DROPOUTS],
    "layers": [format_experiment_name(512, 0.7, layers) for layers in LAYERS],
    "hidden units": [format_experiment_name(units, 0.7, 2) for units in UNITS],
    "data": [
        format_experiment_name(512, 0.7, 2),
        f"{format_experiment_name(512, 0.7, 2)}.full",
    ],
}


def read_epoch_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the epoch logs of all experiments into typed rows."""
    return jobs.load_epoch_records(
        _read_log_lines(spark, tables_dir), create_scratch_folder(spark, "logs")
    )


def append_jsonl_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all epoch records in one batch as JSON Lines partitioned by experiment, and read them back."""
    log_dir = create_scratch_folder(spark, "logs")
    append_epoch_logs(_load_epoch_records(spark, tables_dir), log_dir)
    return read_collected_logs(spark, log_dir)


def stream_append_epoch_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the epoch records to a sink partitioned by experiment, and read them back."""
    work_dir = create_scratch_folder(spark, "collector")
    lines = stream_table(spark, tables_dir, "run_log_lines")
    start_log_collector(lines, f"{work_dir}/logs", work_dir).awaitTermination()
    return read_collected_logs(spark, f"{work_dir}/logs")


def experiment_loss_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return training and test loss curves for the experiments in each analysis."""
    return experiments.build_loss_curves(read_epoch_logs(spark, tables_dir), ANALYSES)


def checkpoint_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the epoch records that trigger best-so-far and periodic checkpoints."""
    return experiments.mark_checkpoints(
        materialize(_load_epoch_records(spark, tables_dir), "records")
    )


def mean_epoch_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each experiment's mean epoch duration in seconds."""
    return experiments.compute_epoch_durations(_load_epoch_records(spark, tables_dir))


def experiment_grid_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which hyperparameter combinations each study ran, with their best validation loss."""
    return experiments.summarize_grid_search(
        _load_epoch_records(spark, tables_dir), UNITS, DROPOUTS, LAYERS
    )


def mean_epoch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the per-batch logs into mean loss per example by run, epoch and split."""
    batches = run_logs.parse_batch_lines(_read_log_lines(spark, tables_dir))
    return experiments.compute_epoch_losses(batches.filter(F.col("defect").isNull()))


def read_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all per-run log files into one row per run, epoch and metric."""
    return jobs.load_run_metrics(
        _read_log_lines(spark, tables_dir),
        create_scratch_folder(spark, "logs"),
        "vanilla",
        "pretrained",
    )


def vanilla_accuracy_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return accuracy bands per optimizer and epoch for the runs trained from scratch."""
    return jobs.compare_vanilla_runs(
        _read_log_lines(spark, tables_dir), create_scratch_folder(spark, "logs")
    )


def pretrained_accuracy_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return accuracy bands per optimizer and epoch for the fine-tuning runs."""
    return jobs.compare_pretrained_runs(
        _read_log_lines(spark, tables_dir), create_scratch_folder(spark, "logs")
    )


def lr_sweep_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the loss at each learning rate in each sweep."""
    return jobs.align_lr_sweeps(
        _read_log_lines(spark, tables_dir), create_scratch_folder(spark, "logs")
    )


def early_stop_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the epoch at which early stopping would have ended each run trained from scratch."""
    return replay.simulate_early_stopping(_load_vanilla_epochs(spark, tables_dir))


def plateau_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate halving the learning rate on plateau and return the per-epoch rate for each run trained from scratch."""
    return replay.simulate_reduce_lr_on_plateau(_load_vanilla_epochs(spark, tables_dir))


def _read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "run_log_lines"))


def _load_epoch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_logs.get_valid_epoch_records(
        run_logs.parse_epoch_lines(_read_log_lines(spark, tables_dir))
    )


def _load_vanilla_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_logs.get_valid_run_epochs(
        run_logs.parse_run_lines(_read_log_lines(spark, tables_dir), ["vanilla"])
    )
