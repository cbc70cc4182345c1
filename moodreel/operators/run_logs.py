"""Parse training log lines, `(study_id, folder, file_name, line_no, line_text)`, into typed records.

Each parser keeps every line from its folders and adds `defect`: the rejection reason, or null for a valid line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.strict_json import (
    as_finite_number,
    as_integer,
    as_string,
    parse_array,
    parse_members,
    parse_object,
)
from moodreel.functions.values import recode
from moodreel.operators.layout import with_pushdown_barrier

# Study folders and, for those with one file per run, the optimizer's index in the underscore-separated file name.
EXPERIMENTS_FOLDER = "training_files/"
BATCHES_FOLDER = "batches"
SWEEPS_FOLDER = "learning_rates"
OPTIMIZER_NAME_POSITION = {"vanilla": 1, "pretrained": 2}

LINE_COLUMNS = ("study_id", "folder", "file_name", "line_no", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by a parser, with their source location and the rejection `reason`."""
    return parsed.filter(F.col("defect").isNotNull()).select(
        *LINE_COLUMNS, F.col("defect").alias("reason")
    )


def parse_epoch_lines(lines: DataFrame) -> DataFrame:
    """Parse the `.json` files in the experiment folders. An integer epoch is required; other fields are nullable."""
    epoch_lines = lines.filter(
        F.col("folder").startswith(EXPERIMENTS_FOLDER)
        & F.col("file_name").endswith(".json")
    )
    parsed = with_pushdown_barrier(
        epoch_lines,
        "json",
        parse_object(F.col("line_text"), "epoch", "loss", "val_loss", "time"),
    )
    epoch = as_integer(F.col("json.epoch"), "int")
    return parsed.select(
        *LINE_COLUMNS,
        F.substr("folder", F.lit(len(EXPERIMENTS_FOLDER) + 1)).alias("experiment"),
        epoch.alias("epoch"),
        as_finite_number(F.col("json.loss")).alias("loss"),
        as_finite_number(F.col("json.val_loss")).alias("val_loss"),
        as_finite_number(F.col("json.time")).alias("unix_time"),
        F.when(F.col("json").isNull(), "bad_json")
        .when(epoch.isNull(), "no_epoch")
        .alias("defect"),
    )


def get_valid_epoch_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from `parse_epoch_lines`."""
    columns = [
        "study_id",
        "experiment",
        "file_name",
        "line_no",
        "epoch",
        "loss",
        "val_loss",
        "unix_time",
    ]
    return parsed.filter(F.col("defect").isNull()).select(*columns)


def select_run_lines(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Select lines from one-file-per-run folders and add the `optimizer` parsed from the file name, if present."""
    optimizer = F.get(
        F.split("file_name", "_"), recode(F.col("folder"), OPTIMIZER_NAME_POSITION)
    )
    return lines.filter(F.col("folder").isin(*folders)).withColumn(
        "optimizer", optimizer
    )


def parse_run_lines(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Parse one-file-per-run logs, collecting all finite numeric fields of each line into the `metrics` map."""
    members = F.map_from_entries(parse_members(F.col("line_text")))
    metrics = F.transform_values(members, lambda _, value: as_finite_number(value))
    parsed = with_pushdown_barrier(
        select_run_lines(lines, folders),
        "metrics",
        F.map_filter(metrics, lambda _, x: x.isNotNull()),
    )
    defect = F.when(F.col("optimizer").isNull(), "misnamed_file").when(
        F.col("metrics").isNull(), "bad_json"
    )
    return parsed.withColumn("defect", defect)


def get_valid_run_epochs(parsed: DataFrame) -> DataFrame:
    """Return valid `parse_run_lines` rows that have a metric. Line n is epoch n, so invalid lines do not shift epochs."""
    valid_lines = parsed.filter(F.col("defect").isNull() & (F.size("metrics") > 0))
    return valid_lines.select(
        "study_id",
        "folder",
        "file_name",
        "optimizer",
        F.col("line_no").alias("epoch"),
        "metrics",
    )


def unpivot_metrics(epochs: DataFrame) -> DataFrame:
    """Unpivot the output of `get_valid_run_epochs` to one row per epoch and `metric`, with its `metric_value`."""
    return epochs.select(
        *epochs.drop("metrics").columns,
        F.explode("metrics").alias("metric", "metric_value"),
    )


def parse_batch_lines(lines: DataFrame) -> DataFrame:
    """Parse per-batch logs. A valid batch requires an epoch, a split, a positive size and a finite loss."""
    batch_lines = lines.filter(F.col("folder") == BATCHES_FOLDER)
    parsed = with_pushdown_barrier(
        batch_lines,
        "json",
        parse_object(F.col("line_text"), "epoch", "split", "size", "loss"),
    )
    size = as_integer(F.col("json.size"))
    fields = {
        "epoch": as_integer(F.col("json.epoch"), "int"),
        "split": as_string(F.col("json.split")),
        "size": F.when(size > 0, size),
        "loss": as_finite_number(F.col("json.loss")),
    }
    typed_batches = with_pushdown_barrier(
        parsed,
        "batch",
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )
    null_checks = (
        F.when(F.col("batch")[name].isNull(), f"no_{name}") for name in fields
    )
    defect = F.coalesce(F.when(F.col("json").isNull(), "bad_json"), *null_checks)
    return typed_batches.select(*LINE_COLUMNS, "batch.*", defect.alias("defect"))


def parse_sweeps(lines: DataFrame) -> DataFrame:
    """Return one row per study and `sweep` with `rates` and `losses` arrays, each null if missing or malformed.

    Here `defect` is informational only: the steps that are present remain usable.
    """
    file_name_pattern = r"(?s)\A(.*)_(lr|loss)\.json\z"
    first_lines = lines.filter(
        (F.col("folder") == SWEEPS_FOLDER) & (F.col("line_no") == 1)
    )
    parsed = first_lines.filter(F.col("file_name").rlike(file_name_pattern)).select(
        "study_id",
        F.regexp_extract("file_name", file_name_pattern, 1).alias("sweep"),
        F.regexp_extract("file_name", file_name_pattern, 2).alias("kind"),
        F.transform(parse_array(F.col("line_text")), as_finite_number).alias("numbers"),
    )
    sweeps = parsed.groupBy("study_id", "sweep").agg(
        F.max(F.when(F.col("kind") == "lr", F.col("numbers"))).alias("rates"),
        F.max(F.when(F.col("kind") == "loss", F.col("numbers"))).alias("losses"),
        F.count("*").alias("n_files"),
    )
    defect = (
        F.when(F.col("n_files") < 2, "missing_list")
        .when(F.col("rates").isNull() | F.col("losses").isNull(), "broken_list")
        .when(F.size("rates") != F.size("losses"), "unequal_lengths")
    )
    return sweeps.withColumn("defect", defect).drop("n_files")
