"""Append-only epoch logs, stored as JSON Lines and partitioned by experiment (`experiment=<name>`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {"ignoreNullFields": "false"}

_SCHEMA = "study_id bigint, epoch int, loss double, val_loss double, time double, experiment string"


def to_log_rows(records: DataFrame) -> DataFrame:
    """Convert epoch records to the log schema, URL-encoding the experiment name for use in partition paths."""
    # Escape a leading underscore, because Spark reserves __HIVE_DEFAULT_PARTITION__ for empty partition values.
    partition_value = F.regexp_replace(F.url_encode("experiment"), "^_", "%5F")
    return records.select(
        "study_id",
        "epoch",
        "loss",
        "val_loss",
        F.col("unix_time").alias("time"),
        partition_value.alias("experiment"),
    )


def append_epoch_logs(records: DataFrame, folder: str) -> None:
    """Append epoch records to their experiment partitions, creating any that are missing."""
    # Rebalancing gives a small experiment one file rather than one per task, and still splits a large one.
    log_rows = to_log_rows(records).hint("rebalance", "experiment")
    log_rows.write.mode("append").options(**WRITE_OPTIONS).partitionBy(
        "experiment"
    ).json(folder)


def read_collected_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the collected logs. The explicit schema stops an experiment name like '512.0' being inferred as a number."""
    experiment = F.coalesce(F.url_decode("experiment"), F.lit(""))
    log_rows = spark.read.schema(_SCHEMA).json(folder)
    return log_rows.select(
        "study_id",
        experiment.alias("experiment"),
        "epoch",
        "loss",
        "val_loss",
        F.col("time").alias("unix_time"),
    )
