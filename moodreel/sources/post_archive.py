"""The archive table of scored posts, which analysts query with SQL."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodreel.functions.times import utc_date
from moodreel.sources.tables import SCHEMAS

VIEW_NAME = "posts"


def append_posts(posts_df: DataFrame, folder: str) -> None:
    """Append posts to the archive, partitioned by UTC `posted_date`. The archive is created if it does not exist."""
    conformed_df = posts_df.to(StructType.fromDDL(SCHEMAS["post_archive"]))
    dated_df = conformed_df.withColumn("posted_date", utc_date(F.col("posted_at")))
    dated_df.hint("rebalance", "posted_date").write.mode("append").partitionBy(
        "posted_date"
    ).parquet(folder)


def query_posts(
    spark: SparkSession,
    folder: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the archive as the temporary view `posts`, binding `:name` markers from `parameters`."""
    archive_df = spark.read.schema(
        f"{SCHEMAS['post_archive']}, posted_date date"
    ).parquet(folder)
    archive_df.createOrReplaceTempView(VIEW_NAME)
    try:
        return spark.sql(sql, args=dict(parameters or {}))
    finally:
        spark.catalog.dropTempView(VIEW_NAME)
