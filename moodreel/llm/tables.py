"""Input tables for the training-data jobs. Each is stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table. It must have the columns in SCHEMAS, but their types come from the Parquet files."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
