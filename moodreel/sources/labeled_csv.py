"""CSV I/O for labelled training posts: no header, Latin-1, all fields quoted and embedded quotes doubled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {
    "sentiment": "int",
    "id": "bigint",
    "time_text": "string",
    "query_text": "string",
    "username": "string",
    "text": "string",
}

_CSV_OPTIONS = {
    "encoding": "ISO-8859-1",
    # With line separator auto-detection, the reader would also normalize line endings inside quoted fields.
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_labeled_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read labelled posts from a CSV file or folder. Empty fields become null.

    Multiline mode allows line breaks in fields but reads each file in one task. Set `multiline=False` to split files.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path, multiLine=multiline)
    )


def write_labeled_csv(posts_df: DataFrame, folder: str) -> None:
    """Write labelled posts to a new folder, replacing each non-Latin-1 character with a single '?'."""
    columns = [
        F.regexp_replace(F.col(name).cast("string"), r"[^\x00-\xff]", "?").alias(name)
        for name in FIELDS
    ]
    posts_df.select(*columns).write.options(**_CSV_OPTIONS).csv(folder, quoteAll=True)
