"""Helpers for building small tables and comparing results."""

import math
import os
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodreel.sources.tables import SCHEMAS

# Columns that jobs can assume are non-null, and tables that may contain duplicate rows.
NON_NULLABLE_COLUMNS = {
    "raw_posts": {"capture_id", "received_at"},
    "post_messages": {"delivery_id", "publish_ts", "delivered_at"},
    "post_archive": set(),
    "labeled_posts": {"line_no"},
    "word_vector_lines": {"line_no", "line_text"},
    "lexicon": {"word_form", "is_person", "is_stop"},
    "listing_pages": {"page_id", "url"},
    "title_candidates": {"query_text", "hit_rank"},
    "subtitle_links": {"film_id", "hit_rank"},
    "subtitle_files": {"file_name", "file_bytes"},
    "run_log_lines": {"study_id", "folder", "file_name", "line_no", "line_text"},
    "image_files": {"file_path"},
    "documents": {"doc_id"},
    "embeddings": {"vec_id"},
}
TABLES_ALLOWING_DUPLICATES = {"post_archive", "title_candidates", "subtitle_links"}


def at(time_of_day):
    """Return the UTC timestamp for a time of day on the air date, 2019-05-20."""
    return datetime.fromisoformat(f"2019-05-20T{time_of_day}").replace(tzinfo=UTC)


def collect_dicts(df, *order_by):
    """Collect a DataFrame's rows as dictionaries."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *order_by):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in collect_dicts(df, *order_by)]


def collect_column(df, column_name, *order_by):
    """Collect one column's values as a list."""
    return [row[column_name] for row in collect_dicts(df, *order_by)]


def read_table_rows(tables_dir, table_name):
    """Read an input table's rows as dictionaries without using Spark."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def make_arrow_table(table_name, rows):
    """Build an Arrow table with an input table's schema from tuples or dictionaries. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_table(spark, table_name, rows):
    """Build a DataFrame from the given rows using an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_stream_file(source_dir, table_name, rows):
    """Write a Parquet file to a streaming source directory, with a later mtime than any existing file."""
    source_dir = Path(source_dir)
    source_dir.mkdir(exist_ok=True)
    latest_mtime = max(
        (path.stat().st_mtime for path in source_dir.iterdir()),
        default=source_dir.stat().st_mtime,
    )
    path = source_dir / f"part-{len(list(source_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (latest_mtime + 1, latest_mtime + 1))


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to a list of values and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return collect_column(
        df.withColumn("result", function(df["value"])), "result", "number"
    )


def write_dirty_tables(tables_dir, output_dir):
    """Copy the tables in random row order, setting about 3% of each nullable column to null.

    In tables that allow duplicates, repeat one row until it makes up a third of the table.
    """
    rng = np.random.default_rng(0)
    for table_name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
        n_rows = table.num_rows
        for i, field in enumerate(table.schema):
            if field.name not in non_nullable:
                masked_indices = pc.if_else(
                    rng.random(n_rows) < 0.03, None, np.arange(n_rows)
                )
                table = table.set_column(
                    i, field, table[field.name].take(masked_indices)
                )
        duplicate_indices = np.full(
            n_rows // 2 if table_name in TABLES_ALLOWING_DUPLICATES else 0, n_rows // 2
        )
        pq.write_table(
            table.take(rng.permutation([*range(n_rows), *duplicate_indices])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def run_sql(tables_dir, sql):
    """Run a DuckDB query against the input tables and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.2000} != {expected_row!r:.2000}"


def assert_proportions(labels, proportions):
    """Assert that each label occurs in approximately its expected proportion."""
    counts = Counter(labels)
    assert counts.keys() <= proportions.keys()
    for label, proportion in proportions.items():
        assert abs(counts[label] - proportion * counts.total()) <= 2 * math.sqrt(
            counts.total()
        ), counts


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(function):
    """Call `function` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return function(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _sort_key(row):
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    non_floats = [None if isinstance(value, float) else [value] for value in values]
    return repr(non_floats), [
        round(value, 7) for value in values if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
