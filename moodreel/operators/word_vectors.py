"""Parse pretrained word vectors from text lines, each containing a word followed by its vector components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.text import find_all
from moodreel.functions.values import finite_or_null
from moodreel.operators.layout import with_pushdown_barrier

VECTOR_DIMENSIONS = 50

# A cast alone would also accept hexadecimal numbers and type suffixes such as '1f'.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_VECTOR_LINE_PATTERN = rf"(?U)\A\s*+\S++(?:\s++{_DECIMAL_PATTERN})*+\s*+\z"


def parse_vector_lines(
    lines: DataFrame, dimensions: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Add `word`, `vector` and `defect` ('wrong_length', 'not_a_number' or null) to `(line_no, line_text)` rows."""
    with_fields = with_pushdown_barrier(
        lines, "_fields", find_all(F.col("line_text"), r"(?U)\S+")
    )
    parsed = with_pushdown_barrier(
        with_fields,
        "vector",
        F.slice("_fields", 2, dimensions).try_cast("array<float>"),
    )
    is_numeric = F.col("line_text").rlike(_VECTOR_LINE_PATTERN) & F.forall(
        "vector", lambda x: finite_or_null(x).isNotNull()
    )
    defect = F.when(F.size("_fields") != dimensions + 1, "wrong_length").when(
        ~is_numeric, "not_a_number"
    )
    return parsed.select(
        *lines.columns,
        F.get("_fields", 0).alias("word"),
        "vector",
        defect.alias("defect"),
    )


def get_latest_vectors(parsed_lines: DataFrame) -> DataFrame:
    """Return `(word, line_no, vector)` from the last valid line for each word."""
    return (
        parsed_lines.filter(F.col("defect").isNull())
        .groupBy("word")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("vector", "line_no").alias("vector"),
        )
    )
