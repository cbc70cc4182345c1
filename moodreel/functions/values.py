"""General helpers for scalars and arrays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark does not eliminate common subexpressions inside lambdas or conditionals, so an expensive expression
    would otherwise be recomputed for each reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison covers both.
    return F.when(F.abs(number) < float("inf"), number)


def recode(code: Column, mapping: Mapping) -> Column:
    """Map codes to new values using a small mapping. Return null for null or unmapped codes."""
    return F.coalesce(*(F.when(code == old, new) for old, new in mapping.items()))


def array_sum(numbers: Column) -> Column:
    """Sum an array in double precision. Return 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def take_last(items: Column, count: int) -> Column:
    """Return the last `count` elements of an array, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(items), 1, count))


def pad_left(ids: Column, length: int) -> Column:
    """Left-pad `ids` with zeros to `length`, or keep only the last `length` elements if it is longer."""
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), ids), -length, length)


def value_counts(items: Column) -> Column:
    """Count each distinct value in a null-free array, returning `(value, n)` structs in ascending order of value."""

    def count_runs(sorted_items: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_items,
                lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, run_index: F.struct(
                    sorted_items[end].alias("value"),
                    (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))).alias(
                        "n"
                    ),
                ),
            ),
        )

    return let(F.sort_array(items), count_runs)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers. The stride doubles each pass to avoid per-element array appends."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(levels, lambda level: F.pow(F.lit(2), level).cast("int")),
            array,
            apply_stride,
        )

    return let(values.cast("array<bigint>"), scan)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array."""
    return prefix_scan(values, lambda left, right: left + right)
