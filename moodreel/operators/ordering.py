"""Row numbering and running aggregates over ordered groups that may be too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodreel.sources.scratch import materialize

MAX_GROUP_ROWS = 250_000

_SLICE = "_slice"


@dataclass(frozen=True)
class GroupOrdering:
    """Compute aggregates over the preceding rows in each group of the DataFrame returned with it by `order_groups`.

    Windows run within one slice (range partition) of a group, then combine with the aggregates of preceding slices.
    """

    group_by: tuple[str, ...]
    order_by: tuple[Column | str, ...]
    is_sliced: bool

    def position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 0-based row number within each group."""
        return self.sum_before(df, output_col, F.lit(1))

    def sum_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the sum of `value` over the preceding rows, or 0 if there are none."""
        return self._before(
            df, output_col, value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def min_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the minimum non-null `value` over the preceding rows, or null if there is none."""
        return self._before(df, output_col, value, F.min, F.least)

    def max_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum non-null `value` over the preceding rows, or null if there is none."""
        return self._before(df, output_col, value, F.max, F.greatest)

    def _before(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable,
        combine: Callable,
    ) -> DataFrame:
        partition_cols = [*self.group_by, _SLICE]
        slice_running_agg = aggregate(value).over(
            _preceding_rows_window(partition_cols, self.order_by)
        )
        if not self.is_sliced:
            return df.withColumn(output_col, combine(slice_running_agg, F.lit(None)))

        # Only a group that spans a slice boundary has a carry-over, so the broadcast has at most one row per slice.
        carry_over = (
            df.groupBy(*partition_cols)
            .agg(aggregate(value).alias("_total"))
            .select(
                F.struct(*partition_cols).alias("_part"),
                aggregate("_total")
                .over(_preceding_rows_window(self.group_by, [_SLICE]))
                .alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        join_condition = reduce(
            and_,
            (
                F.col(column).eqNullSafe(F.col("_part")[column])
                for column in partition_cols
            ),
        )
        joined = df.join(F.broadcast(carry_over), join_condition, "left")
        return joined.withColumn(
            output_col, combine(slice_running_agg, F.col("_carried"))
        ).drop("_part", "_carried")


def order_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> tuple[DataFrame, GroupOrdering]:
    """Prepare a DataFrame for running aggregates. `order_by` must uniquely identify rows within a group.

    If any group exceeds `max_group_rows`, the data is range-partitioned into slices of similar size and materialized,
    which keeps the sampled boundaries stable across task retries. An empty `group_by` treats the whole table as one
    group. The returned DataFrame includes a helper column that the caller must keep until its final select.
    """
    is_sliced = (
        not df.groupBy(*group_by)
        .count()
        .filter(F.col("count") > max_group_rows)
        .isEmpty()
    )
    if is_sliced:
        n_slices = _get_slice_count(df)
        partitioned = df.repartitionByRange(n_slices, *group_by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        df = materialize(partitioned, "slices").repartitionById(n_slices, _SLICE)
    else:
        df = df.withColumn(_SLICE, F.lit(0))
    return df, GroupOrdering(tuple(group_by), tuple(order_by), is_sliced)


def rank_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
    first: int = 1,
) -> DataFrame:
    """Return the top `n` rows by `order_by`, with ranks starting at `first` in `output_col`.

    Each task keeps only its local top rows, so the unpartitioned window ranks at most `n` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)) + (first - 1)
    return df.orderBy(*order_by).limit(n).withColumn(output_col, rank)


def _get_slice_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
