"""Simulate early stopping and learning rate reduction on plateau for completed training runs.

Both rules update the best value only when an epoch improves on it by more than `min_delta`. Finding those epochs is
sequential, but each one must be better than all earlier epochs. A scalable running minimum therefore selects the
candidates, a sequential scan processes them in bounded-size blocks, and running aggregates derive the results.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.operators.envelopes import RUN_KEY
from moodreel.operators.ordering import MAX_GROUP_ROWS, GroupOrdering, order_groups
from moodreel.sources.scratch import materialize

MIN_DELTA = 0.005
BLOCK_EPOCHS = MAX_GROUP_ROWS

# Takes `(cost, best)` and returns whether the cost improves on the current best by enough to replace it.
ImprovementPredicate = Callable[[float, float], bool]


def simulate_early_stopping(
    epochs: DataFrame,
    metric: str = "val_loss",
    min_delta: float = MIN_DELTA,
    patience: int = 5,
    block_epochs: int = BLOCK_EPOCHS,
) -> DataFrame:
    """Find each run's first `patience`-epoch stretch with no decrease in `metric`, if any, and the best epoch until then."""
    with_wait, _ = _with_epochs_since_best(
        epochs,
        F.col("metrics")[metric],
        lambda loss, best: loss + min_delta < best,
        block_epochs,
    )
    first_stop = F.min(F.when(F.col("wait") == patience, F.struct("epoch", "best")))
    best = F.when(first_stop.isNotNull(), first_stop["best"]).otherwise(F.max("best"))
    return with_wait.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_epochs"),
        first_stop["epoch"].alias("stop_epoch"),
        best["epoch"].alias("best_epoch"),
        best["cost"].alias(f"best_{metric}"),
    )


def simulate_reduce_lr_on_plateau(
    epochs: DataFrame,
    metric: str = "val_acc",
    min_delta: float = MIN_DELTA,
    patience: int = 3,
    initial_rate: float = 0.001,
    factor: float = 0.5,
    block_epochs: int = BLOCK_EPOCHS,
) -> DataFrame:
    """Return each epoch's `learning_rate`, setting `is_cut` after every `patience` epochs with no increase in `metric`."""
    negated_metric = -F.col("metrics")[metric]
    with_wait, ordering = _with_epochs_since_best(
        epochs, negated_metric, lambda cost, best: cost < best - min_delta, block_epochs
    )
    flagged = with_wait.withColumn(
        "is_cut", (F.col("wait") > 0) & (F.col("wait") % patience == 0)
    )
    with_counts = ordering.sum_before(flagged, "n_cuts", F.col("is_cut").cast("int"))
    return with_counts.select(
        *RUN_KEY,
        "epoch",
        (initial_rate * F.pow(factor, "n_cuts")).alias("learning_rate"),
        "is_cut",
    )


def _with_epochs_since_best(
    epochs: DataFrame,
    cost: Column,
    is_improvement: ImprovementPredicate,
    block_epochs: int,
) -> tuple[DataFrame, GroupOrdering]:
    """Return each epoch with the `best` epoch so far and the epochs since then (`wait`), plus the group ordering."""
    costs = materialize(epochs.select(*RUN_KEY, "epoch", cost.alias("cost")), "costs")
    rows, ordering = order_groups(costs, RUN_KEY, ["epoch"], block_epochs)

    is_new_min = F.coalesce(F.col("cost") < F.col("lowest"), F.col("cost").isNotNull())
    candidates = ordering.position(
        ordering.min_before(rows, "lowest", F.col("cost")).filter(is_new_min),
        "record_no",
    )
    improvements = _find_improving_epochs(
        candidates, is_improvement, block_epochs
    ).withColumn("improves", F.lit(True))

    flagged = ordering.position(
        rows.join(improvements, [*RUN_KEY, "epoch"], "left"), "position"
    )
    new_best = F.when(F.col("improves"), F.struct("position", "epoch", "cost"))
    with_best = ordering.max_before(flagged, "best", new_best).withColumn(
        "best", F.coalesce(new_best, "best")
    )
    return (
        with_best.withColumn(
            "wait", F.col("position") - F.coalesce("best.position", F.lit(-1))
        ),
        ordering,
    )


def _find_improving_epochs(
    candidates: DataFrame, is_improvement: ImprovementPredicate, block_epochs: int
) -> DataFrame:
    """Return the run key and epoch of candidates that update the best cost. Iteration n scans block n of every run."""
    sorted_candidates = F.sort_array(F.collect_list(F.struct("epoch", "cost"))).alias(
        "records"
    )
    blocks = candidates.groupBy(
        *RUN_KEY, F.floor(F.col("record_no") / block_epochs).alias("turn")
    ).agg(sorted_candidates)
    blocks = materialize(blocks, "records")

    @F.arrow_udf("array<struct<epoch: bigint, cost: double>>")
    def find_block_improvements(
        candidate_blocks: pa.Array, best_costs: pa.Array
    ) -> pa.Array:
        pairs = zip(candidate_blocks.to_pylist(), best_costs.to_pylist())
        return pa.array(
            [
                list(_iter_improvements(block, best, is_improvement))
                for block, best in pairs
            ],
            candidate_blocks.type,
        )

    def scan_blocks(df: DataFrame) -> DataFrame:
        scanned = df.withColumn("taken", find_block_improvements("records", "best"))
        return scanned.select(
            *RUN_KEY, "taken", F.least("best", F.array_min("taken.cost")).alias("best")
        )

    block_results = [
        scan_blocks(
            blocks.filter(F.col("turn") == 0).withColumn("best", F.lit(math.inf))
        )
    ]
    for block_no in range(1, (blocks.agg(F.max("turn")).first()[0] or 0) + 1):
        current_blocks = blocks.filter(F.col("turn") == block_no).join(
            block_results[-1], list(RUN_KEY)
        )
        block_results.append(materialize(scan_blocks(current_blocks), "improvements"))
    improvements = reduce(DataFrame.unionByName, block_results)
    return improvements.select(*RUN_KEY, F.explode_outer("taken.epoch").alias("epoch"))


def _iter_improvements(
    candidates: list[dict], best: float, is_improvement: ImprovementPredicate
) -> Iterator[dict]:
    for candidate in candidates:
        if is_improvement(candidate["cost"], best):
            best = candidate["cost"]
            yield candidate
