"""Connected components using joins and aggregations. The iteration count is logarithmic in the component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column integer edge list to its `root`, the smallest node in its component.

    A node's parent is its smallest neighbour. Each iteration points every node at its grandparent and moves its other
    edges to its parent. No step collects adjacency lists, and both sides of every join are materialized, so Spark can
    split join partitions that are skewed by high-degree nodes.
    """
    edges_df = _materialize_edges(
        pairs_df.toDF("one", "other").withColumn("has_moved", F.lit(True))
    )
    while not edges_df.filter("has_moved").isEmpty():
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        grandparents_df = parents_df.toDF("root", "above").hint("shuffle_hash")
        joined_df = edges_df.join(parents_df.hint("shuffle_hash"), "node").join(
            grandparents_df, "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        updated_df = joined_df.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("above", "root").alias("other"),
            (~is_parent_edge | F.isnotnull("above")).alias("has_moved"),
        )
        edges_df = _materialize_edges(updated_df)
    return edges_df.drop("has_moved")


def with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself if it has no match in `roots_df`."""
    return df.join(roots_df.hint("shuffle_hash"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    """Materialize deduplicated edges, directed from the larger node to the smaller, without self-loops."""
    keys = (
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("root"),
    )
    return materialize(
        edges_df.filter("one != other")
        .groupBy(*keys)
        .agg(F.max("has_moved").alias("has_moved")),
        "links",
    )
