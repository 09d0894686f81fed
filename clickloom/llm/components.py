"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Iterations never increase the edge count or collect adjacency lists, and their number is logarithmic
in component size. Both sides of each join are checkpointed so Spark can split skewed partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from clickloom.sources.workspace import checkpoint

_LINKS_PER_TASK = 2_000_000


def component_roots(edges: DataFrame) -> DataFrame:
    """Find each component's smallest node, given edges from a ``node`` to a smaller ``parent``.

    Returns ``node`` and ``root`` for every non-root node.
    """
    edges = checkpoint(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(edges.count() / _LINKS_PER_TASK))

    def materialize(df: DataFrame) -> DataFrame:
        return checkpoint(df.coalesce(n_partitions))

    def find_min_parents(df: DataFrame) -> DataFrame:
        min_parent = F.min("parent")
        has_many = F.min("parent") < F.max("parent")
        return materialize(
            df.groupBy("node").agg(min_parent.alias("least"), has_many.alias("several"))
        )

    while True:
        min_parents = find_min_parents(edges)
        if not min_parents.filter("several").isEmpty():
            edges = materialize(_small_star(edges, min_parents))
            min_parents = find_min_parents(edges)
        edges = materialize(_large_star(edges, min_parents))
        if (
            min_parents.filter("several").isEmpty()
            and edges.filter("skipped").isEmpty()
        ):
            return min_parents.select("node", col("least").alias("root"))


def _small_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    is_min_parent = col("parent") == col("least")
    child = when(is_min_parent, col("node")).otherwise(col("parent"))
    return (
        edges.join(min_parents, "node")
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = min_parents.select(col("node").alias("parent"), "least")
    return edges.join(grandparents, "parent", "left").select(
        "node",
        coalesce("least", "parent").alias("parent"),
        col("least").isNotNull().alias("skipped"),
    )
