"""Distributed depth-first ordering of trees of any size, without collecting a tree in one task.

An Euler tour enters and exits each node once, and each step's predecessor can be derived from
adjacent nodes alone. Pointer jumping (Wyllie, 1979) then counts the entry steps before each step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, zeroifnull

from clickloom.operators.ordering import with_position
from clickloom.sources.workspace import checkpoint


def depth_first_positions(trees: DataFrame) -> DataFrame:
    """Return each ``node``'s zero-based preorder ``position``, visiting children by ascending id.

    ``trees`` must be materialised and have ``node`` (non-negative), ``parent`` (null for a root)
    and ``tree_size``. Each tree is processed for a number of rounds logarithmic in its own size.
    """
    max_tree_size = trees.agg(F.max("tree_size")).first()[0]
    if max_tree_size is None:
        return trees.select("node", col("node").alias("position"))
    steps = checkpoint(_build_euler_tour(trees))
    jump_distance = 1
    finished = []
    while jump_distance < 2 * max_tree_size:
        steps = checkpoint(_jump_pointers(steps))
        jump_distance = 2 * jump_distance
        is_done = 2 * col("tree_size") <= jump_distance
        finished.append(steps.filter(is_done & (col("step") % 2 == 0)))
        steps = steps.filter(~is_done)
    entries = reduce(DataFrame.union, finished)
    return entries.select(
        shiftright("step", 1).alias("node"), (col("n") - 1).alias("position")
    )


def _entry_step(node_col: str) -> Column:
    return 2 * col(node_col)


def _exit_step(node_col: str) -> Column:
    return 2 * col(node_col) + 1


def _build_euler_tour(trees: DataFrame) -> DataFrame:
    """Return each ``step``, its predecessor ``back`` and the entry count ``n`` in (back, step]."""
    ranked = with_position(trees, ["parent", "node"], "rank")
    children = ranked.filter(col("parent").isNotNull())
    prev_siblings = children.select("parent", col("rank") + 1, "node").toDF(
        "parent", "rank", "elder"
    )
    entry_steps = ranked.join(prev_siblings, ["parent", "rank"], "left").select(
        _entry_step("node"),
        coalesce(_exit_step("elder"), _entry_step("parent")),
        lit(1),
        "tree_size",
    )
    last_children = (
        children.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    exit_steps = trees.join(last_children, "node", "left").select(
        _exit_step("node"),
        coalesce(_exit_step("youngest"), _entry_step("node")),
        lit(0),
        "tree_size",
    )
    steps = entry_steps.union(exit_steps).toDF("step", "back", "n", "tree_size")
    return steps.withColumn("n", col("n").cast("long"))


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Double each pointer's distance. Null pointers get unique join keys to avoid skew."""
    join_key = coalesce("back", -1 - col("step")).alias("via")
    predecessors = steps.select(
        col("step").alias("via"), "back", col("n").alias("more")
    )
    joined = steps.select("step", join_key, "n", "tree_size").join(
        predecessors, "via", "left"
    )
    n_entries = (col("n") + zeroifnull("more")).alias("n")
    return joined.select("step", "back", n_entries, "tree_size")
