"""Operators for single-parent hierarchies of arbitrary depth that may contain cycles.

Both operators use pointer jumping: each iteration at least doubles the distance from a node to
its current ancestor, so the number of iterations is logarithmic in the depth. Neither builds
the transitive closure, which is quadratic in the depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import fits_broadcast

# Broadcast joins need no shuffle, so several jumps per iteration are cheap.
_BROADCAST_JUMPS = 5


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` pointers.

    A root is an id with no parent and need not have its own row. Returns ``node``, ``root`` and
    ``depth`` in edges. ``root`` and ``depth`` are null if the path enters a cycle.
    """
    has_parent = F.col("parent").isNotNull()
    initial_state = nodes.select(
        "node",
        F.col("parent").alias("ahead"),
        F.when(~has_parent, F.col("node")).alias("root"),
        has_parent.cast("bigint").alias("depth"),
    )
    state = ScratchTable(initial_state, "chains", open=F.count("ahead"))
    while state.measures["open"]:
        prev_state = state
        active = state.rows.filter(_is_unresolved())
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(prev_state.rows) else 1):
            active = _jump_pointers(active, prev_state.rows)
        resolved = prev_state.rows.filter(~_is_unresolved())
        state = prev_state.replaced_by(active.unionByName(resolved))
        # Each jump resolves the shortest remaining path to a root, so no progress means that
        # every unresolved path enters a cycle.
        if state.measures == prev_state.measures:
            break
    depth = F.when(~_is_unresolved(), F.col("depth"))
    return state.rows.select("node", "root", depth.alias("depth"))


def subtree_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum the bigint ``value_cols`` over each ``node`` and all its descendants.

    A path ends at a ``parent`` that is null or missing from ``nodes``. Each node is counted once
    per total, even in a cycle.
    """
    flagged = flag_matches(
        nodes, nodes.select(F.col("node").alias("parent")), ["parent"], "_listed"
    )
    initial_state = flagged.select(
        "node", F.when(F.col("_listed"), F.col("parent")).alias("ahead"), *value_cols
    )
    measures = {"open": F.count("ahead"), "reached": F.count_if("reached")}
    state = ScratchTable(
        initial_state.withColumn("reached", F.lit(True)), "subtrees", **measures
    )
    while state.measures["open"]:
        prev_state = state
        state = state.replaced_by(_doubling_step(state.rows, value_cols))
        # The set of reached nodes shrinks each iteration until only nodes on cycles remain.
        if state.measures["reached"] == prev_state.measures["reached"]:
            return _correct_cycle_totals(state.rows, initial_state, value_cols)
    return state.rows.select("node", *value_cols)


def _is_unresolved() -> Column:
    return F.col("ahead").isNotNull()


def _jump_pointers(active: DataFrame, state: DataFrame) -> DataFrame:
    ancestors = state.toDF("ahead", "next_ahead", "next_root", "next_depth")
    implicit_root = F.when(F.col("next_depth").isNull(), F.col("ahead"))
    return lookup_join(active, ancestors, ["ahead"]).select(
        "node",
        F.col("next_ahead").alias("ahead"),
        F.coalesce("root", "next_root", implicit_root).alias("root"),
        (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
    )


def _doubling_step(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Extend the subtree totals and ancestor pointers from k levels to 2k levels."""
    unresolved = state.filter(_is_unresolved())
    pointers = unresolved.select("node", "ahead")
    doubled = lookup_join(
        pointers, pointers.toDF("ahead", "next_ahead"), ["ahead"], "inner"
    )
    current_totals = state.select("node", *value_cols, F.lit(False).alias("reached"))
    descendant_totals = unresolved.select(
        F.col("ahead").alias("node"), *value_cols, F.lit(True).alias("reached")
    )
    return (
        current_totals.unionByName(descendant_totals, allowMissingColumns=True)
        .unionByName(
            doubled.selectExpr("node", "next_ahead AS ahead"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.max("ahead").alias("ahead"),
            *[F.sum(name).alias(name) for name in value_cols],
            F.bool_or("reached").alias("reached"),
        )
    )


def _correct_cycle_totals(
    state: DataFrame, initial_state: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Assign component totals to nodes on a cycle, since the whole component descends from them."""
    unresolved = state.filter(_is_unresolved())
    members = initial_state.join(unresolved, "node", "left_semi")
    labels = connected_components(members.select("node", "ahead"))
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    totals = members.join(labels, "node").groupBy("component").agg(*sum_exprs)
    cycle_nodes = labels.join(state.filter("reached"), "node", "left_semi")
    corrected = lookup_join(cycle_nodes, totals, ["component"]).select(
        "node", *value_cols
    )
    return (
        state.filter(~F.col("reached"))
        .select("node", *value_cols)
        .unionByName(corrected)
    )
