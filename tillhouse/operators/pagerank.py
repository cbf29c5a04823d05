"""Weighted PageRank with a guaranteed relative error bound for every node."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import SALT, lookup_join, replicate_for_salts, with_salt
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import fits_broadcast
from tillhouse.session import min_block_rows, shuffle_partitions

_STEPS_PER_PASS = 7

_Join = Callable[[DataFrame], DataFrame]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a ``score`` per ``node`` from ``edges`` with ``source``, ``target`` and ``weight``.

    The random walk follows an edge with probability ``damping``. Otherwise, or from a dangling
    node, it teleports to a random node. Scores sum to 1, and each has a relative error of at most
    ``tolerance`` against its exact value.

    Each iteration sets ``score = base + damping * inflow``, where ``base`` is the per-node teleport
    term. If an iteration changes no score by more than ``e * base``, every score has a relative
    error of at most ``e``, because the same non-negative matrix maps the change to the error and
    the base to the exact scores.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    state = _store_scores(_initial_scores(nodes, edges))
    if not state.count:
        return state.rows.select("node", "score")

    # Normalizing the scores to sum to 1 can roughly double the error.
    convergence_threshold = tolerance / (2 + tolerance)
    with _prepare_link_join(
        _build_transition_links(state.rows, edges), fits_broadcast(state.rows)
    ) as join_links:
        converged = False
        while not converged:
            base = (
                state.measures["total"] - damping * state.measures["linked"]
            ) / state.count
            state = state.replaced_by(
                _run_iterations(state.rows, join_links, base, damping)
            )
            converged = state.measures["change"] <= convergence_threshold * base
    return state.rows.select(
        "node", (F.col("score") / state.measures["total"]).alias("score")
    )


def _store_scores(scores: DataFrame) -> ScratchTable:
    return ScratchTable(
        scores,
        "scores",
        total=F.sum("score"),
        linked=F.sum(F.when(F.col("out_weight") > 0, F.col("score")).otherwise(0.0)),
        change=F.max(F.abs(F.col("score") - F.col("earlier_score"))),
    )


def _initial_scores(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Initialize scores from weighted in-degree, usually a closer estimate than uniform scores."""
    outgoing = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("leaving")
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("arriving")
    )
    return (
        nodes.select("node", F.lit(0).alias("leaving"), F.lit(1.0).alias("arriving"))
        .unionByName(outgoing, allowMissingColumns=True)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("arriving").alias("score"), F.sum("leaving").alias("out_weight"))
        .withColumn("earlier_score", F.lit(0.0))
    )


def _build_transition_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges with their transition probabilities, plus a zero-weight self-loop per node.

    The self-loops keep nodes without incoming edges in the result. Only self-loops have an
    ``out_weight``, which each iteration uses to identify a node's own previous score.
    """
    out_weights = nodes.select("node", "out_weight")
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), out_weights, ["node"]
    ).select("node", "target", (F.col("weight") / F.col("out_weight")).alias("share"))
    self_loops = out_weights.withColumns({"target": F.col("node"), "share": F.lit(0.0)})
    return transitions.unionByName(self_loops, allowMissingColumns=True)


@contextmanager
def _prepare_link_join(links: DataFrame, broadcast_scores: bool) -> Iterator[_Join]:
    """Partition and cache ``links``, and yield a function that joins scores to outgoing links.

    If scores can be broadcast, links are partitioned by target so iterations need no shuffle.
    Otherwise they are partitioned and sorted by source, with hot keys salted, so only scores and
    partial sums are shuffled.
    """
    spark = links.sparkSession
    link_table = ScratchTable(links, "links")
    num_partitions = min(
        shuffle_partitions(spark), math.ceil(link_table.count / min_block_rows(spark))
    )
    hot_keys = None if broadcast_scores else find_hot_keys(link_table.rows, ["node"])
    join_key = ["node"] if hot_keys is None else ["node", SALT]
    if broadcast_scores:
        partitioned_links = link_table.rows.repartition(num_partitions, "target")
    else:
        salted = (
            link_table.rows
            if hot_keys is None
            else with_salt(link_table.rows, ["node"], hot_keys)
        )
        partitioned_links = salted.repartition(
            num_partitions, *join_key
        ).sortWithinPartitions(join_key)

    def join_links(scores: DataFrame) -> DataFrame:
        scores = (
            scores
            if hot_keys is None
            else replicate_for_salts(scores, ["node"], hot_keys)
        )
        return partitioned_links.join(
            F.broadcast(scores) if broadcast_scores else scores, join_key
        )

    partitioned_links.persist()
    try:
        yield join_links
    finally:
        partitioned_links.unpersist()
    link_table.discard()


def _run_iterations(
    scores: DataFrame, join_links: _Join, base: float, damping: float
) -> DataFrame:
    target_node = F.col("target").alias("node")
    agg_exprs = [
        (base + damping * F.sum(F.col("share") * F.col("score"))).alias("score"),
        F.max_by("score", "out_weight").alias("earlier_score"),
        F.max("out_weight").alias("out_weight"),
    ]
    for _ in range(_STEPS_PER_PASS):
        scores = (
            join_links(scores.select("node", "score"))
            .groupBy(target_node)
            .agg(*agg_exprs)
        )
    return scores
