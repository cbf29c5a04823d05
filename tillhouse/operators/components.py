"""Connected components by iterative graph contraction.

Each iteration maps every node to the lowest-hash node among itself and its neighbours. This
shrinks any graph, including long chains, by a constant factor. Components contracted to a single
node drop out of later iterations. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ONE_TASK_EDGES = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two non-null bigint columns).

    Nodes share a ``component`` if and only if they are connected; the label is one of their ids.
    The graph is contracted until at most ``ONE_TASK_EDGES`` edges remain, then resolved with
    union-find in a single task.
    """
    graph = ScratchTable(edges.toDF("a", "b"), "edges")
    merge_history: list[ScratchTable] = []
    while not merge_history or graph.count > ONE_TASK_EDGES:
        merges = ScratchTable(
            _find_min_neighbours(graph.rows, seed=len(merge_history)), "merges"
        )
        graph = graph.replaced_by(_contract_edges(graph.rows, merges.rows))
        merge_history.append(merges)

    remaining_edges = graph.rows.coalesce(1)
    labels = graph.replaced_by(
        remaining_edges.mapInArrow(_union_find, "node bigint, component bigint")
    )
    for merges in reversed(merge_history):
        labels = labels.replaced_by(_relabel(merges.rows, "component", labels.rows))
        merges.discard()
    return labels.rows


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        .groupBy("node")
        .agg(F.min_by("offer", hash_node("offer")).alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "a", merges), "b", merges).filter(
        F.col("a") != F.col("b")
    )
    return relabelled.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).select(
        *rows.columns
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    columns = [list(parent), [find_root(node) for node in parent]]
    yield pa.record_batch(
        [pa.array(ids, pa.int64()) for ids in columns], ["node", "component"]
    )
