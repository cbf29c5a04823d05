"""Verify candidate pairs to find exact connected components without an all-pairs comparison.

Sets that share a signature form a bucket, which is resolved once all its members are connected.
Each set is first compared with its most central candidate. This resolves near-duplicate groups of
any size with one comparison per member.

Unresolved members are rebucketed at the finest granularity, one shingle per block. In each
iteration, sampled *pivots* are compared with members of other components and then removed from the
bucket. A pair is therefore skipped only if it is already connected or provably dissimilar.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shingles import PARITY_WORDS
from tillhouse.llm.signature_join import rarest_signatures
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime.scratch import ScratchTable

_PIVOT_GROWTH = 32


def find_similarity_components(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a similarity edge.

    Args:
        members: the materialized :func:`rarest_signatures` of the sketches.
        sets: materialized rows of node, shingles and parity.
        percent: the minimum Jaccard similarity for an edge, as a percentage.
    """
    hot_keys = find_hot_keys(members, ["signature"])
    edge_tables = [_verify(_most_central_candidates(members, hot_keys), sets, percent)]
    labels = connected_components(edge_tables[0].rows)
    unresolved = _find_unresolved_members(
        members.select("signature", "node", "size"), labels, hot_keys
    )
    if not unresolved.count:
        return labels
    members = ScratchTable(
        _rebucket_by_rarest_shingles(unresolved.rows, sets, percent), "refined"
    ).rows
    hot_keys = find_hot_keys(members, ["signature"])

    for iteration in count(1):
        unresolved = _find_unresolved_members(members, labels, hot_keys)
        if not unresolved.count:
            break
        pivot_quota = _PIVOT_GROWTH**iteration
        random_value = (
            F.pmod(F.xxhash64(F.lit(iteration), "node"), F.lit(2**40)) / 2**40
        )
        is_pivot = (F.col("component") != F.col("main")) & (
            random_value * F.col("outsiders") < pivot_quota
        )
        edge_tables.append(
            _verify(
                _generate_candidate_pairs(unresolved.rows, is_pivot, hot_keys, percent),
                sets,
                percent,
            )
        )
        if edge_tables[-1].count:
            labels = connected_components(
                reduce(DataFrame.union, (table.rows for table in edge_tables))
            )
        if unresolved.measures["most_outsiders"] <= pivot_quota:
            break
        members = unresolved.rows.filter(~is_pivot).select(members.columns)
    return labels


def find_similarity_edges(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return all similar (pivot, node) pairs. Arguments match :func:`find_similarity_components`."""
    pivots = members.select("signature", "node", "size").toDF(
        "signature", "pivot", "pivot_size"
    )
    pairs = salted_join(
        members, pivots, ["signature"], "inner", find_hot_keys(members, ["signature"])
    )
    total_size = F.col("size") + F.col("pivot_size")
    size_filtered = pairs.filter(
        _meets_jaccard_threshold(F.least("size", "pivot_size"), total_size, percent)
    )
    candidates = size_filtered.filter(F.col("pivot") < F.col("node")).select(
        "pivot", "node"
    )
    return _verify(candidates, sets, percent).rows


def _most_central_candidates(
    members: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Pair each node with a ``pivot``: the most central member across all of its buckets."""
    centre = F.max(F.struct("centrality", "node")).alias("centre")
    centres = members.groupBy("signature").agg(centre)
    return (
        salted_join(
            members,
            ScratchTable(centres, "centres").rows,
            ["signature"],
            "inner",
            hot_keys,
        )
        .groupBy("node")
        .agg(F.max_by("centre.node", "centre.centrality").alias("pivot"))
        .filter(F.col("pivot") != F.col("node"))
        .select("pivot", "node")
    )


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, hot_keys: DataFrame | None
) -> ScratchTable:
    """Return the members of buckets that have nodes outside their largest (``main``) component."""
    labelled = members.join(labels, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    buckets = (
        labelled.groupBy("signature", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("signature")
        .agg(
            F.max_by("component", "members").alias("main"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("size").alias("least_size"),
        )
    )
    unresolved_buckets = ScratchTable(buckets.filter(F.col("outsiders") > 0), "buckets")
    if not unresolved_buckets.count:
        return unresolved_buckets
    unresolved = salted_join(
        labelled, unresolved_buckets.rows, ["signature"], "inner", hot_keys
    )
    return ScratchTable(unresolved, "waiting", most_outsiders=F.max("outsiders"))


def _rebucket_by_rarest_shingles(
    unresolved: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Rebucket unresolved nodes by their rarest shingles and attach their ``parity`` sketches.

    A coarse block hides how many of its shingles differ. At shingle granularity, documents that
    only quote one passage, or differ too much from their original, no longer share a bucket.
    """
    nodes = unresolved.groupBy("node", "size").agg(
        F.min("least_size").alias("least_size")
    )
    min_partner_size = F.greatest("least_size", F.floor(F.col("size") * percent / 100))
    min_overlap = F.ceil(
        (F.col("size") + min_partner_size) * percent / (100 + percent)
    ).alias("needed")
    unresolved_sets = (
        sets.hint("merge")
        .join(nodes, "node")
        .select(*sets.columns, "size", min_overlap)
    )
    materialized = ScratchTable(unresolved_sets, "sets").rows
    members = rarest_signatures(
        materialized.withColumn("holder", F.col("node")), "shingles"
    )
    return members.drop("centrality").join(
        materialized.select("node", "parity"), "node"
    )


def _generate_candidate_pairs(
    unresolved: DataFrame, is_pivot: Column, hot_keys: DataFrame | None, percent: int
) -> DataFrame:
    """Pair each pivot with members of other components, pruning by upper bounds on overlap."""
    can_meet_threshold = _meets_jaccard_threshold(
        F.col("most_shared"), F.col("size") + F.col("least_size"), percent
    )
    pivot_columns = ("size", "most_shared", "parity", "component")
    pivots = unresolved.filter(is_pivot & can_meet_threshold).select(
        "signature",
        F.col("node").alias("pivot"),
        *(F.col(name).alias(f"pivot_{name}") for name in pivot_columns),
    )
    pivots = _with_partner_sizes(pivots, unresolved, hot_keys, percent)
    join_keys = ["signature", "size"]
    total_size = F.col("size") + F.col("pivot_size")
    return (
        salted_join(
            unresolved,
            pivots,
            join_keys,
            "inner",
            hot_keys and find_hot_keys(unresolved, join_keys),
        )
        .filter(F.col("component") != F.col("pivot_component"))
        .filter(
            _meets_jaccard_threshold(
                F.least("most_shared", "pivot_most_shared"), total_size, percent
            )
        )
        .filter(~is_pivot | (F.col("pivot") < F.col("node")))
        .filter(_passes_parity_filter(total_size, percent))
        .select("pivot", "node")
    )


def _with_partner_sizes(
    pivots: DataFrame, unresolved: DataFrame, hot_keys: DataFrame | None, percent: int
) -> DataFrame:
    """Join each pivot to every set ``size`` in its bucket that could produce a new match.

    All members of a given size are pruned in one step, regardless of their number, if their
    maximum possible overlap is too small or they are already connected to the pivot.
    """
    stats_by_size = unresolved.groupBy("signature", "size").agg(
        F.max("most_shared").alias("best_shared"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole"
        ),
    )
    total_size = F.col("size") + F.col("pivot_size")
    return (
        salted_join(pivots, stats_by_size, ["signature"], "inner", hot_keys)
        .filter(~F.col("sole").eqNullSafe(F.col("pivot_component")))
        .filter(
            _meets_jaccard_threshold(
                F.least("best_shared", "pivot_most_shared"), total_size, percent
            )
        )
        .select(*pivots.columns, "size")
    )


def _verify(candidates: DataFrame, sets: DataFrame, percent: int) -> ScratchTable:
    """Return the (pivot, node) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = ScratchTable(candidates.distinct(), "pairs")
    if not pairs.count:
        return pairs
    # Near duplicates compress so well that file size cannot tell whether a broadcast is safe.
    sets = sets.select("node", "shingles", "parity").hint("merge")
    pivots = sets.toDF("pivot", "pivot_shingles", "pivot_parity")
    hot_keys = find_hot_keys(pairs.rows, ["pivot"])
    joined = salted_join(
        pairs.rows.join(sets, "node"), pivots, ["pivot"], "inner", hot_keys
    )
    total_size = F.size("shingles").cast("bigint") + F.size("pivot_shingles")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    is_similar = _passes_parity_filter(total_size, percent) & _meets_jaccard_threshold(
        overlap, total_size, percent
    )
    return pairs.replaced_by(joined.filter(is_similar).select("pivot", "node"))


def _passes_parity_filter(total_size: Column, percent: int) -> Column:
    """Check whether the Hamming distance between two parity sketches allows enough overlap."""
    node_parity = F.col("parity")
    pivot_parity = F.col("pivot_parity")
    distance = sum(
        F.bit_count(node_parity[i].bitwiseXOR(pivot_parity[i]))
        for i in range(PARITY_WORDS)
    )
    return _meets_jaccard_threshold(
        F.shiftright(total_size - distance, 1), total_size, percent
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check the Jaccard threshold for two sets, given their overlap and the sum of their sizes."""
    return 100 * overlap >= percent * (total_size - overlap)
