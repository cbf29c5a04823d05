"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

The result is exact, barring 64-bit hash collisions. Documents with identical shingle sets become
one *node*. Nodes are sketched (``shingles``), joined on their sketch blocks within size bands
(``signature_join``), and verified against their full sets (``linking``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import make_list_array, make_struct_array
from tillhouse.llm.linking import find_similarity_edges, find_similarity_components
from tillhouse.llm.shingles import PARITY_WORDS, ShingleSets
from tillhouse.llm.signature_join import rarest_signatures, shared_signatures
from tillhouse.llm.tables import document_key, select_documents
from tillhouse.llm.words import map_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import ScratchTable

_SUMMARY_SCHEMA = (
    "size bigint, digest struct<high:bigint,low:bigint>, "
    "sketches array<struct<holder:bigint,needed:bigint>>"
)
_SHINGLE_SET_SCHEMA = "shingles array<bigint>, parity array<bigint>"


def near_duplicate_groups(
    documents: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group ``documents`` (doc_id, text) into connected components of near duplicates.

    A document's shingle set holds its distinct ``width``-word n-grams, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents are connected if their Jaccard
    similarity is at least ``percent`` percent. Results are exact at any threshold, but below 70 the
    sketches prune few pairs.

    Returns:
        For each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
        group) and its ``document`` key.

    Texts that are null or have no words never match. Each row is grouped by its own text,
    regardless of id; ``component_id`` is null only if the group has no non-null id. Other columns
    are ignored.
    """
    summaries, nodes, members, sets = _sketch_join(documents, width, percent)
    labels = find_similarity_components(members.rows, sets.rows, percent)
    members.discard()
    sets.discard()

    labelled = lookup_join(
        summaries.rows.drop("sketches"), _get_component_ids(nodes, labels), ["digest"]
    )
    return labelled.select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "document.doc_id").alias("component_id"),
        "document",
    )


def similar_pairs(
    documents: DataFrame, *, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges, which :func:`near_duplicate_groups` avoids enumerating.

    Documents with identical shingle sets are represented by their minimum id. The edge count can
    still be quadratic in the number of near duplicates.

    Returns:
        The edges between representatives, as ``doc_id`` and the larger ``other_id``; and each input
        row's ``doc_id`` with its ``representative``, which is null for a text without words.
    """
    summaries, nodes, members, sets = _sketch_join(documents, width, percent)
    edges = find_similarity_edges(members.rows, sets.rows, percent)
    for endpoint in ("pivot", "node"):
        edges = lookup_join(
            edges,
            nodes.select("node", "least_id").toDF(endpoint, f"{endpoint}_id"),
            [endpoint],
        )
    sorted_ids = F.sort_array(F.array("pivot_id", "node_id"))
    with_representatives = lookup_join(
        summaries.rows, nodes.select("digest", "least_id"), ["digest"]
    )
    return (
        edges.select(sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")),
        with_representatives.select(
            "document.doc_id", F.col("least_id").alias("representative")
        ),
    )


def keep_group_representatives(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the representatives of :func:`near_duplicate_groups`, deduplicated by id and text."""
    is_representative = (
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("is_first")
    )
    row_counts = groups.groupBy("document", is_representative).count()
    duplicates = ScratchTable(
        row_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "copies"
    )
    unique_representatives = select_documents(documents, duplicates, "anti")
    repeated_representatives = ScratchTable(
        duplicates.rows.filter("is_first"), "repeats"
    )
    if not repeated_representatives.count:
        return unique_representatives
    deduplicated = select_documents(
        documents, repeated_representatives, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_representatives.union(deduplicated)


def _sketch_join(
    documents: DataFrame, width: int, percent: int
) -> tuple[ScratchTable, DataFrame, ScratchTable, ScratchTable]:
    """Materialize the row summaries, the nodes, the bucket members and their full shingle sets."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    summary = map_texts(
        partial(_summarise_shingle_sets, width=width, percent=percent), _SUMMARY_SCHEMA
    ).alias("set")
    summaries = ScratchTable(
        documents.select(document_key().alias("document"), summary).select(
            "document", "set.*"
        ),
        "summaries",
        shingles=F.zeroifnull(F.sum("size")),
    )
    nodes = ScratchTable(_distinct_sets(summaries.rows), "nodes").rows
    signatures = shared_signatures(
        documents, summaries.measures["shingles"], width, percent
    )
    candidates = ScratchTable(
        nodes.select("node", "document", "size", F.inline("sketches"))
        .join(signatures, "holder")
        .filter(F.size("signatures") >= F.col("needed")),
        "candidates",
    )
    sets = ScratchTable(
        _build_candidate_sets(documents, candidates.rows, width), "sets"
    )
    members = candidates.replaced_by(rarest_signatures(candidates.rows, "signatures"))
    return summaries, nodes, members, sets


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty set, with its minimum id and one document."""
    return (
        summaries.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("document.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("document", "size", "sketches")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_candidate_sets(
    documents: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute the shingles and parity sketch of each candidate node from its document's text."""
    candidate_keys = ScratchTable(
        candidates.select("document", "node").distinct(), "wanted"
    )
    shingle_set = map_texts(
        partial(_compute_shingles_and_parity, width=width), _SHINGLE_SET_SCHEMA
    ).alias("set")
    return (
        select_documents(documents.select("doc_id", "text"), candidate_keys, "semi")
        .select(document_key().alias("document"), "text")
        .repartition("document")
        .dropDuplicates(["document"])
        .join(candidate_keys.rows, "document")
        .select("node", shingle_set)
        .select("node", "set.*")
    )


def _get_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Map ``digest`` to ``component_id`` for each set with exact duplicates or similarity edges."""
    grouped = ScratchTable(
        nodes.join(labels, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "digest", "least_id", F.coalesce("component", "node").alias("component")
        ),
        "groups",
    )
    component_ids = grouped.rows.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = lookup_join(
        grouped.rows, ScratchTable(component_ids, "names").rows, ["component"]
    )
    return grouped.replaced_by(labelled.select("digest", "component_id")).rows


def _summarise_shingle_sets(
    texts: pa.Array, width: int, percent: int
) -> pa.StructArray:
    sets = ShingleSets.of(texts, width)
    sketches = sets.sketches(percent)
    sketch_metadata = make_struct_array(
        holder=sketches.holders.view(np.int64), needed=sketches.needed
    )
    return make_struct_array(
        size=sets.sizes,
        digest=make_struct_array(
            high=sets.digests(0).view(np.int64), low=sets.digests(1).view(np.int64)
        ),
        sketches=make_list_array(sketches.bounds, sketch_metadata),
    )


def _compute_shingles_and_parity(texts: pa.Array, width: int) -> pa.StructArray:
    sets = ShingleSets.of(texts, width)
    return make_struct_array(
        shingles=make_list_array(sets.bounds, sets.hashes.view(np.int64)),
        parity=make_list_array(
            np.arange(len(texts) + 1) * PARITY_WORDS, sets.parities()
        ),
    )
