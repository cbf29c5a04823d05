"""Candidate generation for a set similarity join, using pigeonhole signatures of parity sketches.

Nearly every signature is unique to one set. These are filtered out in a packed shuffle, and a set
left with fewer signatures than its minimum overlap cannot have a match. The remaining sets keep
only their rarest signatures (prefix filtering).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    make_list_array,
    look_up,
    parent_indices,
    ranges,
    make_struct_array,
    run_starts,
    scale_to_range,
    list_sizes,
    slice_by_weight,
)
from tillhouse.llm.parcels import pack_buckets, unpack_column
from tillhouse.llm.shingles import ShingleSets
from tillhouse.llm.words import iter_chunk_slices
from tillhouse.operators.joins import salted_join
from tillhouse.operators.skew import find_hot_keys_from_counts
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.runtime.sizes import fits_broadcast
from tillhouse.session import shuffle_partitions

_SHINGLES_PER_BUCKET = 2_000_000
_CHUNK_BYTES = 2 << 20
# A signature is common if it accounts for over 1/N of all postings, so fewer than N can be common.
_COMMON_ONE_IN = 50_000
_PRUNED_SCHEMA = "kept array<bigint>, given_up bigint, given_up_members bigint"


def shared_signatures(
    documents: DataFrame, n_shingles: int, width: int, percent: int
) -> DataFrame:
    """Return, per sketch id (``holder``), the ``signatures`` that also occur in another set."""
    n_buckets = max(
        shuffle_partitions(documents.sparkSession), n_shingles // _SHINGLES_PER_BUCKET
    )
    emit_fn = partial(
        _emit_signatures, width=width, percent=percent, n_buckets=n_buckets
    )
    return (
        documents.select("text")
        .mapInArrow(
            emit_fn, "bucket bigint, signatures binary, holders binary, shared binary"
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, "holder bigint, signature bigint")
        .repartition("holder")
        .groupBy("holder")
        .agg(F.collect_set("signature").alias("signatures"))
    )


def rarest_signatures(sketches: DataFrame, signatures_col: str) -> DataFrame:
    """Prefix-filter the signatures in ``signatures_col`` of ``sketches`` (holder, needed, node, size).

    A similar pair shares at least ``needed`` signatures, so it still shares one after each side
    drops its ``needed - 1`` most frequent. This keeps boilerplate out of the join.

    High-frequency signatures are few, so their counts are sent to every task and they are pruned
    map-side. Only the rest are exploded into rows, joined with the full counts and ranked.

    Returns:
        ``signature``, ``node`` and ``size``; ``most_shared``, the maximum overlap with a set that
        has none of the node's rarer signatures; and the node's ``centrality``, which increases
        with the number of sets that overlap it and the size of those overlaps.
    """
    signature_counts = (
        sketches.select(F.explode(signatures_col).alias("signature"))
        .groupBy("signature")
        .count()
    )
    shared_counts = ScratchTable(
        signature_counts.filter(F.col("count") > 1),
        "buckets",
        total=F.zeroifnull(F.sum("count")),
    )
    n_postings = shared_counts.measures["total"]
    common_counts = shared_counts.rows.filter(
        F.col("count") > n_postings // _COMMON_ONE_IN
    )
    postings = (
        sketches.withColumn(
            "rest", _drop_common_signatures(signatures_col, common_counts)
        )
        .select("holder", "needed", "node", "size", "rest.*")
        .withColumn("signature", F.explode("kept"))
        .drop("kept")
    )
    if fits_broadcast(shared_counts.rows):
        postings = postings.join(F.broadcast(shared_counts.rows), ["signature"])
    else:
        hot_keys = find_hot_keys_from_counts(
            shared_counts.rows, ["signature"], n_postings
        )
        postings = salted_join(
            postings, shared_counts.rows, ["signature"], "inner", hot_keys
        )

    sketch_window = Window.partitionBy("holder", "node")
    rank = F.col("given_up") + F.row_number().over(
        sketch_window.orderBy(F.desc("count"), "signature")
    )
    centrality = (
        F.col("given_up_members") + F.sum("count").over(sketch_window)
    ) / F.col("size")
    return (
        postings.withColumns({"most_shared": rank, "centrality": centrality})
        .filter(F.col("most_shared") >= F.col("needed"))
        .select("signature", "node", "size", "most_shared", "centrality")
    )


def _drop_common_signatures(signatures_col: str, common_counts: DataFrame) -> Column:
    """Drop up to ``needed - 1`` common signatures per row, returning the rest in field ``kept``."""
    table = common_counts.toArrow().sort_by("signature")
    keys = table["signature"].to_numpy()
    counts = table["count"].to_numpy()

    def prune_batch(signatures: pa.Array, max_dropped: pa.Array) -> pa.Array:
        chunks = slice_by_weight(8 * list_sizes(signatures), _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _prune_signature_lists(
                    signatures[chunk], max_dropped[chunk], keys, counts
                )
                for chunk in chunks
            ]
        )

    return F.arrow_udf(prune_batch, _PRUNED_SCHEMA).asNondeterministic()(
        signatures_col, F.col("needed") - 1
    )


def _prune_signature_lists(
    signatures: pa.Array,
    max_dropped: pa.Array,
    common_keys: np.ndarray,
    counts: np.ndarray,
) -> pa.StructArray:
    """Drop up to ``max_dropped`` of the sorted ``common_keys`` from each list, most frequent first."""
    sizes = list_sizes(signatures)
    flat = signatures.flatten().to_numpy()
    sketch_idx = parent_indices(sizes)
    frequencies = look_up(common_keys, counts, flat, 0)
    common_idx = np.flatnonzero(frequencies)
    common_idx = common_idx[
        np.lexsort((flat[common_idx], -frequencies[common_idx], sketch_idx[common_idx]))
    ]
    n_common = np.bincount(sketch_idx[common_idx], minlength=len(sizes))
    n_dropped = np.minimum(n_common, max_dropped.to_numpy())
    dropped_idx = common_idx[ranges(sizes_to_bounds(n_common)[:-1], n_dropped)]
    return make_struct_array(
        kept=make_list_array(
            sizes_to_bounds(sizes - n_dropped), np.delete(flat, dropped_idx)
        ),
        given_up=n_dropped,
        given_up_members=np.diff(
            sizes_to_bounds(frequencies[dropped_idx])[sizes_to_bounds(n_dropped)]
        ),
    )


def _emit_signatures(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition signatures into buckets; mark duplicates in a chunk as shared and salt them."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            sketches = ShingleSets.of(batch["text"][chunk], width).sketches(percent)
            is_first_occurrence = np.zeros(len(sketches.holders), bool)
            is_first_occurrence[np.unique(sketches.holders, return_index=True)[1]] = (
                True
            )
            keep_mask = is_first_occurrence[sketches.sketch]
            signatures = sketches.signatures[keep_mask]
            holders = sketches.holders[sketches.sketch[keep_mask]]

            order = np.argsort(signatures)
            duplicate_idx = np.flatnonzero(np.diff(signatures[order]) == 0)
            is_shared = np.zeros(len(order), bool)
            salted_idx = order[duplicate_idx + 1]
            is_shared[order[duplicate_idx]] = is_shared[salted_idx] = True
            buckets = scale_to_range(signatures, n_buckets)
            buckets[salted_idx] = scale_to_range(
                combine_hashes(signatures[salted_idx], holders[salted_idx]), n_buckets
            )
            yield pack_buckets(
                buckets, signatures=signatures, holders=holders, shared=is_shared
            )


def _find_shared_in_bucket(parcels: pa.Table) -> pa.Table:
    """Return a bucket's (holder, signature) pairs whose signature occurs in multiple sketches."""
    signatures = unpack_column(parcels, "signatures", np.int64)
    order = np.argsort(signatures)
    signatures = signatures[order]
    holders = unpack_column(parcels, "holders", np.int64)[order]
    is_shared = unpack_column(parcels, "shared", bool)[order]
    is_shared[1:] |= (signatures[1:] == signatures[:-1]) & (holders[1:] != holders[:-1])
    starts = run_starts(signatures)
    is_shared = np.repeat(
        np.logical_or.reduceat(is_shared, starts), np.diff(starts, append=len(order))
    )
    return pa.table({"holder": holders[is_shared], "signature": signatures[is_shared]})
