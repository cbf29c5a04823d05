"""Exact n-gram counts for a corpus, and a unigram language model built from them.

Each text is tokenized into words, with ASCII case folding, followed by one end token. An n-gram
is identified by a 64-bit hash that extends the hash of its *context* (all but its last token).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    make_list_array,
    look_up,
    ranges,
    make_struct_array,
    run_starts,
    scale_to_range,
)
from tillhouse.llm.parcels import pack_buckets, unpack_column
from tillhouse.llm.tables import document_key
from tillhouse.llm.words import Words, iter_chunk_slices, map_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.session import shuffle_partitions

NO_CONTEXT = 0
PSEUDO_COUNT = 0.1

_END_TOKEN = 1
_CHUNK_BYTES = 3 << 20
_BUCKET_BYTES = 8 << 20
_HEAD_SUMS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, tail array<bigint>"
)


@dataclass(frozen=True)
class Ngrams:
    """N-gram ``hashes``, their two components, and a ``fits`` mask of those within text bounds.

    For a unigram, the stem is the full token hash and the ending is 0. For a longer n-gram, the
    stem is the context hash and the ending is a nonzero 32-bit hash of the last token.
    """

    hashes: np.ndarray
    stems: np.ndarray
    endings: np.ndarray
    fits: np.ndarray


@dataclass(frozen=True)
class Tokens:
    """Token ``hashes`` for a batch of texts, with each text's offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize ``texts``, treating nulls as empty strings."""
        words = Words.of(texts)
        return cls(
            np.insert(words.hashes(), words.bounds[1:], _END_TOKEN),
            sizes_to_bounds(words.counts + 1),
        )

    def ngrams(self, order: int) -> Iterator["Ngrams"]:
        """Yield the n-grams ending at each token, for each n from 1 to ``order``.

        Each text's first token is preceded by an end token.
        """
        positions = ranges(0, np.diff(self.bounds))
        stems = self.hashes
        endings = np.zeros(len(positions), np.uint32)
        for n in range(1, order + 1):
            ngrams = Ngrams(
                combine_hashes(stems, endings), stems, endings, positions >= n - 2
            )
            yield ngrams
            stems = np.roll(ngrams.hashes, 1)
            endings = self.hashes.astype(np.uint32) | 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.add.reduceat(values, self.bounds[:-1])


class NgramCounts:
    """Corpus-wide counts of all tokens and repeated n-grams up to ``order`` in the ``text`` column.

    Attributes:
        rows: a materialized table of ``context``, ``ngram`` and ``count``.
        n_tokens: the total number of tokens.
        n_distinct: the number of distinct tokens.
    """

    def __init__(self, documents: DataFrame, order: int) -> None:
        if order < 1:
            raise ValueError("the order must be at least 1")
        n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_partitions = shuffle_partitions(documents.sparkSession)
        n_buckets = max(n_partitions, order * n_bytes // _BUCKET_BYTES)
        emit_counts = partial(_emit_partial_counts, order=order, n_buckets=n_buckets)
        is_unigram = F.col("context") == NO_CONTEXT
        table = ScratchTable(
            documents.select("text")
            .mapInArrow(
                emit_counts,
                "bucket bigint, stems binary, endings binary, counts binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                _merge_partial_counts, "context bigint, ngram bigint, count bigint"
            ),
            "ngrams",
            n_tokens=F.zeroifnull(F.sum(F.when(is_unigram, F.col("count")))),
            n_distinct=F.count_if(is_unigram),
        )
        self.order, self.rows = order, table.rows
        self.n_tokens = table.measures["n_tokens"]
        self.n_distinct = table.measures["n_distinct"]


def unigram_scores(
    documents: DataFrame, counts: NgramCounts, *, head_size: int = 500_000
) -> DataFrame:
    """Score ``documents`` (doc_id, text) by exact token counts with additive smoothing.

    ``PSEUDO_COUNT`` is added to each count. Counts for at most ``head_size`` frequent tokens (the
    head) are broadcast. Counts for the remaining rare tokens (the tail) are looked up with a join.

    Returns:
        One row per distinct ``document`` key, with ``n_tokens``, ``n_known`` (in-vocabulary
        tokens) and ``base_score`` (the log10 probability of the text). A null text is scored as
        a single end token.
    """
    vocabulary = counts.rows.filter(F.col("context") == NO_CONTEXT).select(
        "ngram", "count"
    )
    is_frequent = F.col("count") > _head_threshold(vocabulary, head_size)
    head = vocabulary.filter(is_frequent).toArrow().sort_by("ngram")
    head_broadcast = documents.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in head.columns]
    )
    sums = map_texts(
        lambda texts: _head_sums(texts, *head_broadcast.value), _HEAD_SUMS_SCHEMA
    ).alias("sums")
    head_scores = documents.select(document_key().alias("document"), sums).select(
        "document", "sums.*"
    )
    head_scores = ScratchTable(
        head_scores.dropDuplicates(["document"]), "unigrams"
    ).rows

    tail_tokens = head_scores.select("document", F.explode("tail").alias("ngram"))
    gain = F.log10(F.col("count") / PSEUDO_COUNT + 1)
    tail_scores = (
        lookup_join(tail_tokens, vocabulary.filter(~is_frequent), ["ngram"], "inner")
        .groupBy("document")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(gain.cast("decimal(20,16)")).alias("gain"),
        )
    )
    log_total = math.log10(counts.n_tokens + PSEUDO_COUNT * (counts.n_distinct + 1))
    log_counts = F.col("log_counts") + F.zeroifnull("gain").cast("double")
    return head_scores.join(tail_scores, "document", "left").select(
        "document",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
    )


def _head_threshold(vocabulary: DataFrame, head_size: int) -> int:
    """Return the lowest threshold (0 or a power of two) exceeded by at most ``head_size`` counts."""
    histogram = (
        vocabulary.groupBy(F.ceil(F.log2("count")).alias("power"))
        .agg(F.count("*"))
        .collect()
    )
    for power, n_tokens in sorted(histogram, reverse=True):
        head_size -= n_tokens
        if head_size < 0:
            return 2**power
    return 0


def _head_sums(
    texts: pa.Array, head_hashes: np.ndarray, head_counts: np.ndarray
) -> pa.StructArray:
    """Compute each text's sums, treating tail tokens as unseen, and list those tail tokens."""
    tokens = Tokens.of(texts)
    unigrams = next(tokens.ngrams(1)).hashes.view(np.int64)
    unique_hashes, inverse_indices = np.unique(unigrams, return_inverse=True)
    counts = look_up(head_hashes, head_counts, unique_hashes, 0)[inverse_indices]
    tail_indices = np.flatnonzero(counts == 0)
    return make_struct_array(
        n_tokens=np.diff(tokens.bounds),
        n_known=tokens.totals(np.sign(counts)),
        log_counts=tokens.totals(np.log10(counts + PSEUDO_COUNT)),
        tail=make_list_array(
            np.searchsorted(tail_indices, tokens.bounds), unigrams[tail_indices]
        ),
    )


def _emit_partial_counts(
    batches: Iterator[pa.RecordBatch], order: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts so that each n-gram, however frequent, is shuffled once per chunk."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            for ngrams in Tokens.of(batch["text"][chunk_slice]).ngrams(order):
                sorted_indices = np.flatnonzero(ngrams.fits)[
                    np.argsort(ngrams.hashes[ngrams.fits])
                ]
                starts = run_starts(ngrams.hashes[sorted_indices])
                counts = np.diff(starts, append=len(sorted_indices)).astype(np.uint32)
                # Sort by context so that the packed buckets compress well.
                stem_order = np.argsort(ngrams.stems[sorted_indices[starts]])
                output_indices = sorted_indices[starts[stem_order]]
                yield pack_buckets(
                    scale_to_range(ngrams.hashes[output_indices], n_buckets),
                    stems=ngrams.stems[output_indices],
                    endings=ngrams.endings[output_indices],
                    counts=counts[stem_order],
                )


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    stems = unpack_column(parcels, "stems", np.uint64)
    endings = unpack_column(parcels, "endings", np.uint32)
    ngrams = combine_hashes(stems, endings).view(np.int64)
    order = np.argsort(ngrams)
    starts = run_starts(ngrams[order])
    counts = np.add.reduceat(
        unpack_column(parcels, "counts", np.uint32)[order], starts, dtype=np.int64
    )
    keep_mask = (endings[order[starts]] == 0) | (counts > 1)
    output_indices = order[starts[keep_mask]]
    contexts = np.where(
        endings[output_indices] == 0, NO_CONTEXT, stems[output_indices].view(np.int64)
    )
    return pa.table(
        {
            "context": contexts,
            "ngram": ngrams[output_indices],
            "count": counts[keep_mask],
        }
    )
