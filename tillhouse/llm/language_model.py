"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Smoothing uses interpolated absolute discounting with a discount of one::

    P(word | context) = (count - 1 + followers * P(word | shorter context)) / (kept + followers)

``followers`` is the number of distinct words seen after the context, and ``kept`` is the sum of
their discounted counts. Singleton n-grams are discounted to zero, so they need no entry. Unigrams
use additive smoothing. ``kept`` is the sum of the quantised counts and is itself rounded up, so
only the filter's rare false positives can make a context's probabilities sum to more than 1.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import look_up
from tillhouse.llm.bloom import LogFrequencyBloomFilter, LogCountScale
from tillhouse.llm.ngrams import NO_CONTEXT, PSEUDO_COUNT, NgramCounts, Tokens
from tillhouse.llm.parcels import pack_buckets, unpack_column
from tillhouse.llm.tables import document_key
from tillhouse.llm.words import map_texts
from tillhouse.runtime.scratch import ScratchTable

# A context's two statistics are keyed by its hash XORed with one of these masks.
_KEPT, _FOLLOWERS = 1, 2
_BLOCK_BYTES = 2 << 20


class BloomLanguageModel:
    """A language model built from the n-gram ``counts`` of a corpus, which may be empty.

    Args:
        counts: the exact n-gram counts.
        base: the ratio between adjacent levels of the log scale used to quantise the counts.
        shard_bytes: the size of the shards in which the filter is built and stored.
    """

    def __init__(
        self, counts: NgramCounts, *, base: float = 1.3, shard_bytes: int = 1 << 18
    ) -> None:
        scale = LogCountScale(base)
        is_unigram = F.col("context") == NO_CONTEXT
        discounted_count = F.col("count") - (~is_unigram).cast("int")
        quantised_df = counts.rows.withColumn(
            "rounded", scale.nearest(discounted_count)
        )
        context_totals = quantised_df.groupBy(F.col("context").alias("ngram")).agg(
            F.sum("rounded").alias("kept"), F.sum(discounted_count).alias("repeats")
        )
        contexts = ScratchTable(
            context_totals.join(counts.rows.drop("context"), "ngram", "left"),
            "contexts",
            tokens=F.zeroifnull(
                F.sum(F.when(F.col("ngram") == NO_CONTEXT, F.col("kept")))
            ),
        )
        matched_df = contexts.rows.dropna()
        key = F.col("ngram")
        entries = (
            quantised_df.select(key.alias("key"), F.col("rounded").alias("count"))
            .union(matched_df.select(key.bitwiseXOR(_KEPT), "kept"))
            .union(
                matched_df.select(
                    key.bitwiseXOR(_FOLLOWERS), F.col("count") - F.col("repeats")
                )
            )
        )
        self.filter = LogFrequencyBloomFilter(entries, scale, shard_bytes)
        token_total = contexts.measures["tokens"] + PSEUDO_COUNT * (
            counts.n_distinct + 1
        )
        self._smoothing = _SmoothedScorer(counts.order, token_total)
        contexts.discard()

    def score(
        self, documents: DataFrame, *, max_broadcast_bytes: int = 128 << 20
    ) -> DataFrame:
        """Score each row of ``documents`` (doc_id, text); other columns are ignored.

        A filter of at most ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger filter
        stays sharded, and lookup requests are shuffled to its shards. Both give the same scores.

        Returns:
            ``doc_id``, ``score`` (the log10 probability of the full text, including its end token)
            and the ``document`` key. Null text is treated as empty. Ids may be null or duplicated.
        """
        documents = documents.select(document_key().alias("document"), "text")
        if self.filter.layout.n_bytes <= max_broadcast_bytes:
            scored_df = self._score_in_place(documents)
        else:
            scored_df = self._score_by_request(documents)
        return scored_df.select("document.doc_id", "score", "document")

    def _score_in_place(self, documents: DataFrame) -> DataFrame:
        scorer = self._smoothing
        layout = self.filter.layout
        broadcast_bits = self.filter.broadcast()

        def score_texts(texts: pa.Array) -> pa.Array:
            return scorer.scores(texts, partial(layout.read, broadcast_bits.value))

        return documents.withColumn(
            "score", map_texts(score_texts, "double", _BLOCK_BYTES)
        )

    def _score_by_request(self, documents: DataFrame) -> DataFrame:
        """Score with shard lookups, deduplicated per block to avoid skew from frequent n-grams."""
        scorer = self._smoothing
        layout = self.filter.layout

        def build_requests(block: pa.Table) -> pa.Table:
            keys = scorer.keys(block["text"].combine_chunks())
            packed_keys = pa.table(pack_buckets(layout.shards(keys), keys=keys))
            packed_keys = packed_keys.rename_columns({"bucket": "shard"})
            return packed_keys.append_column(
                "asker", pa.repeat(block["asker"][0], len(packed_keys))
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys = unpack_column(responses, "keys", np.uint64)
            counts = unpack_column(responses, "counts", np.int64)
            sort_order = np.argsort(keys)
            get_counts = partial(
                look_up, keys[sort_order], counts[sort_order], missing=0
            )
            scores = scorer.scores(block["text"].combine_chunks(), get_counts)
            return pa.table({"document": block["document"], "score": scores})

        n_bytes = (
            documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0]
            or 0
        )
        block_id = F.pmod(F.xxhash64("document"), F.lit(1 + n_bytes // _BLOCK_BYTES))
        blocks = documents.withColumn("asker", block_id).groupBy("asker")
        requests = blocks.applyInArrow(
            build_requests, "shard bigint, keys binary, asker bigint"
        )
        responses = self.filter.answer(requests)
        schema = documents.select("document").schema.add("score", "double")
        return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
            score_block, schema
        )


@dataclass(frozen=True)
class _SmoothedScorer:
    order: int
    token_total: float

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return all keys that :meth:`scores` looks up for ``texts``."""
        ngrams_by_order = Tokens.of(texts).ngrams(self.order)
        *lower_orders, highest_order = (
            np.unique(ngrams.hashes) for ngrams in ngrams_by_order
        )
        masks = np.array([0, _KEPT, _FOLLOWERS], np.uint64)
        return np.concatenate(
            [
                highest_order,
                *(hashes ^ mask for hashes in lower_orders for mask in masks),
            ]
        )

    def scores(
        self, texts: pa.Array, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's log10 probability, using ``get_counts`` to look up counts by key."""
        tokens = Tokens.of(texts)
        ngrams_by_order = tokens.ngrams(self.order)
        unique_hashes, inverse = np.unique(
            next(ngrams_by_order).hashes, return_inverse=True
        )
        probs = (get_counts(unique_hashes)[inverse] + PSEUDO_COUNT) / self.token_total
        for ngrams in ngrams_by_order:
            context_indices = np.roll(inverse, 1)
            context_totals = get_counts(unique_hashes ^ np.uint64(_KEPT))[
                context_indices
            ]
            n_followers = get_counts(unique_hashes ^ np.uint64(_FOLLOWERS))[
                context_indices
            ]
            unique_hashes, inverse = np.unique(ngrams.hashes, return_inverse=True)
            # A count cannot exceed its context's total, so capping it removes most false positives.
            mass = (
                np.minimum(get_counts(unique_hashes)[inverse], context_totals)
                + n_followers * probs
            )
            np.divide(
                mass,
                context_totals + n_followers,
                out=probs,
                where=ngrams.fits & (n_followers > 0),
            )
        return pa.array(tokens.totals(np.log10(probs)))
