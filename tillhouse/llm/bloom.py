"""A log-frequency Bloom filter that stores approximate counts in a few bytes per key.

Each count is quantized to a geometric scale, and its key is inserted once per level up to that
count. A lookup probes successive levels until one is absent. Errors are one-sided: a count may be
overestimated but never underestimated. See Talbot and Osborne, "Smoothed Bloom filter language
models" (2007). For cache locality, all bits of one level share a machine word, and a key's levels
occupy consecutive words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import scale_to_range, mix_hash64
from tillhouse.runtime.scratch import ScratchTable

_BITS_PER_ENTRY = 16
_BITS_PER_PATTERN = 6
_PATTERN_BITS = 14
# Each entry sets the bits of one of these precomputed pseudorandom patterns.
_RANDOM_BITS = (
    np.uint64(1)
    << mix_hash64(np.arange(_BITS_PER_PATTERN << _PATTERN_BITS, dtype=np.uint64)) % 64
)
_PATTERNS = np.bitwise_or.reduce(_RANDOM_BITS.reshape(_BITS_PER_PATTERN, -1))


@dataclass(frozen=True)
class LogCountScale:
    """A quantization scale whose steps are the powers of ``base``, rounded to integers."""

    base: float

    def __post_init__(self) -> None:
        if self.base <= 1:
            raise ValueError("the base must be above 1")

    def steps(self) -> np.ndarray:
        """Return the sorted, distinct steps, including 0. A step's index is its *level*."""
        return np.unique([0, *self._powers()])

    def nearest(self, count: Column) -> Column:
        """Round a positive count to the nearest step on the log scale."""
        return self._pick(self._powers(), F.rint(F.log(float(self.base), count)))

    def level(self, count: Column) -> Column:
        """Return the level of the step nearest to a positive count."""
        levels = np.searchsorted(self.steps(), self._powers())
        return self._pick(levels, F.rint(F.log(float(self.base), count)))

    def _powers(self) -> np.ndarray:
        return np.rint(self.base ** np.arange(math.log(2**62, self.base))).astype(
            np.int64
        )

    @staticmethod
    def _pick(values: np.ndarray, index: Column) -> Column:
        return F.expr(f"array({', '.join(f'{value}L' for value in values)})")[
            index.cast("int")
        ]


@dataclass(frozen=True)
class BloomFilterLayout:
    """The mapping of keys to bits in ``n_shards`` arrays, each with ``n_starts`` start offsets."""

    steps: np.ndarray
    n_shards: int
    n_starts: int

    @property
    def shard_words(self) -> int:
        """The number of 64-bit words in a shard."""
        return self.n_starts + len(self.steps)

    @property
    def n_bytes(self) -> int:
        """The total size of the filter in bytes."""
        return 8 * self.n_shards * self.shard_words

    def shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard index of each key."""
        return keys.view(np.int64) % self.n_shards

    def fill(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build one shard's bit array, rounding ``counts`` up to the next step."""
        bits = np.zeros(self.shard_words, np.uint64)
        levels = np.searchsorted(self.steps, counts)
        hashes = mix_hash64(keys)
        for level in range(1, 1 + levels.max(initial=0)):
            hashes = hashes[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(
                bits,
                scale_to_range(hashes, self.n_starts) + level,
                _get_bit_patterns(hashes, level),
            )
        return bits

    def read(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Estimate the counts of ``keys`` from the ``bits`` of the full filter or their shard."""
        counts = np.zeros(len(keys), np.int64)
        indices = np.arange(len(keys))
        hashes = mix_hash64(keys)
        offsets = self.shards(keys) * self.shard_words % len(bits) + scale_to_range(
            hashes, self.n_starts
        )
        for level in range(1, len(self.steps)):
            patterns = _get_bit_patterns(hashes, level)
            hits = np.flatnonzero(bits[level:].take(offsets) & patterns == patterns)
            if not len(hits):
                break
            indices = indices.take(hits)
            hashes = hashes.take(hits)
            offsets = offsets.take(hits)
            counts[indices] = self.steps[level]
        return counts


def _get_bit_patterns(hashes: np.ndarray, level: int) -> np.ndarray:
    multiplier = mix_hash64(np.array([level], np.uint64)) | np.uint64(1)
    return _PATTERNS.take(
        (hashes * multiplier >> np.uint64(64 - _PATTERN_BITS)).view(np.int64)
    )


class LogFrequencyBloomFilter:
    """A sharded filter built on the cluster from a materialized table of ``key`` and ``count``.

    Attributes:
        layout: the filter layout, sized by the number of entries.
        shards: a materialized table with ``shard`` and ``bits`` columns.
    """

    def __init__(
        self, counts: DataFrame, scale: LogCountScale, shard_bytes: int
    ) -> None:
        n_entries = counts.agg(F.sum(scale.level(F.col("count")))).first()[0] or 1
        n_shards = math.ceil(n_entries * _BITS_PER_ENTRY / (8 * shard_bytes))
        self.layout = layout = BloomFilterLayout(
            scale.steps(), n_shards, shard_bytes // 8
        )

        def build_shard(entries: pa.Table) -> pa.Table:
            keys = entries["key"].to_numpy().view(np.uint64)
            bits = layout.fill(keys, entries["count"].to_numpy())
            return pa.table({"shard": entries["shard"][:1], "bits": [bits.tobytes()]})

        by_shard = counts.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy(
            "shard"
        )
        shards_df = by_shard.applyInArrow(build_shard, "shard bigint, bits binary")
        self.shards = ScratchTable(shards_df, "filter").rows

    def broadcast(self) -> Broadcast:
        """Broadcast the full bit array. Check first that ``layout.n_bytes`` fits in memory."""
        bits = np.zeros((self.layout.n_shards, self.layout.shard_words), np.uint64)
        for shard, shard_bits in self.shards.toLocalIterator():
            bits[shard] = np.frombuffer(shard_bits, np.uint64)
        return self.shards.sparkSession.sparkContext.broadcast(bits.ravel())

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Probe a filter of any size by co-partitioning lookup requests with their shards.

        Each request has a requester ID (``asker``), a ``shard`` and packed ``keys`` for that shard.
        Each response has the ``asker``, the packed ``keys`` that were found and their ``counts``.
        """
        probe = partial(_probe_shards, layout=self.layout)
        return (
            requests_df.unionByName(self.shards, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("bits").isNull())
            .mapInArrow(probe, "asker bigint, keys binary, counts binary")
        )


def _probe_shards(
    batches: Iterator[pa.RecordBatch], layout: BloomFilterLayout
) -> Iterator[pa.RecordBatch]:
    """Look up the requested keys. Each shard's ``bits`` row must precede its requests."""
    current_shard = bits = None
    for batch in batches:
        responses = []
        for row in batch.to_pylist():
            if row["bits"] is not None:
                current_shard = row["shard"]
                bits = np.frombuffer(row["bits"], np.uint64)
            elif row["shard"] == current_shard:
                keys = np.frombuffer(row["keys"], np.uint64)
                counts = layout.read(bits, keys)
                keys, counts = (
                    column[counts > 0].tobytes() for column in (keys, counts)
                )
                responses.append(
                    {"asker": row["asker"], "keys": keys, "counts": counts}
                )
        if responses:
            yield pa.RecordBatch.from_pylist(responses)
