"""Word shingle sets and their parity sketches, computed per chunk of texts within a task.

A parity sketch XORs each shingle's hash into one of its blocks. A shingle shared by two sets
cancels out between their sketches, so the Hamming distance between the sketches (the number of
differing blocks) is at most the size of the symmetric difference. Similar sets of a given size
differ in at most ``d`` shingles for some bound ``d``, so by the pigeonhole principle they match in
at least one of any ``d + 1`` blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    parent_indices,
    ranges,
    run_starts,
    scale_to_range,
    mix_hash64,
)
from tillhouse.llm.words import Words

PARITY_WORDS = 16
# Extra blocks, so that even the smallest sets rarely need an empty block as a signature.
_SPARE_BLOCKS = 32


@dataclass(frozen=True)
class Sketches:
    """Parity sketches, one per set and size band in which the set may have a match.

    Attributes:
        bounds: offsets of each set's sketches.
        holders: the id of each sketch, a hash of its set and band.
        needed: the minimum number of signatures a similar set must share with each sketch.
        signatures: a hash of the band, position and value of each block used as a join key.
        sketch: the sketch index of each signature, in ascending order.
    """

    bounds: np.ndarray
    holders: np.ndarray
    needed: np.ndarray
    signatures: np.ndarray
    sketch: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit ``hashes`` of each text's distinct shingles."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` words. A shorter text yields one, or none if it has no words."""
        words = Words.of(texts)
        word_counts = words.counts
        offsets = sizes_to_bounds(word_counts + width - 1)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[ranges(offsets[:-1], word_counts)] = words.hashes()
        multipliers = mix_hash64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        window_sums = sum(
            padded[k : k - width] * multiplier
            for k, multiplier in enumerate(multipliers)
        )

        sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        hashes = mix_hash64(window_sums[ranges(offsets[:-1], sizes)])
        bounds = sizes_to_bounds(sizes)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        distinct_idx = run_starts(hashes, parent_indices(sizes))
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(combine_hashes(self.hashes, seed))
        )
        return np.diff(prefix_sums[self.bounds])

    def parities(self) -> np.ndarray:
        """Return each set's parity bitmap: ``PARITY_WORDS`` 64-bit words with one bit per block."""
        n_bits = 64 * PARITY_WORDS
        positions = parent_indices(self.sizes) * n_bits + scale_to_range(
            self.hashes, n_bits
        )
        starts = run_starts(positions)
        is_odd = np.zeros(len(self.sizes) * n_bits, bool)
        is_odd[positions[starts]] = np.diff(starts, append=len(positions)) % 2
        return np.packbits(is_odd).view(np.int64)

    def sketches(self, percent: int) -> Sketches:
        """Build the sketches for finding sets with a Jaccard similarity of at least ``percent``.

        Band ``b`` covers sizes up to ``2**b``, and a pair is matched in the band of its smaller set.
        Empty blocks have low selectivity, so they are used only to reach ``d + 1`` signatures,
        lowest index first.
        """
        min_band = _size_band(-(-self.sizes * percent // 100))
        max_band = _size_band(self.sizes)
        n_bands = np.where(self.sizes > 0, max_band - min_band + 1, 0)
        set_idx = parent_indices(n_bands)
        band = ranges(min_band, n_bands)
        size, band_limit = self.sizes[set_idx], 1 << band
        max_match_size = np.where(size <= band_limit, size * 100 // percent, band_limit)
        max_distance = (size + max_match_size) * (100 - percent) // (100 + percent)
        n_blocks = 4 * band_limit * (100 - percent) // (3 * percent) + _SPARE_BLOCKS

        hashes = self.hashes[ranges(self.bounds[set_idx], size)]
        block_bounds = sizes_to_bounds(n_blocks)
        positions = np.repeat(block_bounds[:-1], size) + scale_to_range(
            hashes, np.repeat(n_blocks, size)
        )
        starts = run_starts(positions)
        blocks = np.zeros(block_bounds[-1], np.uint64)
        blocks[positions[starts]] = np.bitwise_xor.reduceat(hashes, starts)

        is_selected = blocks != 0
        surplus = np.diff(sizes_to_bounds(is_selected)[block_bounds]) - max_distance
        for i in np.flatnonzero(surplus < 1):
            block_mask = is_selected[block_bounds[i] : block_bounds[i + 1]]
            block_mask[np.flatnonzero(~block_mask)[: 1 - surplus[i]]] = True
        min_overlap = np.maximum(surplus, 1)
        selected_idx = np.flatnonzero(is_selected)
        sketch_idx = parent_indices(max_distance + min_overlap)
        signatures = combine_hashes(
            blocks[selected_idx],
            selected_idx - block_bounds[sketch_idx] + (band << 40)[sketch_idx],
        )
        holders = combine_hashes(self.digests(0)[set_idx], band)
        return Sketches(
            sizes_to_bounds(n_bands), holders, min_overlap, signatures, sketch_idx
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(40), sizes)
