"""Search a batch of texts for many word sequences while scanning only a fraction of the words.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). Here the alphabet is
words, and the scan is vectorized: many cursors advance together, each over its own segment (lane)
of the batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    ranges,
    scale_to_range,
    slice_by_weight,
)
from tillhouse.llm.words import Words

_MAX_BLOCK_WORDS = 3
_LANE_WORDS = 128
_SLOTS_PER_PATTERN = 16
_COMPARISONS_PER_BATCH = 20_000


class PatternSet:
    """Patterns of similar length, each defined by its start index in ``words`` and its length.

    The lookup tables cover the first ``reach`` words of each pattern, where ``reach`` is the
    minimum pattern length.
    """

    def __init__(self, words: Words, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.words = words
        self.firsts = starts
        self.lengths = lengths
        self.reach = int(lengths.min())
        self.block = min(_MAX_BLOCK_WORDS, (self.reach + 1) // 2)

        max_shift = self.reach - self.block + 1
        num_slots = _SLOTS_PER_PATTERN * (len(starts) + self.reach)
        self.shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        last_indices = starts + self.reach - 1
        for shift in reversed(range(max_shift)):
            self.shifts[
                scale_to_range(
                    self._block_hashes(words, last_indices - shift), num_slots
                )
            ] = shift

        keys = self._bucket_keys(words, last_indices)
        self.bucket_members = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_members]

    def occurrences(self, texts: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as batches of (start word indices, pattern indices)."""
        candidates = self.stops(texts)
        keys = self._bucket_keys(texts, candidates)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        for batch in slice_by_weight(bucket_sizes, _COMPARISONS_PER_BATCH):
            starts = np.repeat(candidates[batch] - self.reach + 1, bucket_sizes[batch])
            pattern_ids = self.bucket_members[
                ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            yield self._confirmed(texts, starts, pattern_ids)

    def stops(self, texts: Words) -> np.ndarray:
        """Return the word indices where the shift table allows a ``reach``-word prefix to end."""
        cursors = np.arange(self.reach - 1, len(texts.starts), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(texts.starts))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                scale_to_range(self._block_hashes(texts, cursors), len(self.shifts))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _confirmed(
        self, texts: Words, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that lie within one text and match their pattern byte for byte."""
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        in_bounds = starts + self.lengths[pattern_ids] <= text_ends
        starts = starts[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        lengths = self.lengths[pattern_ids]
        words_equal = pc.equal(
            texts.spellings(ranges(starts, lengths)),
            self.words.spellings(ranges(self.firsts[pattern_ids], lengths)),
        )
        is_match = np.logical_and.reduceat(
            np.asarray(words_equal), sizes_to_bounds(lengths)[:-1]
        )
        return starts[is_match], pattern_ids[is_match]

    def _block_hashes(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        block_indices = last_indices - np.arange(self.block)[:, None]
        hashes, *preceding_hashes = words.hashes(block_indices.ravel()).reshape(
            block_indices.shape
        )
        for word_hashes in preceding_hashes:
            hashes = combine_hashes(hashes, word_hashes)
        return hashes

    def _bucket_keys(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        """Combine the last and first block hashes to separate patterns with a common suffix."""
        prefix_hashes = self._block_hashes(
            words, last_indices - self.reach + self.block
        )
        return combine_hashes(self._block_hashes(words, last_indices), prefix_hashes)
