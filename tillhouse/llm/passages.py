"""Winnowing fingerprints for detecting duplicate passages that start or end mid-line.

A window is any sequence of ``min_words`` consecutive words. Its fingerprint is the minimum hash of
its *shingles*, the subsequences a third as long. All functions operate on a chunk of texts within
a task. Positions are byte offsets from the start of a text.

A text's ``copies`` are spans of deleted lines, each of which occurred earlier as a contiguous
block. A window within one copy is already deleted and cannot be a first occurrence, so it is safe
to skip. All other windows are searched, including those that extend past a copy or span two.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    pack_sort_keys,
    make_list_array,
    parent_indices,
    ranges,
    make_struct_array,
    run_starts,
    mix_hash64,
    list_sizes,
)
from tillhouse.llm.words import Words, iter_chunk_slices

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PassageMatcher:
    """Fingerprinting and match extension for duplicate passages of ``min_words`` words."""

    min_words: int

    def fingerprints(self, words: Words, hashes: np.ndarray) -> pa.Array:
        """Return each text's fingerprints: the shingles with the minimum hash in some window.

        Each has its ``hash``, the ``start`` of its first window and the ``end`` of its last.
        """
        window_starts, min_idx, shingle_hashes = self._windows(words, hashes)
        run_offsets = run_starts(min_idx)
        first_words = window_starts[run_offsets]
        last_words = (
            first_words + np.diff(run_offsets, append=len(min_idx)) + self.min_words - 2
        )
        bounds = np.searchsorted(first_words, words.bounds)
        text_offsets = np.repeat(words.text_starts[:-1], np.diff(bounds))
        fingerprints = make_struct_array(
            hash=shingle_hashes[min_idx[run_offsets]].view(np.int64),
            start=(words.starts[first_words] - text_offsets).astype(np.int32),
            end=(
                words.starts[last_words] + words.lengths[last_words] - text_offsets
            ).astype(np.int32),
        )
        return make_list_array(bounds, fingerprints)

    def extend(self, texts: pa.Array, matched: pa.Array, copies: pa.Array) -> pa.Array:
        """Expand each text's ``matched`` fingerprints to windows, excluding those within a copy."""
        chunks = [
            self._extend(texts[rows], matched[rows], copies[rows])
            for rows in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    def _extend(self, texts: pa.Array, matched: pa.Array, copies: pa.Array) -> pa.Array:
        words = Words.of(texts, lower=False)
        hashes = words.hashes()
        text_idx = parent_indices(words.counts)
        starts = words.starts - words.text_starts[text_idx]
        word_keys = pack_sort_keys(words.counts, starts)
        is_match = np.zeros(len(word_keys), bool)
        is_match[
            np.searchsorted(
                word_keys, pack_sort_keys(list_sizes(matched), matched.flatten())
            )
        ] = True

        first_words, min_idx, _ = self._windows(words, hashes)
        run_offsets = run_starts(min_idx)
        first_words = first_words[
            np.repeat(
                is_match[first_words[run_offsets]],
                np.diff(run_offsets, append=len(min_idx)),
            )
        ]
        last_words = first_words + self.min_words - 1
        is_outside_copy = ~_is_within_copy(
            word_keys[first_words],
            word_keys[last_words] + words.lengths[last_words],
            copies,
        )
        first_words = first_words[is_outside_copy]
        last_words = last_words[is_outside_copy]
        next_bytes = np.frombuffer(words.data, np.uint8)[
            words.starts[last_words] + words.lengths[last_words]
        ]
        windows = make_struct_array(
            hash=_rolling_hashes(hashes, self.min_words)[first_words].view(np.int64),
            start=starts[first_words].astype(np.int32),
            end=(
                starts[last_words]
                + words.lengths[last_words]
                + (next_bytes == ord(" "))
            ).astype(np.int32),
        )
        return make_list_array(np.searchsorted(first_words, words.bounds), windows)

    def _windows(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start word of each window and of its minimum shingle, and all shingle hashes."""
        shingle_size = 1 + self.min_words // 3
        shingle_hashes = _rolling_hashes(hashes, shingle_size)
        starts = ranges(
            words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        return (
            starts,
            _sliding_argmin(shingle_hashes, self.min_words - shingle_size + 1)[starts],
            shingle_hashes,
        )


def outside_copies(fingerprints: pa.Array, copies: pa.Array) -> pa.Array:
    """Return the ``hash`` and ``start`` of ``fingerprints`` whose windows are not all in one copy."""
    sizes, (hashes, starts, ends) = (
        list_sizes(fingerprints),
        fingerprints.flatten().flatten(),
    )
    keep_idx = np.flatnonzero(
        ~_is_within_copy(
            pack_sort_keys(sizes, starts), pack_sort_keys(sizes, ends), copies
        )
    )
    entries = make_struct_array(hash=hashes, start=starts)
    return make_list_array(
        np.searchsorted(keep_idx, sizes_to_bounds(sizes)), entries.take(keep_idx)
    )


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash over windows of ``length`` hashes, using prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, exponent, 1 << 64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mix_hash64(window_sums * inverses[: len(window_sums)])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    min_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - span):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return (min_keys & _LOW_32_BITS_MASK).view(np.int64)


def _is_within_copy(
    starts: np.ndarray, ends: np.ndarray, copies: pa.Array
) -> np.ndarray:
    """Check whether each span lies within one of the ``copies``, which may overlap or be null."""
    sizes = list_sizes(copies)
    flat_copies = copies.flatten()
    copy_starts, copy_ends = (
        pack_sort_keys(sizes, flat_copies.field(name)) for name in ("start", "end")
    )
    order = np.argsort(copy_starts)
    running_max_ends = np.maximum.accumulate(np.append(-1, copy_ends[order]))
    return (
        ends <= running_max_ends[np.searchsorted(copy_starts[order], starts, "right")]
    )
