"""Vectorised word tokenisation and hashing for batches of texts within a task."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    ranges,
    mix_hash64,
    slice_by_weight,
)

# Two definitions of a word: delimited by ASCII whitespace, or delimited by any non-alphanumeric
# ASCII character.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over slices that group whole texts into chunks of roughly ``max_bytes``."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()("text")


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words.

    Attributes:
        data: the UTF-8 encoded texts, each preceded by a newline, with trailing padding.
        text_starts: the byte offset of each text in ``data``, plus a final end offset.
        starts: the byte offset of each word in ``data``.
        lengths: the length of each word in bytes.
        bounds: offsets of each text's words in ``starts`` and ``lengths``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        pattern: str = WHITESPACE_TOKEN_PATTERN,
        *,
        lower: bool = True
    ) -> "Words":
        """Tokenise ``texts``, treating nulls as empty. ``lower`` lowercases ASCII letters only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        data = b"\n".join([b"", *encoded.to_pylist(), b" " * 8])
        data = data.lower() if lower else data
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        is_word_byte = np.frombuffer(
            data.translate(bytes(b in word_bytes for b in range(256))), bool
        )
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[::2] + 1
        text_starts = 1 + sizes_to_bounds(pc.binary_length(encoded).to_numpy() + 1)
        bounds = np.searchsorted(starts, text_starts)
        return cls(data, text_starts, starts, edges[1::2] - edges[::2], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def stems(self, n_bytes: int) -> "Words":
        """Return the words truncated to their first ``n_bytes`` bytes."""
        return replace(self, lengths=np.minimum(self.lengths, n_bytes))

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each selected word."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        hashes = mix_hash64(self._eight_bytes(starts, lengths))
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offset = 8 * ranges(1, n_tail_blocks)
        tail_hashes = combine_hashes(
            self._eight_bytes(starts[word_idx] + offset, lengths[word_idx] - offset),
            offset,
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, sizes_to_bounds(n_tail_blocks)[:-1]
        )
        return combine_hashes(hashes, lengths)

    def spellings(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        lengths = self.lengths[selection]
        content = np.frombuffer(self.data, np.uint8)[
            ranges(self.starts[selection], lengths)
        ]
        buffers = [None, pa.py_buffer(sizes_to_bounds(lengths)), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
