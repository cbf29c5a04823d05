"""NumPy helpers for hashing and for ragged arrays (many short lists in one flat array).

Lists are delimited by offsets called *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each sequence hash in ``hashes`` with the sequence's next element in ``values``."""
    return mix_hash64(
        hashes * _GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def scale_to_range(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to ``range(size)``, preserving order. Sizes must be below 2**32."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.asarray(sizes).astype(np.uint64) >> shift).view(
        np.int64
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def pack_sort_keys(sizes: np.ndarray, values: np.ndarray | pa.Array) -> np.ndarray:
    """Pack (list index, value) pairs into integer sort keys. Values must be in [0, 2**31)."""
    return parent_indices(sizes) << 32 | np.asarray(values)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total weight at most ``limit``; an oversized row gets its own slice."""
    bounds, start = sizes_to_bounds(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int
) -> np.ndarray:
    """Return each ``wanted`` key's value, defaulting to ``missing``. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], missing)


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from bounds and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_sizes(list_array: pa.Array) -> np.ndarray:
    """Return the size of each list in an Arrow array, treating nulls as empty lists."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
