"""Binary packing for shuffling billions of small numbers without one Spark row per value.

A task emits one packed row per bucket, holding all its entries for that bucket as a single
binary value per column.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import run_starts


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column into one binary value per ``bucket``, preserving order within a bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = run_starts(buckets[order])
    packed = {"bucket": buckets[order[starts]]}
    for name, values in columns.items():
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def unpack_column(packed: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Unpack one column of all ``packed`` rows into a flat array."""
    return np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
