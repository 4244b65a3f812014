"""Helpers for processing a task's Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

COALESCED_BATCH_BYTES = 2**25


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = COALESCED_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `target_bytes`, making per-batch aggregation more effective."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            coalesced = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield coalesced
    if buffer:
        yield pa.concat_batches(buffer)


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each offset-delimited group into one binary value, which Spark copies in bulk instead of per element."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_binary` back into offsets and values."""
    packed = packed if packed.type == pa.binary() else packed.cast(pa.binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(packed) + 1, 4 * packed.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys with their counts or summed weights. Keys that sum to 0 may be omitted."""
    if len(keys) and keys.max() < len(keys) * (1 if weights is None else 8):
        sums = np.bincount(keys, weights)
        unique_keys = np.flatnonzero(sums != 0)
        return unique_keys.astype(keys.dtype), sums[unique_keys]
    if weights is None:
        return np.unique(keys, return_counts=True)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, weights)
