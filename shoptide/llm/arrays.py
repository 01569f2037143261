"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_tokens(tokens: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int = 2**18
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``target_bytes`` of ``column``, each with at least one row."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(end_offsets):
            stop = int(
                np.searchsorted(end_offsets, end_offsets[start] + target_bytes, "right")
            )
            yield batch.slice(start, stop - start)
            start = stop


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a hash matrix to an Arrow list of int64 values."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def pack_records(records: np.ndarray, group_starts: np.ndarray) -> pa.BinaryArray:
    """Serialize each group of consecutive records into one binary value."""
    offsets = (np.append(group_starts, len(records)) * records.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a :func:`pack_records` column into its records and their source row indices."""
    counts = pc.binary_length(column).to_numpy() // dtype.itemsize
    records = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return records, np.repeat(np.arange(len(column)), counts)
