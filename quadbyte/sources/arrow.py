"""Zero-copy conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_data_buffer(column: pa.Array) -> pa.Buffer:
    """Return the contiguous slice of the Arrow data buffer that backs a binary column."""
    _, offsets, data = column.buffers()
    dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(offsets, dtype, column.offset + len(column) + 1)
    return data[int(bounds[column.offset]) : int(bounds[-1])]


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a binary column."""
    return pc.binary_length(column).to_numpy().astype(np.int64)


def binary_column(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Split the bytes of ``data`` into a binary column of values with the given sizes."""
    buffers = [None, _offsets(sizes).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def list_column(items: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split ``items`` into a column of lists with the given sizes."""
    return pa.ListArray.from_arrays(_offsets(sizes), items)


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    row_count, width = matrix.shape
    return list_column(matrix.ravel(), np.full(row_count, width))


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def changes(columns: Iterable[pa.Array], row_count: int) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    mask = np.zeros(row_count, bool)
    mask[:1] = True
    for column in columns:
        differs = pc.not_equal(column[1:], column[:-1]).fill_null(True)
        mask[1:] |= differs.to_numpy(zero_copy_only=False)
    return mask


def split_at_markers(mask: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the half-open row ranges that start wherever ``mask`` is true."""
    starts = np.flatnonzero(mask).tolist()
    return zip(starts, [*starts[1:], len(mask)])


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterable[tuple[int, int]]:
    """Return row ranges of about ``target_size``, which each may exceed by less than one row."""
    bucket_ids = (np.cumsum(sizes) - sizes) // target_size
    return split_at_markers(np.diff(bucket_ids, prepend=-1) != 0)
