"""Convert columns of equal-length arrays between Arrow and NumPy within a task."""

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list column to a matrix with one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take_unchecked(values: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Return the values at indices known to be valid. Bounds checking would double the runtime."""
    return values.take(indices, mode="wrap")
