"""Conversions between Arrow list arrays and NumPy matrices for executor-side code."""

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a NumPy matrix."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), matrix.ravel()
    )
