"""Conversions between Arrow columns of equal-length lists and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. The array must not be empty."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one flattened list per row."""
    offsets = np.arange(len(matrix) + 1) * math.prod(matrix.shape[1:])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
