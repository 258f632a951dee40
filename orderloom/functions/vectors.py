"""Arithmetic on ``array<double>`` columns."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import as_column

VECTOR_SIZE = 16


def dot(left: Column | str, right: Column | str, size: int = VECTOR_SIZE) -> Column:
    """Compute the dot product, unrolled so that it stays within whole-stage codegen."""
    return reduce(operator.add, (F.get(left, i) * F.get(right, i) for i in range(size)))


def vector_mean(vectors: Column | str, size: int = VECTOR_SIZE) -> Column:
    """Aggregate vectors by element-wise mean. Sharing one count halves the shuffle size."""
    n_vectors = F.count(vectors)
    return F.array(
        *(F.try_divide(F.sum(F.get(vectors, i)), n_vectors) for i in range(size))
    )


def vector_sum(vectors: Column | str, size: int = VECTOR_SIZE) -> Column:
    """Aggregate vectors by element-wise sum."""
    return F.array(*(F.sum(F.get(vectors, i)) for i in range(size)))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def is_nonzero(vector: Column | str) -> Column:
    """Return true if the vector has at least one nonzero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit L2 norm, using ``hypot`` to avoid overflow and underflow."""
    vector = as_column(vector)
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: F.hypot(acc, x),
        lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm)),
    )
