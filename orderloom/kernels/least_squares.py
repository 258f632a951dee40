"""Batch-wise accumulation and solution of the normal equations for implicit-feedback ALS.

A *term* is a factor vector from the fixed side, augmented with a 1. A key's *moments* are the sum
of the outer products of its terms. This single matrix holds the sum of the vectors' outer products,
the sum of the vectors and the interaction count, and it is additive over subsets of interactions.
The R factor of a QR decomposition of any number of terms has the same moments, so its few rows can
replace the original terms.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.kernels.arrays import as_lists, as_matrix

_TERMS_PER_STEP = 1 << 18


def condensed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``vector`` and ``keys`` into ``key`` and ``term`` rows with the same moments.

    A key never has more output rows than it has interactions.
    """
    buffer = []
    for batch in batches:
        terms = np.pad(as_matrix(batch["vector"]), ((0, 0), (0, 1)), constant_values=1)
        keys = batch["keys"].flatten()
        parent_indices = batch["keys"].value_parent_indices().to_numpy()
        for start in range(0, len(keys), _TERMS_PER_STEP):
            chunk = slice(start, start + _TERMS_PER_STEP)
            buffer.append(
                pa.record_batch(
                    {"key": keys[chunk], "term": as_lists(terms[parent_indices[chunk]])}
                )
            )
            if sum(map(len, buffer)) >= _TERMS_PER_STEP:
                buffer = [_compact_links(pa.concat_batches(buffer))]
                if len(buffer[0]) > _TERMS_PER_STEP // 2:
                    yield buffer.pop()
    if buffer:
        yield _compact_links(pa.concat_batches(buffer))


def solve_sorted(
    batches: Iterator[pa.RecordBatch],
    gram: np.ndarray,
    confidence: float,
    regularization: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the first row of each ``key`` run, replacing ``term`` with the solved ``vector``."""
    for keys, moments in _moments_by_key(batches):
        vectors = solve(moments, gram, confidence, regularization)
        yield keys.append_column("vector", as_lists(vectors))


def solve(
    moments: np.ndarray, gram: np.ndarray, confidence: float, regularization: float
) -> np.ndarray:
    """Solve for each key's vector from its moments and the Gram matrix of all fixed factors."""
    moments = moments.reshape(-1, len(gram) + 1, len(gram) + 1)
    outer_sums = moments[:, :-1, :-1]
    sums = moments[:, :-1, -1:]
    n_links = moments[:, -1:, -1:]
    matrices = (
        gram + confidence * outer_sums + regularization * n_links * np.eye(len(gram))
    )
    return np.linalg.solve(matrices, (1 + confidence) * sums)[:, :, 0]


def gram_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial Gram matrix of ``vector`` as ``cell`` and ``value`` rows."""
    matrices = (as_matrix(batch["vector"]) for batch in batches)
    values = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
    yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _compact_links(links: pa.RecordBatch) -> pa.RecordBatch:
    keys = links["key"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    lengths = np.bincount(keys)
    terms = as_matrix(links["term"])[order]
    starts = np.cumsum(lengths) - lengths
    width = terms.shape[1]
    for start, length in zip(starts[lengths > width], lengths[lengths > width]):
        terms[start : start + width] = np.linalg.qr(
            terms[start : start + length], mode="r"
        )
    keep_mask = np.arange(len(keys)) - np.repeat(starts, lengths) < width
    return pa.record_batch(
        {"key": links["key"].take(order[keep_mask]), "term": as_lists(terms[keep_mask])}
    )


def _moments_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield moments per key, buffering each batch's last key as it may continue in the next."""
    last_key = last_moments = None
    for batch in batches:
        rows = batch.drop_columns("term")
        terms = as_matrix(batch["term"])
        if last_key is not None:
            rows = pa.concat_batches([last_key, rows])
            terms = np.pad(terms, ((1, 0), (0, 0)))
        starts = np.append(0, pc.run_end_encode(rows["key"]).run_ends.to_numpy()[:-1])
        keys = rows.take(starts)
        moments = _compute_group_moments(terms, starts)
        if last_key is not None:
            moments[:1] += last_moments
        yield keys[:-1], moments[:-1]
        last_key, last_moments = keys[-1:], moments[-1:]
    if last_key is not None:
        yield last_key, last_moments


def _compute_group_moments(terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(starts, append=len(terms))
    width = terms.shape[1]
    moments = np.empty((len(starts), width, width))
    for length in np.unique(lengths):
        groups = terms[starts[lengths == length, None] + np.arange(length)]
        moments[lengths == length] = groups.mT @ groups
    return moments
