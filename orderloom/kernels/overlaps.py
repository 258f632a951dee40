"""Top-k overlap search between a block of query bitmasks and a block of candidate bitmasks."""

import numpy as np
import pyarrow as pa

from orderloom.kernels.arrays import as_matrix

_MASK = pa.list_(pa.int64())
_SCHEMA = pa.schema(
    {
        "neighbour_code": pa.string(),
        "neighbour_mask": _MASK,
        "prefix": _MASK,
        "overlap": pa.int64(),
    }
)

_CANDIDATE_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 128


def find_top_k_overlaps(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` candidates sharing the most bits with each ``prefix``, breaking ties by code.

    Candidates are scanned in descending popcount order. A query stops early once the next popcount
    is below its k-th best overlap or its ``floor``, the minimum overlap to return.
    """
    if not queries.num_rows or not candidates.num_rows:
        return _SCHEMA.empty_table()
    candidates = candidates.sort_by("neighbour_code")
    prefixes = as_matrix(queries["prefix"]).view(np.uint64)
    masks = as_matrix(candidates["rival_prefix"]).view(np.uint64)
    min_overlaps = queries["floor"].to_numpy()
    popcounts = np.bitwise_count(masks).sum(1, dtype=np.int64)
    order = np.argsort(-popcounts, kind="stable")
    n_candidates = len(candidates)

    # Each sort key is a single integer that orders candidates by overlap and then by code.
    top_keys = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for block in np.split(
        order, range(_CANDIDATE_BATCH_SIZE, n_candidates, _CANDIDATE_BATCH_SIZE)
    ):
        thresholds = np.maximum(
            min_overlaps[active], top_keys[active].min(axis=1) // n_candidates
        )
        active = active[thresholds <= popcounts[block[0]]]
        for start in range(0, len(active), _QUERY_BATCH_SIZE):
            rows = active[start : start + _QUERY_BATCH_SIZE]
            block_overlaps = np.zeros((len(rows), len(block)), np.int64)
            for word in np.flatnonzero(prefixes[rows].any(axis=0)):
                block_overlaps += np.bitwise_count(
                    prefixes[rows, word, None] & masks[block, word]
                )
            merged_keys = np.hstack(
                [
                    top_keys[rows],
                    block_overlaps * n_candidates + (n_candidates - 1 - block),
                ]
            )
            top_keys[rows] = np.partition(merged_keys, -k, axis=1)[:, -k:]

    overlaps, reverse_indices = np.divmod(top_keys, n_candidates)
    rows, positions = np.nonzero(overlaps >= min_overlaps[:, None])
    matches = candidates.take(n_candidates - 1 - reverse_indices[rows, positions])
    columns = (
        matches["neighbour_code"],
        matches["neighbour_mask"],
        queries["prefix"].take(rows),
    )
    return pa.table([*columns, overlaps[rows, positions]], schema=_SCHEMA)
