"""Self-join of fingerprints on their Golay keys, filtered by Hamming distance.

Verified pairs are merged immediately with union-find. A task emits one edge per matched
fingerprint, to the root of its component, so a dense cluster of near-duplicates never expands into
all of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderloom.llm.kernels.golay import iter_join_keys

_ROWS_PER_CHUNK = 65_536
_LONG_RUN_THRESHOLD = 256
_PROBES_PER_STEP = 16


def spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges (``a``, ``b``). The input must be sorted by ``bucket`` and ``tile``."""
    for buckets, tiles, members in _iter_tile_aligned_chunks(batches):
        fingerprints, nodes = np.unique(members, return_inverse=True)
        union_find = _FingerprintUnionFind(fingerprints, max_distance)
        group_ids = np.cumsum(_is_run_start(buckets) | _is_run_start(tiles))
        for rows, keys in iter_join_keys(group_ids, buckets, members):
            union_find.join(nodes[rows], keys)
        non_roots = np.flatnonzero(union_find.roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {
                "a": fingerprints[union_find.roots[non_roots]],
                "b": fingerprints[non_roots],
            }
        )


class _FingerprintUnionFind:
    """Union-find over fingerprints, using their array indices as node ids."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self._bits = fingerprints.view(np.uint64)
        self._max_distance = max_distance
        self.roots = np.arange(len(fingerprints))

    def join(self, nodes: np.ndarray, keys: np.ndarray) -> None:
        """Union all nodes that share a key and are within the maximum Hamming distance."""
        order = np.argsort(keys)
        nodes = nodes[order]
        starts = np.flatnonzero(_is_run_start(keys[order]))
        lengths = np.diff(starts, append=len(nodes))
        is_long = lengths > _LONG_RUN_THRESHOLD
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._flood(nodes[start : start + length])

        # Vectorise over all short runs: compare each node with the one at an increasing offset.
        run_ends = np.repeat(np.where(is_long, 0, starts + lengths), lengths)
        positions, offset = np.arange(len(nodes)), 1
        while len(positions := positions[positions + offset < run_ends[positions]]):
            left = nodes[positions]
            right = nodes[positions + offset]
            is_near = self._is_near(left, right)
            self._unite(left[is_near], right[is_near])
            offset += 1

    def _flood(self, unvisited: np.ndarray) -> None:
        """Union connected nodes by breadth-first search. Visited nodes are no longer candidates."""
        seeds, visited = [], []
        while len(unvisited) > 1:
            seed = unvisited[0]
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                is_near = self._is_near(
                    frontier[:_PROBES_PER_STEP, None], unvisited
                ).any(axis=0)
                neighbors = unvisited[is_near]
                unvisited = unvisited[~is_near]
                frontier = np.concat([frontier[_PROBES_PER_STEP:], neighbors])
                seeds.append(np.full_like(neighbors, seed))
                visited.append(neighbors)
        self._unite(np.concat(seeds), np.concat(visited))

    def _is_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(self._bits[left] ^ self._bits[right]) <= self._max_distance
        )

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _iter_tile_aligned_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield the bucket, tile and fingerprint columns in chunks that never split a tile."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("bucket", "tile", "fingerprint")]
        buffer = np.hstack([buffer, np.array(columns, np.int64)])
        if buffer.shape[1] >= _ROWS_PER_CHUNK:
            last_start = np.flatnonzero(
                _is_run_start(buffer[0]) | _is_run_start(buffer[1])
            )[-1]
            yield buffer[:, :last_start]
            buffer = buffer[:, last_start:]
    yield buffer


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0
