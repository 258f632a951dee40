"""Fuzzy hash keys based on the binary Golay code. Fingerprints within four bits always share a key.

The code is perfect: every 23-bit word is within 3 bits of one of its 4,096 codewords. Two words
that differ in at most 2 bits both lie within 1 bit of a third, and so within 4 bits of that word's
codeword. Listing all codewords within 4 bits (at most six) thus gives both a common 12-bit index.

A fingerprint is split into three segments. If two fingerprints differ in at most 4 bits, either

* no segment has more than 2 errors, and they share a codeword in all three; or
* one has 3 or more, which leaves one segment equal and another with a shared codeword.

Each case produces two-part keys. The *bucket* is the Spark shuffle key: the codewords of the first
two segments, or the equal segment, about 31 per fingerprint. The remaining codeword is appended
inside the task, which gives join keys of 33 to 36 bits at a sixth of the shuffle volume.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

MAX_DISTANCE = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_LIST_RADIUS, _LIST_LENGTH = 4, 6

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# A bucket's high bits encode its kind: the index of the equal segment, or _CODEWORD_PAIR.
_CODEWORD_PAIR = 3
_KIND_SHIFT = 2 * _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns within the list radius, padded with -1."""
    bit_values = [1 << bit for bit in range(_WORD_BITS)]
    errors = [
        sum(bits)
        for n in range(_LIST_RADIUS + 1)
        for bits in combinations(bit_values, n)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(errors, _compute_syndromes(np.array(errors))):
        table[syndrome].append(error)
    return np.array([row + [-1] * (_LIST_LENGTH - len(row)) for row in table], np.int32)


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and codeword index for every codeword within 4 bits of a word."""
    errors = _SYNDROME_TABLE[_compute_syndromes(words)]
    rows, columns = np.nonzero(errors >= 0)
    return rows, (words[rows] ^ errors[rows, columns]) >> _CHECK_BITS


def bucket_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each ``fingerprint`` into one row per bucket."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rows, first = find_nearby_codewords(_extract_segment(fingerprints, 0))
        indices, second = find_nearby_codewords(_extract_segment(fingerprints[rows], 1))
        buckets = [
            _CODEWORD_PAIR << _KIND_SHIFT | first[indices] << _INDEX_BITS | second
        ]
        members = [fingerprints[rows[indices]]]
        for segment_idx in range(len(_SEGMENTS)):
            buckets.append(
                segment_idx << _KIND_SHIFT | _extract_segment(fingerprints, segment_idx)
            )
            members.append(fingerprints)
        yield pa.record_batch(
            {"bucket": np.concat(buckets), "fingerprint": np.concat(members)}
        )


def iter_join_keys(
    group_ids: np.ndarray, buckets: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and join keys per segment, subdividing each group by another codeword."""
    kinds = buckets >> _KIND_SHIFT
    for segment_idx in range(len(_SEGMENTS)):
        is_unused = np.where(
            kinds == _CODEWORD_PAIR, segment_idx == 2, kinds != segment_idx
        )
        rows = np.flatnonzero(is_unused)
        indices, codewords = find_nearby_codewords(
            _extract_segment(fingerprints[rows], segment_idx)
        )
        yield rows[indices], group_ids[rows[indices]] << _INDEX_BITS | codewords


def _extract_segment(fingerprints: np.ndarray, segment_idx: int) -> np.ndarray:
    bit_offset, width = _SEGMENTS[segment_idx]
    return fingerprints >> bit_offset & (1 << width) - 1
