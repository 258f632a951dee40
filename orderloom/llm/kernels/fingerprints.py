"""SimHash fingerprints (Charikar, 2002) of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

HASH_SEED = 42

# At this batch size the per-bit counts fit in 16 bits, and the unpacked hashes take 4 MB.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    simhashes = [
        _compute_simhash(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.frombuffer(b"".join(simhashes), "<i8"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
