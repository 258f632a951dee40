"""Hashed binary n-gram features for texts, and the linear model that scores them.

There are two feature families: n-grams of words, and n-grams of *word shapes*, such as ``Aa,`` for
a capitalised word before a comma. Shapes generalise to words and languages not in the labelled data.
"""

import math
import string
import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.kernels.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    split_words,
)

WORD_ORDER, SHAPE_ORDER = 2, 3
FAMILY_BITS = 18
N_FEATURES = 2 << FAMILY_BITS
FEATURE_TYPE = np.dtype("<i4")

# Word shapes drop non-ASCII characters and collapse runs of the same character class.
_ALPHANUMERIC = (
    string.ascii_lowercase + string.ascii_uppercase + string.digits
).encode()
_SHAPE_BY_BYTE = np.array(
    list(bytes.maketrans(_ALPHANUMERIC, b"a" * 26 + b"A" * 26 + b"0" * 10))
)
_REPEATED_WORD_SHAPE = zlib.crc32(b"the same word again")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class LinearModel(NamedTuple):
    """Per-feature log-count ratios and weights, with a logistic calibration of the margins."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return each text's signed margin relative to the separating hyperplane."""
        products = (
            self.weights[features] @ scale_features(features, self.ratios)
            for features in ngrams
        )
        return np.fromiter(products, float) + self.bias


def extract_ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct feature indices of each text, in ascending order."""
    rows, word_ids, unique_words = split_words(texts)
    shapes = _crc32_hashes(_compute_word_shapes(unique_words))[word_ids]
    shapes[1:][
        (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    ] = _REPEATED_WORD_SHAPE
    families = (_crc32_hashes(unique_words)[word_ids], WORD_ORDER), (
        shapes,
        SHAPE_ORDER,
    )

    flat_indices = []
    for family, (tokens, order) in enumerate(families):
        hashes = np.zeros(len(tokens) + 1, np.uint64)
        for n_preceding in range(order):
            hashes = (hashes[:-1] + tokens[n_preceding:] + 1) * _GOLDEN_RATIO
            features = (hashes >> (64 - FAMILY_BITS)).astype(np.int64) + (
                family << FAMILY_BITS
            )
            is_same_text = rows[: len(hashes)] == rows[n_preceding:]
            flat_indices.append(
                (rows[n_preceding:] * N_FEATURES + features)[is_same_text]
            )
    flat_indices = np.sort(np.concat(flat_indices))
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) != 0]
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * N_FEATURES)
    features = (flat_indices % N_FEATURES).astype(FEATURE_TYPE)
    return [features[start:stop] for start, stop in pairwise(offsets)]


def packed_ngram_sets(texts: pa.Array) -> pa.Array:
    """Return the output of ``extract_ngram_features`` serialised as bytes."""
    return pa.array(
        [features.tobytes() for features in extract_ngram_features(texts)], pa.binary()
    )


def scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale a text's binary features by their ratios and clip each family's L2 norm to 1.

    This keeps text length and the many word features from dominating the few shape features.
    """
    values = ratios[features]
    shape_start = features.searchsorted(1 << FAMILY_BITS)
    for family in (values[:shape_start], values[shape_start:]):
        family /= max(1.0, math.sqrt(family @ family))
    return values


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def scores(texts: pa.Array, model: LinearModel) -> pa.Array:
    """Return each text's predicted probability of label 1."""
    return pa.array(
        logistic(
            model.slope * model.margins(extract_ngram_features(texts)) + model.shift
        )
    )


def _crc32_hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, values.cast(pa.binary()).to_numpy(False)), np.uint64
    )


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(words)
    is_ascii = data < 0x80
    word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))[is_ascii]
    char_classes = _SHAPE_BY_BYTE[data[is_ascii]]
    is_run_start = np.diff(word_indices << 8 | char_classes, prepend=-1) != 0
    shape_offsets = np.searchsorted(
        word_indices[is_run_start], np.arange(len(words) + 1)
    )
    return from_bytes_and_offsets(
        char_classes[is_run_start].astype(np.uint8), shape_offsets, pa.binary()
    )
