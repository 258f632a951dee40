"""Text statistics, histograms and Jensen-Shannon distances from reference language profiles."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.kernels.batches import (
    to_bytes_and_offsets,
    decode_code_points,
    split_words,
    iter_text_slices,
)

REPEAT_WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

# Leading and trailing punctuation stripped from words during normalisation.
WORD_PUNCTUATION = ".,;:?!\"'()«»„“”‘’¿¡"

CHAR_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
_CHAR_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}


class LanguageProfile(NamedTuple):
    """Reference histograms for one language. The last ``word_counts`` bin holds all other words."""

    lang: str | None
    char_counts: list[int]
    common_words: list[str]
    word_counts: list[int]


def corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count ``n`` per batch, ``lang``, ``kind`` (char, word or total) and ``item``."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for lang_idx, lang in enumerate(langs.dictionary):
            texts = batch["text"].filter(pc.equal(langs.indices, lang_idx))
            counts = pa.concat_tables(map(_count_items, iter_text_slices(texts)))
            sums = counts.group_by(["kind", "item"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            columns = [
                pa.repeat(lang, len(sums)),
                sums["kind"],
                sums["item"],
                sums["n_sum"],
            ]
            yield from pa.table(columns, ["lang", "kind", "item", "n"]).to_batches()


def measure(texts: pa.Array, references: Sequence[LanguageProfile]) -> pa.StructArray:
    """Compute each text's raw counts and its char and word distances to the nearest reference."""
    rows, word_ids, unique_words = split_words(texts)
    n_words = np.bincount(rows, minlength=len(texts))
    lengths = pc.utf8_length(unique_words).to_numpy()[word_ids]
    data, offsets = to_bytes_and_offsets(texts)
    symbol_offsets = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS.encode()))[data]
    )
    columns = {
        "n_words": n_words,
        "word_chars": np.bincount(rows, lengths, len(texts)).astype(np.int64),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, offsets)),
        "n_dup_lines": pa.array(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), pa.int64()
        ),
        "n_repeat_words": np.bincount(
            rows[_is_in_repeated_window(rows, word_ids)], minlength=len(texts)
        ),
        "nearest_lang": pa.nulls(len(texts), pa.string()),
        "char_distance": pa.nulls(len(texts), pa.float64()),
        "word_distance": pa.nulls(len(texts), pa.float64()),
    }
    if references:
        char_counts = _compute_char_histograms(texts)
        normalized_words = _normalize_words(unique_words)
        distances = np.empty((len(texts), len(references), 2))
        for index, reference in enumerate(references):
            n_bins = len(reference.word_counts)
            bins = pc.index_in(
                normalized_words, pa.array(reference.common_words, pa.string())
            )
            bins = bins.fill_null(n_bins - 1).to_numpy()[word_ids]
            word_counts = _compute_row_histograms(rows, bins, len(texts), n_bins)
            distances[:, index, 0] = jensen_shannon_distance(
                char_counts, np.array(reference.char_counts)
            )
            distances[:, index, 1] = jensen_shannon_distance(
                word_counts, np.array(reference.word_counts)
            )
        nearest = distances.sum(axis=2).argmin(axis=1)
        char_distances, word_distances = distances[np.arange(len(texts)), nearest].T
        langs = pa.array([reference.lang for reference in references], pa.string())
        columns["nearest_lang"] = langs.take(pa.array(nearest, mask=n_words == 0))
        columns["char_distance"] = pa.array(char_distances, mask=n_words == 0)
        columns["word_distance"] = pa.array(word_distances, mask=n_words == 0)
    return pa.record_batch(columns).to_struct_array()


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's distance from the reference distribution: 0 if identical, 1 if disjoint."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    expected = reference / reference.sum()
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _count_items(texts: pa.Array) -> pa.Table:
    _, word_ids, unique_words = split_words(texts)
    kinds = pa.array(["total"] + ["char"] * len(CHAR_CLASSES)), pa.repeat(
        "word", len(unique_words)
    )
    items = pa.array(["words", *CHAR_CLASSES]), _normalize_words(unique_words)
    counts = (
        [len(word_ids)],
        _compute_char_histograms(texts).sum(axis=0),
        np.bincount(word_ids),
    )
    return pa.table(
        {
            "kind": pa.concat_arrays(kinds),
            "item": pa.concat_arrays(items),
            "n": np.concat(counts),
        }
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, WORD_PUNCTUATION))


def _compute_char_histograms(texts: pa.Array) -> np.ndarray:
    code_points = decode_code_points(to_bytes_and_offsets(texts)[0])
    occurrences = np.bincount(code_points)
    classes = np.zeros(len(occurrences), np.uint8)
    classes[occurrences > 0] = [
        _classify_char(chr(cp)) for cp in np.flatnonzero(occurrences)
    ]
    rows = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return _compute_row_histograms(
        rows, classes[code_points], len(texts), len(CHAR_CLASSES)
    )


def _classify_char(character: str) -> int:
    category = "S" if character in SYMBOLS else unicodedata.category(character)
    name = _CHAR_CLASS_BY_CATEGORY.get(category) or _CHAR_CLASS_BY_CATEGORY.get(
        category[0], "other"
    )
    return CHAR_CLASSES.index("space" if character.isspace() else name)


def _compute_row_histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _is_in_repeated_window(rows: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs at least twice in their text.

    Uses prefix doubling: a window's id is derived from the ids of its two halves, so there are no
    hash collisions. A window can repeat only if both halves do, which prunes most candidates after
    the first step.
    """
    window_ids = _label_duplicate_pairs(rows, word_ids)
    length = 1
    while length < REPEAT_WINDOW_WORDS:
        step = min(length, REPEAT_WINDOW_WORDS - length)
        left = window_ids[:-step]
        right = window_ids[step:]
        starts = np.flatnonzero((left >= 0) & (right >= 0))
        window_ids = np.full(len(left), -1)
        length = length + step
        window_ids[starts] = _label_duplicate_pairs(left[starts], right[starts])
    is_covered = np.zeros(len(rows), bool)
    is_covered[np.flatnonzero(window_ids >= 0)[:, None] + np.arange(length)] = True
    return is_covered


def _label_duplicate_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign the same label to equal pairs, and -1 to pairs that occur only once."""
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    _, labels, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    return np.where(counts[labels] > 1, labels, -1)
