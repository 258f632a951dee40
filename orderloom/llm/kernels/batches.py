"""Helpers for splitting Arrow batches into size-bounded slices and viewing their buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024


def with_text_slicing(
    kernel: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a kernel to run on slices of the texts, so that its temporary arrays stay small."""

    def wrapper(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return wrapper


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``n_bytes`` plus one text in size.

    Nulls are replaced by empty strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in iter_ranges_by_size(sizes, n_bytes):
        yield texts[start:stop].fill_null("").cast(pa.string())
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused Arrow pool memory, which the process would otherwise hold in later stages."""
    pa.default_memory_pool().release_unused()


def iter_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size is at most ``limit`` plus one element."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 value offsets."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``to_bytes_and_offsets`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's row index and id, plus the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return rows.astype(np.int64), encoded.indices.to_numpy(), encoded.dictionary


def split_at_boundaries(
    texts: pa.Array,
    is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_chars: int,
    find_split_points: Callable[[str], Iterable[int]],
) -> pa.ListArray:
    """Split each text into a list of words that concatenate back to the original text.

    ``is_boundary`` receives the left and right code points of every adjacent pair. Words longer
    than ``max_chars`` characters are also split at the offsets returned by ``find_split_points``.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    code_points = decode_code_points(data)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_split = np.ones(len(code_points) + 1, bool)
    is_split[1:-1] = is_boundary(code_points[:-1], code_points[1:])
    is_split[np.searchsorted(char_offsets, text_offsets)] = True
    boundaries = np.flatnonzero(is_split)
    for word_idx in np.flatnonzero(np.diff(boundaries) > max_chars):
        start, stop = boundaries[word_idx : word_idx + 2]
        long_word = str(data[char_offsets[start] : char_offsets[stop]], "utf-8")
        is_split[start + np.fromiter(find_split_points(long_word), np.int64)] = True
    word_offsets = char_offsets[is_split]
    words = from_bytes_and_offsets(data, word_offsets, pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)
