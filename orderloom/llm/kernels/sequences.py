"""Byte-level BPE tokenisation, fixed-length sequence packing and sequence index permutation."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext

from orderloom.llm.kernels.batches import (
    from_bytes_and_offsets,
    split_at_boundaries,
    iter_text_slices,
)

SEQUENCE_COLUMNS = (
    "part int, number bigint, n_tokens int, doc_ids array<bigint>, tokens binary"
)

# The pre-tokenisation pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder's regex engine overflows its stack on a run of a million whitespace characters.
MAX_SPACE_RUN = 500_000

_SLICE_BYTES = 8 * 1024 * 1024
_WHITE_SPACE = [code_point for code_point in range(0x3001) if chr(code_point).isspace()]

# Cannot occur inside a word, because words are split before any space that follows non-whitespace.
_WORD_SEPARATOR = "<| |>"

_N_ROUNDS = 8


class Vocabulary(NamedTuple):
    """The contents of a tiktoken rank file. The next id is the end-of-document and padding token."""

    rank_file: bytes

    @property
    def end_id(self) -> int:
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @property
    def token_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        fields = self.rank_file.split()
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            ),
            special_tokens={_WORD_SEPARATOR: self.end_id},
        )


def pack_sequences(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition's non-empty texts into fixed-length sequences, padding the last one."""
    encoding = vocabulary.encoding()
    end_id = vocabulary.end_id
    token_type = vocabulary.token_type
    # Buffer of tokens not yet emitted, with their document ids and document end offsets.
    tokens, doc_ids, doc_ends = np.empty(0, token_type), [], np.empty(0, np.int64)
    n_emitted = 0

    def build_sequence_batch(stream: np.ndarray) -> pa.RecordBatch:
        starts = np.arange(0, len(stream), length)
        first_docs = np.searchsorted(doc_ends, starts, "right")
        last_docs = np.searchsorted(doc_ends, starts + length)
        byte_offsets = np.append(starts, len(stream)) * token_type.itemsize
        sequence_doc_ids = [
            doc_ids[first : last + 1] for first, last in zip(first_docs, last_docs)
        ]
        return pa.record_batch(
            {
                "part": np.full(len(starts), TaskContext.get().partitionId(), np.int32),
                "number": n_emitted + np.arange(len(starts)),
                "n_tokens": np.minimum(len(tokens) - starts, length).astype(np.int32),
                "doc_ids": pa.array(sequence_doc_ids, pa.list_(pa.int64())),
                "tokens": from_bytes_and_offsets(stream, byte_offsets, pa.binary()),
            }
        )

    for batch in batches:
        doc_ids += batch["doc_id"].to_pylist()
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            new_tokens, new_ends = tokenize(texts, encoding, end_id, token_type)
            tokens, doc_ends = np.concat([tokens, new_tokens]), np.append(
                doc_ends, len(tokens) + new_ends
            )
            n_packed = len(tokens) // length * length
            yield build_sequence_batch(tokens[:n_packed])
            n_docs_done = np.searchsorted(doc_ends, n_packed, "right")
            tokens, doc_ids, doc_ends = (
                tokens[n_packed:],
                doc_ids[n_docs_done:],
                doc_ends[n_docs_done:] - n_packed,
            )
            n_emitted += n_packed // length
    if len(tokens):
        yield build_sequence_batch(
            np.pad(tokens, (0, length - len(tokens)), constant_values=end_id)
        )


def permute(indices: np.ndarray, n: int, key: str) -> np.ndarray:
    """Map indices through a keyed permutation of 0 to ``n`` - 1.

    Uses a Feistel network over the smallest even bit width that covers the range. Out-of-range
    results are permuted again until they are in range (cycle walking), which takes fewer than four
    steps on average.
    """
    half_bits = max(1, ((n - 1).bit_length() + 1) // 2)
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _N_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(permuted[pending], 1 << half_bits)
        for round_key in round_keys:
            left, right = right, left ^ _splitmix64_mix(right + round_key) >> (
                64 - half_bits
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= n]
    return permuted.astype(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def tokenize(
    texts: pa.Array, encoding: tiktoken.Encoding, end_id: int, token_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens, with ``end_id`` after each text, and each text's end offset.

    The split pattern never matches across a transition from non-whitespace to a space, so texts are
    split into words at those boundaries and each distinct word is encoded only once.
    """
    word_lists = split_at_boundaries(
        texts, _is_space_after_text, MAX_SPACE_RUN, _find_split_points
    )
    words = word_lists.values.dictionary_encode()
    unique_words = pa.ListArray.from_arrays(
        [0, len(words.dictionary)], words.dictionary
    )
    joined = pc.binary_join(unique_words, _WORD_SEPARATOR)[0].as_py() + _WORD_SEPARATOR
    encoded = encoding.encode_to_numpy(joined, allowed_special="all").astype(token_type)
    separators = np.flatnonzero(encoded == end_id)
    offsets = np.append(0, separators - np.arange(len(separators)))
    word_tokens = pa.ListArray.from_arrays(offsets, encoded[encoded != end_id]).take(
        words.indices
    )
    text_ends = word_tokens.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]]
    tokens = np.insert(word_tokens.values.to_numpy(), text_ends, end_id)
    return tokens, text_ends + np.arange(1, len(texts) + 1)


def _find_split_points(word: str) -> Iterator[int]:
    """Yield offsets at which to split whitespace runs that are too long for the encoder."""
    for run in re.finditer(r"\s+", word):
        yield from range(run.start() + MAX_SPACE_RUN, run.end(), MAX_SPACE_RUN)


def _is_space_after_text(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_space = right == ord(" ")
    positions = np.flatnonzero(is_space)
    is_space[positions[np.isin(left[positions], _WHITE_SPACE)]] = False
    return is_space
