"""Dictionary-encode texts as word codes, and expand those codes to piece ids.

A *word* here is a span of normalised text whose boundaries no piece can cross: it ends between any
two characters that are never adjacent in a piece. Words can therefore be segmented independently.
The occasional span that is too long for one lattice is split further, at piece boundaries on its
best path.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor

from orderloom.llm.kernels.batches import (
    SLICE_BYTES,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    split_at_boundaries,
    iter_ranges_by_size,
    release_freed_memory,
    iter_text_slices,
)

SPACE_MARK = "▁"
ENCODED_COLUMNS = (
    "block bigint, codes binary, first_slot bigint, rare_words array<string>"
)

# A frequent word's code is its 1-based index in the frequent word list. Rare words share this code.
_RARE_WORD_CODE = 0
_CODE_TYPE = np.dtype("<i4")
_PAIR_BITS = 22

# Protobuf fields that, when appended to a serialised model, disable its character map, dummy
# prefix space and whitespace trimming.
_WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PreTokenizer:
    """Applies a model's normalisation and splits the result into words."""

    def __init__(
        self, serialized_model: bytes, pieces: Iterable[str], max_word_chars: int
    ):
        self._serialized_model = serialized_model
        self._max_word_chars = max_word_chars
        pairs = {pair for piece in pieces for pair in pairwise(map(ord, piece))}
        self._joinable = _hash_pairs(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)

    def cut(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Split each text into words, yielding one list array per slice of texts."""
        normalize = SentencePieceProcessor(model_proto=self._serialized_model).normalize
        # Hash collisions are harmless: they only make a word longer than necessary.
        is_boundary = np.ones(1 << _PAIR_BITS, bool)
        is_boundary[self._joinable] = False

        @cache
        def get_raw_processor() -> SentencePieceProcessor:
            model = self._serialized_model + _WITHOUT_NORMALIZATION
            return SentencePieceProcessor(model_proto=model)

        for text_slice in iter_text_slices(texts):
            normalized = [
                normalize(text).replace(SPACE_MARK, " ")
                for text in text_slice.to_pylist()
            ]
            yield split_at_boundaries(
                pa.array(normalized, pa.string()),
                lambda left, right: is_boundary[_hash_pairs(left, right)],
                self._max_word_chars,
                lambda word: _find_split_points(
                    word, get_raw_processor(), self._max_word_chars
                ),
            )


def count_words(
    batches: Iterator[pa.RecordBatch], cutter: PreTokenizer
) -> Iterator[pa.RecordBatch]:
    """Yield each ``word`` with its count ``n``, per slice of texts."""
    for batch in batches:
        for word_lists in cutter.cut(batch["text"]):
            yield pa.record_batch(
                word_lists.values.value_counts().flatten(), ["word", "n"]
            )


def code_words(
    batches: Iterator[pa.RecordBatch], cutter: PreTokenizer, frequent_words: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the ``ENCODED_COLUMNS``.

    Each batch becomes a block. Its rare words are listed in order of occurrence and assigned
    consecutive slots across the block.
    """
    for batch_idx, batch in enumerate(batches):
        block_id = TaskContext.get().partitionId() << 32 | batch_idx
        n_rows = n_slots = 0
        for word_lists in cutter.cut(batch["text"]):
            rows, offsets = (
                batch.slice(n_rows, len(word_lists)),
                word_lists.offsets.to_numpy(),
            )
            frequent_indices = pc.index_in(word_lists.values, frequent_words)
            codes = (
                frequent_indices.fill_null(_RARE_WORD_CODE - 1).to_numpy() + 1
            ).astype(_CODE_TYPE)
            packed = from_bytes_and_offsets(
                codes, offsets * _CODE_TYPE.itemsize, pa.binary()
            )
            rare_positions = np.flatnonzero(codes == _RARE_WORD_CODE)
            rare_offsets = np.searchsorted(rare_positions, offsets)
            encoded = {
                "block": np.full(len(rows), block_id),
                "codes": pc.if_else(rows["text"].is_valid(), packed, None),
                "first_slot": n_slots + rare_offsets[:-1],
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, word_lists.values.take(rare_positions)
                ),
            }
            passthrough = {
                name: rows[name] for name in rows.column_names if name != "text"
            }
            yield pa.record_batch(passthrough | encoded)
            n_rows = n_rows + len(rows)
            n_slots = n_slots + len(rare_positions)


def expand_codes(
    block: pa.Table, rare_table: pa.Table, frequent_ids: pa.ListArray
) -> pa.Table:
    """Replace one block's ``codes`` with ``token_ids``, given the ``ids`` of each rare ``slot``."""
    rare_ids = (
        rare_table.sort_by("slot")["ids"].combine_chunks().cast(frequent_ids.type)
    )
    ids_by_word = pa.concat_arrays([frequent_ids, rare_ids])
    sizes = pc.binary_length(block["codes"]).fill_null(0).to_numpy()
    token_ids = []
    for start, stop in iter_ranges_by_size(sizes, SLICE_BYTES):
        packed = block["codes"][start:stop].combine_chunks()
        data, offsets = to_bytes_and_offsets(packed.fill_null(b""))
        codes = data.view(_CODE_TYPE)
        offsets = offsets // _CODE_TYPE.itemsize
        rare_positions = np.flatnonzero(codes == _RARE_WORD_CODE)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        shifts = block["first_slot"][start:stop].to_numpy() - rare_offsets[:-1]
        slots = np.arange(len(rare_positions)) + np.repeat(
            shifts, np.diff(rare_offsets)
        )
        word_indices = codes - 1
        word_indices[rare_positions] = len(frequent_ids) + slots
        ids = ids_by_word.take(word_indices)
        token_offsets = ids.offsets.take(offsets)
        token_ids.append(
            pa.ListArray.from_arrays(token_offsets, ids.values, mask=packed.is_null())
        )
    release_freed_memory()
    passthrough = block.drop_columns(["block", "codes", "first_slot"])
    return passthrough.append_column("token_ids", pa.chunked_array(token_ids))


def _find_split_points(
    word: str, model: SentencePieceProcessor, max_chars: int
) -> np.ndarray:
    """Return piece boundaries in a normalised word, spaced roughly ``max_chars`` apart.

    Any subpath of a best path is optimal for its own text, so splitting there preserves the ids.
    """
    pieces = model.encode(word, out_type=str)
    n_bytes = {
        piece: 1 if model.is_byte(model.piece_to_id(piece)) else len(piece.encode())
        for piece in set(pieces)
    }
    data = np.frombuffer(word.replace(" ", SPACE_MARK).encode(), np.uint8)
    is_piece_start = np.zeros(len(data), bool)
    is_piece_start[np.cumsum([0, *map(n_bytes.get, pieces[:-1])])] = True
    boundaries = np.flatnonzero(is_piece_start[data & 0xC0 != 0x80])
    return boundaries[
        np.searchsorted(boundaries, np.arange(0, len(word), max_chars), "right") - 1
    ]


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(2053) + right) & np.uint32((1 << _PAIR_BITS) - 1)
