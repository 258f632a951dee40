"""SentencePiece model wrapper that provides lookup tables for the lattice and the decoder."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.llm.kernels.word_codes import SPACE_MARK

# Limits the size of the broadcast piece table. The largest published vocabularies are a quarter
# of this.
MAX_PIECES = 1 << 20

# A BPE merge is packed into one integer: rank in the high bits, boundary offset in the low bits.
_RANK_SHIFT = 32


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Pieces are exposed with plain spaces instead of ``SPACE_MARK``."""

    serialized: bytes

    @classmethod
    def load(cls, path: Location) -> "PieceModel":
        """Load a ``.model`` file. Only the calling process needs access to it."""
        model = cls(Path(path).read_bytes())
        if len(model._processor) > MAX_PIECES:
            raise ConfigurationError(f"{path} has more than {MAX_PIECES} pieces")
        return model

    @cached_property
    def is_bpe(self) -> bool:
        """Whether this is a BPE model, whose scores are merge priorities.

        Detected by attempting n-best encoding, which only unigram models support.
        """
        try:
            return not self._processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True

    @cached_property
    def piece_ids(self) -> dict[str, int]:
        """Mapping from piece to id, excluding byte, control, unknown and unused pieces."""
        processor = self._processor
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        return {processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in ids}

    @property
    def longest_piece(self) -> int:
        """The length of the longest piece, in characters."""
        return max(map(len, self.piece_ids))

    @cached_property
    def byte_ids(self) -> list[int]:
        """The 256 byte-fallback ids for out-of-vocabulary characters, or empty if unsupported."""
        ids = [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self._processor.is_byte, ids)) else []

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary characters when the model has no byte fallback."""
        return self._processor.unk_id()

    @property
    def adds_space(self) -> bool:
        """Whether the model prepends a space (dummy prefix) to every text."""
        return self._processor.normalize("a").startswith(SPACE_MARK)

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The decoded bytes of each token, indexed by id. Control tokens are empty."""
        surfaces = {i: piece.encode() for piece, i in self.piece_ids.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        surfaces[self.unknown_id] = self._processor.decode([self.unknown_id]).encode()
        return [surfaces.get(i, b"") for i in range(len(self._processor))]

    @cached_property
    def piece_table(self) -> pa.Table:
        """Table of ``piece``, ``id`` and ``cost`` (negated score for unigram, merges for BPE)."""
        costs = {
            piece: -self._processor.get_score(i) for piece, i in self.piece_ids.items()
        }
        if self.is_bpe:
            rank_by_cost = {
                cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
            }
            ranks = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
            piece_merges = ((piece, _get_bpe_merges(piece, ranks)) for piece in ranks)
            costs = {
                piece: merges
                for piece, merges in piece_merges
                if len(merges) == len(piece) - 1
            }
        ids = pa.array([self.piece_ids[piece] for piece in costs], pa.int32())
        return pa.table({"piece": list(costs), "id": ids, "cost": list(costs.values())})

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)


def _get_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Run BPE on the text of a piece and return the applied merges, packed and sorted."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while candidates := [
        (ranks[merged], boundary)
        for (start, boundary), (_, end) in pairwise(pairwise(boundaries))
        if (merged := piece[start:end]) in ranks
    ]:
        rank, boundary = min(candidates)
        boundaries.remove(boundary)
        merges.append(rank << _RANK_SHIFT | boundary)
    return sorted(merges)
