"""Lattice representation of a SentencePiece model: its vocabulary, piece scores and allowed transitions.

A unigram encoding is the path with the highest total score. BPE scores are merge priorities, so their sum is
meaningless, but a BPE encoding is also a path: the only one where running BPE on the characters of any two adjacent
pieces reproduces those two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
The same Viterbi search therefore handles both: for BPE, every piece scores 0 and all other transitions are disallowed.
"""

import math
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from beatbook.llm.arrays import flatten_string_array
from beatbook.llm.words import split_at_boundaries, to_python_strings

SPACE_MARK = "▁"

# Field numbers, piece types and model types from the public sentencepiece_model.proto, plus library constants.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "


class PieceModel:
    """A parsed unigram or BPE ``.model`` file. Space markers in pieces are replaced with plain spaces.

    Models with user-defined or unused pieces, or with non-standard whitespace marking, are rejected.
    """

    def __init__(self, serialized: bytes):
        entries = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(serialized):
            if field_number == _PIECES:
                entries.append(dict(_iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        types = [entry.get(_TYPE, _NORMAL) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not set(types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )

        vocab = [
            entry[_SPELLING].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        self.pieces = {
            vocab[piece_id]: piece_id
            for piece_id, kind in enumerate(types)
            if kind == _NORMAL
        }
        self.byte_ids = {
            int(vocab[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(types)
            if kind == _BYTE
        }
        self.unknown = types.index(_UNKNOWN)
        self.squeezes_spaces = bool(normalizer.get(_SQUEEZE_SPACES, True))
        self.adds_space = bool(normalizer.get(_DUMMY_PREFIX, True))

        surfaces = {piece_id: piece.encode() for piece, piece_id in self.pieces.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self.byte_ids.items()
        }
        surfaces[self.unknown] = _UNKNOWN_SURFACE.encode()
        self.surfaces = [
            surfaces.get(piece_id, b"") for piece_id in range(len(entries))
        ]

        self.scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        self.scores[self.unknown] = (
            min(self.scores[piece_id] for piece_id in self.pieces.values())
            - _UNKNOWN_PENALTY
        )
        self.steps = None
        if model_type == _BPE:
            ranks = {
                piece: -self.scores[piece_id] for piece, piece_id in self.pieces.items()
            }
            self.steps = BpeAdjacency(vocab, ranks, self.unknown)
            self.scores = [0.0] * len(entries)

        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._separable = self._separable_bytes()

    def words(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Normalise texts and split them at boundaries no piece can span. Return the words and per-text offsets."""
        normalised = [
            self._normalize(text).replace(SPACE_MARK, " ") if text else ""
            for text in to_python_strings(texts)
        ]
        data, offsets = flatten_string_array(pa.array(normalised, pa.large_string()))
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._separable[_pack_byte_pairs(data)]
        return split_at_boundaries(data, offsets, is_boundary)

    def _separable_bytes(self) -> np.ndarray:
        # Without byte fallback, a run of unknown characters is a single token and must not be split across words.
        can_start_word = (
            np.arange(256) >> 6 != 0b10 if self.byte_ids else np.arange(256) == ord(" ")
        )
        separable = np.tile(can_start_word, 256)
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.pieces), np.uint8
        )
        separable[_pack_byte_pairs(piece_bytes)] = False
        return separable


class BpeAdjacency(dict):
    """Cache of whether BPE can emit piece ``right`` after piece ``left``, keyed by ``left * width + right``.

    The unknown id represents an out-of-vocabulary character and, as ``left``, also the start of a word.
    Entries are computed lazily, and at most ``capacity`` are cached.
    """

    def __init__(
        self,
        vocab: list[str],
        ranks: dict[str, float],
        unknown_id: int,
        capacity: int = 500_000,
    ):
        super().__init__()
        if not set("".join(ranks)) <= ranks.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self.width = len(vocab)
        self._spellings = vocab
        self._ranks = ranks
        self._unknown = unknown_id
        self._capacity = capacity
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def __missing__(self, key: int) -> bool:
        if len(self) >= self._capacity:
            self.clear()
        self[key] = allowed = self._stay_apart(*divmod(key, self.width))
        return allowed

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in rank order (leftmost first on ties) and check that none spans the boundary."""
        if right == self._unknown:
            return True
        right_history = self._history(right)
        if right_history[-1][0] != self._spellings[right]:
            return False
        if left == self._unknown:
            return True
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            _, last, left_rank = left_history[left_step]
            first, _, right_rank = right_history[right_step]
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge rank) for each step of merging a piece's characters."""
        if piece_id not in self._histories:
            symbols = list(self._spellings[piece_id])
            history = []
            while True:
                ranks = [
                    self._ranks.get(first + second, math.inf)
                    for first, second in pairwise(symbols)
                ]
                best_rank = min(ranks, default=math.inf)
                history.append((symbols[0], symbols[-1], best_rank))
                if best_rank == math.inf:
                    break
                merge_idx = ranks.index(best_rank)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self._histories[piece_id] = history
        return self._histories[piece_id]


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[start : start + size]
            position = start + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] >= 128:
        value |= (message[position] - 128) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
