"""Read the vocabulary and encoding settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

WORD_BOUNDARY_MARKER = "▁"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id, and the serialized model it was read from."""

    file: bytes
    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    drops_first_mark: bool

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.types[i] == piece_type
        }


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def read_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model, raising ``ValueError`` if its pieces can span words."""
    model_bytes = Path(path).read_bytes()
    fields = list(_iter_protobuf_fields(model_bytes))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER)
    )
    model = PieceModel(
        model_bytes,
        pieces=[entry[_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        types=[entry.get(_TYPE, NORMAL) for entry in entries],
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        drops_first_mark=bool(
            normalizer.get(_ADD_PREFIX, 1) or normalizer.get(_SQUEEZE_SPACES, 1)
        ),
    )
    if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if not set(model.types) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    marker_is_prefix = normalizer.get(_ESCAPE_SPACES, 1) and not trainer.get(
        _MARK_AS_SUFFIX
    )
    if not marker_is_prefix or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in model.ids_of(NORMAL)
    ):
        raise ValueError(f"{path} has pieces that do not keep to one marked word")
    return model
