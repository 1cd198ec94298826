"""Serialize a SentencePiece model directly from a vocabulary, without training."""

from __future__ import annotations

import struct
from collections.abc import Iterable

# Model type and piece type enum values from SentencePiece's protobuf schema.
UNIGRAM, BPE = 1, 2
_NORMAL, _UNKNOWN = 1, 2


def serialize_model(pieces: Iterable[tuple[str, float]], model_type: int) -> bytes:
    """Serialize (piece, score) pairs as a model with zero-based ids and no input normalization.

    The unknown piece, which every model requires, is appended with the next available id.
    """
    entries = [
        *((piece, score, _NORMAL) for piece, score in pieces),
        ("<unk>", 0.0, _UNKNOWN),
    ]
    vocabulary = b"".join(
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + _encode_field(2, float(score))
            + _encode_field(3, piece_type),
        )
        for piece, score, piece_type in entries
    )
    trainer_spec = _encode_field(3, model_type)
    # Disable fields 3 to 5, which would add a leading space, collapse whitespace and escape it.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        vocabulary + _encode_field(2, trainer_spec) + _encode_field(3, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single protobuf field."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
