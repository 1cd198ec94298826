"""Shared utilities for byte-level tokenizers: the pre-tokenization pattern and a fragment cache."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tabulab.llm.arrays import (
    BoundedCache,
    from_byte_buffer,
    make_list_array,
    to_byte_buffer,
)

# Pre-tokenization regex for byte-level BPE (Radford et al. 2019). Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_WHITESPACE_CODE_POINT = 0x3000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def with_fragment_cache(
    encode: Callable[[pa.Array], pa.ListArray],
) -> Callable[[pa.Array], pa.ListArray]:
    """Add fragment-level caching to a text-to-ids encoder that pre-tokenizes with ``SPLIT_PATTERN``.

    Texts are split wherever two adjacent bytes guarantee a pre-token boundary. Most of the resulting
    fragments are previously seen words, and only cache misses are passed to ``encode``.
    """
    cached_encode = BoundedCache(encode)
    is_safe_split = _build_safe_split_table().ravel()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_safe_split[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        ids = cached_encode(
            from_byte_buffer(data, fragment_offsets, pa.string())
        ).dictionary_decode()
        return make_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, text_offsets)],
        )

    return encode_texts


def _build_safe_split_table() -> np.ndarray:
    """Build a (byte, next byte) lookup table of whether splitting there preserves all pre-tokens.

    A split is safe between an ASCII letter and an ASCII non-letter, and between a non-whitespace
    character and ASCII whitespace.
    """
    byte_values = np.arange(256)
    is_letter = np.array([bytes([value]).isalpha() for value in range(256)])
    is_space = np.array([bytes([value]).isspace() for value in range(256)])
    unicode_spaces = filter(
        str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
    )
    may_end_space = np.isin(
        byte_values, [character.encode()[-1] for character in unicode_spaces]
    )
    return np.outer(is_letter, (byte_values < 128) & ~is_letter) | np.outer(
        ~may_end_space, is_space
    )
