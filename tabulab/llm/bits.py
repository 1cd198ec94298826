"""Bit segments and masks for 64-bit codes, which Spark stores as signed integers."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

CODE_BITS = range(64)


def split_bit_segments(bits: range, num_segments: int) -> list[range]:
    """Split a bit range into ``num_segments`` contiguous segments of nearly equal length."""
    return [
        bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments]
        for i in range(num_segments)
    ]


def mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == CODE_BITS[-1] else 1 << bit for bit in set(bits))


def bit_flip_masks(bits: range, flip_counts: Iterable[int]) -> list[int]:
    """Return every mask that sets exactly k of the given bits, for each k in ``flip_counts``."""
    return [
        mask(flipped_bits)
        for count in flip_counts
        for flipped_bits in combinations(bits, count)
    ]
