"""Token counting for a unigram tokenizer (Kudo 2018), without materializing the tokens.

An Aho-Corasick automaton lists the vocabulary matches in a word, ordered by end position. The Viterbi
recursion tracks the best score up to each position together with the number of pieces on that path,
so it needs no lattice and no backtracking.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tabulab.llm.arrays import (
    BoundedCache,
    from_byte_buffer,
    to_byte_buffer,
    segment_sums,
)
from tabulab.llm.tasks import apply_text_udf

# A unigram tokenizer scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramCounter:
    """Token counter that uses the pieces, scores and normalization of a serialized SentencePiece ``model``.

    The model is treated as a unigram vocabulary regardless of its own type: the best segmentation is
    the one with the highest sum of scores, added without rounding.
    """

    model: bytes

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        """Read a model file. Executors need no access to it."""
        return cls(Path(path).read_bytes())

    def count(self, text: Column | str = "text") -> Column:
        """Count the tokens in a text's best segmentation; 0 for null or empty text.

        Ties are broken by the longest last piece, then the one before it, and so on. An
        out-of-vocabulary character counts once per byte if the model has byte fallback. Otherwise,
        a run of such characters counts once.
        """
        return apply_text_udf(self._counter, "long", text)

    def _counter(self) -> Callable[[pa.Array], pa.Array]:
        processor = SentencePieceProcessor(model_proto=self.model)
        viterbi = _Viterbi(processor)

        def count_word_tokens(words: pa.Array) -> pa.Array:
            return pa.array(
                map(viterbi.count, words.to_numpy(zero_copy_only=False)), pa.int32()
            )

        count_cache = BoundedCache(count_word_tokens, max_bytes=24 * 2**20)

        def count_text_tokens(texts: pa.Array) -> pa.Array:
            data, text_offsets = to_byte_buffer(
                pa.array(processor.normalize(texts.to_pylist()), pa.string())
            )
            is_boundary = viterbi.safe_cuts(data)
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            counts = count_cache(
                from_byte_buffer(data, word_offsets, pa.string())
            ).dictionary_decode()
            return pa.array(
                segment_sums(
                    counts.to_numpy(), np.searchsorted(word_offsets, text_offsets)
                )
            )

        return count_text_tokens


class _Viterbi:
    """Viterbi recursion over normalized text. Each step is a (character count, score, token count) tuple."""

    def __init__(self, processor: SentencePieceProcessor):
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._unknown_run = (
            None
            if any(map(processor.is_byte, piece_ids))
            else (1, self._unknown_score, 1)
        )
        self._apart = self._never_together(list(scores)).ravel()

    def count(self, word: str) -> int:
        """Return the number of tokens in the best segmentation."""
        steps = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            # The sort is stable, so the longest match still comes first at each end position.
            steps = sorted(
                [*steps, *self._unknown_steps(word)], key=lambda step: step[0]
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        unknown_run = self._unknown_run
        for last, step in steps:
            length, score, num_tokens = step
            end = last + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], in_unknown_run[end] = score, step is unknown_run
                counts[end] = counts[end - length] + (
                    0 if in_unknown_run[end] and in_unknown_run[last] else num_tokens
                )
        return counts[-1]

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag byte offsets that are token boundaries in every segmentation. Both ends are left unflagged."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def _unknown_steps(self, word: str) -> list[tuple[int, tuple]]:
        return [
            (
                position,
                self._unknown_run or (1, self._unknown_score, len(character.encode())),
            )
            for position, character in enumerate(word)
            if character not in self._characters
        ]

    def _never_together(self, pieces: list[str]) -> np.ndarray:
        """Build a lookup table of byte pairs no token can span: a character's last byte and the next one's first."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        data, offsets = to_byte_buffer(pa.array(pieces))
        inner_offsets = np.setdiff1d(np.arange(len(data)), offsets)
        is_boundary[data[inner_offsets - 1], data[inner_offsets]] = False
        if self._unknown_run:
            is_known = np.array(
                [byte < 128 and chr(byte) in self._characters for byte in range(256)]
            )
            is_boundary &= is_known[:, None] | is_known
        return is_boundary
