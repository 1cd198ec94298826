"""Byte-level BPE encoding and decoding, using SentencePiece to apply the merges.

Each byte maps to a unique character, and each token to the piece made of its bytes' characters,
with its negated rank as the score. SentencePiece merges the highest-scoring pair first and breaks
ties by taking the leftmost, which exactly matches the merge order of a rank file.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabulab.functions.names import as_column
from tabulab.llm.arrays import (
    offsets_from_counts,
    make_list_array,
    slices_by_size,
    make_struct_array,
)
from tabulab.llm.piece_models import BPE, serialize_model
from tabulab.llm.pretokens import SPLIT_PATTERN, with_fragment_cache
from tabulab.llm.tasks import broadcast_factory, apply_text_udf

# Byte b maps to U+0100 + b. These are all letters, so SentencePiece gives them no special treatment.
_ALPHABET = "".join(map(chr, range(0x100, 0x200)))
_BLOCK_IDS = 2**20


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer backed by a serialised SentencePiece ``model`` whose token ids are the BPE ranks."""

    model: bytes

    @classmethod
    def from_ranks(cls, path: str) -> ByteBpe:
        """Load a file with one base64 token and its rank per line. Executors do not need access to it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"The ranks in {path} must run from 0 without gaps.")
        if sum(len(token) == 1 for token in set(tokens.values())) < 256:
            raise ValueError(f"{path} must have a token for every single byte.")
        return cls(
            serialize_model(
                ((_bytes_to_unicode(tokens[rank]), -rank) for rank in sorted(tokens)),
                BPE,
            )
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids, without special tokens. Null or empty text yields no ids."""
        return apply_text_udf(self._encoder, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; return null if the array is null or has a null or unknown id."""
        get_token_bytes = broadcast_factory(self._token_bytes)

        @F.arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slices_by_size(
                    id_lists.value_lengths().fill_null(0).to_numpy(), _BLOCK_IDS
                ):
                    yield _concat_token_bytes(get_token_bytes(), id_lists[row_slice])

        return decode_udf(as_column(ids))

    def round_trip(self, text: Column | str = "text") -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one UDF call instead of two."""

        def build_round_trip() -> Callable[[pa.Array], pa.Array]:
            encode = self._encoder()
            token_bytes = self._token_bytes()
            return lambda texts: make_struct_array(
                ids=(ids := encode(texts)),
                decoded=_concat_token_bytes(token_bytes, ids),
            )

        return apply_text_udf(build_round_trip, "ids array<int>, decoded binary", text)

    def _encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        processor = SentencePieceProcessor(model_proto=self.model)
        ids_by_piece = {piece: [rank] for rank, piece in enumerate(_pieces(processor))}
        pretokenize = regex.compile(SPLIT_PATTERN).findall

        def encode(fragments: pa.Array) -> pa.ListArray:
            matches = [
                pretokenize(fragment)
                for fragment in fragments.to_numpy(zero_copy_only=False)
            ]
            pretokens = (
                _bytes_to_unicode(match.encode())
                for fragment_matches in matches
                for match in fragment_matches
            )
            # A pre-token in the vocabulary is emitted as one token, even if no merge sequence produces it.
            pretoken_ids = [
                ids_by_piece.get(pretoken) or processor.encode(pretoken)
                for pretoken in pretokens
            ]
            ids = pa.array(pretoken_ids, pa.list_(pa.int32()))
            return make_list_array(
                ids.values,
                ids.offsets.to_numpy()[offsets_from_counts(list(map(len, matches)))],
            )

        return with_fragment_cache(encode)

    def _token_bytes(self) -> pa.Array:
        pieces = _pieces(SentencePieceProcessor(model_proto=self.model))
        return pa.array(
            [bytes(map(_ALPHABET.index, piece)) for piece in pieces], pa.binary()
        )


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _ALPHABET)[0]


def _pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _concat_token_bytes(token_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_vocab, ids, None))
    tokens_by_row = make_list_array(
        tokens, offsets_from_counts(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens_by_row, b""), None)
