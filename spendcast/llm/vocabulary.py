"""A SentencePiece BPE model, with validation and lookup tables computed once at load time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spendcast.llm.batches import split_bytes, flatten_to_bytes

# The symbol SentencePiece uses for a space inside a piece.
SPACE_MARK = "▁"

# Round-trips only if the model preserves whitespace, applies no normalization and has byte fallback.
_PROBE_TEXT = "  Å ﬁ Ａ\t\n\U000f0000  "


def to_model_input(text: Column) -> Column:
    """Convert text to tokenizer input bytes with one leading space added. Null or empty text gives empty bytes."""
    prefixed = F.concat(F.lit(" "), F.replace(text, F.lit(SPACE_MARK), F.lit(" ")))
    return F.when(text != "", prefixed).otherwise("").cast("binary")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer model and its lookup tables, small enough to serialize with every job.

    `surfaces` maps each token id to its bytes. `whole` maps strings that encode as a single token to that token's id.
    `joined[256 * a + b]` is false if no token can span the bytes a and b, so text can be split between them without
    changing its tokenization. `fence` is a sentinel character that appears in no piece.
    """

    processor: SentencePieceProcessor
    surfaces: Sequence[bytes]
    byte_ids: np.ndarray
    whole: dict[bytes, int]
    joined: np.ndarray
    fence: bytes

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a model file. It must be a BPE model with byte fallback, a dummy prefix space and no normalization."""
        processor = SentencePieceProcessor(model_file=model_path)
        token_ids = range(processor.vocab_size())
        surfaces = [_token_to_bytes(processor, token) for token in token_ids]
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        pieces = {
            surfaces[token]: token
            for token in token_ids
            if not any(check(token) for check in special_checks)
        }
        sentinel = next(
            (
                bytes([byte])
                for byte in range(1, 32)
                if not any(byte in piece for piece in pieces)
            ),
            b"",
        )

        is_lossless = (
            b"".join(surfaces[token] for token in processor.encode(_PROBE_TEXT))
            == f" {_PROBE_TEXT}".encode()
        )
        has_merge_ranks = all(
            processor.get_score(token).is_integer() for token in token_ids
        )
        if not (sentinel and is_lossless and has_merge_ranks):
            raise ValueError(
                f"{model_path} is not a byte-pair model with byte fallback that leaves text unchanged"
            )

        can_span = np.zeros((256, 256), bool)
        can_span[:, 0x80:0xC0] = True
        can_span[
            tuple(zip(*{pair for piece in pieces for pair in pairwise(piece)}))
        ] = True
        encoded = _merge(processor, sentinel, list(pieces))
        single_tokens = {
            piece: token
            for (piece, token), tokens in zip(pieces.items(), encoded)
            if tokens == [token]
        }
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        return cls(
            processor, surfaces, byte_ids, single_tokens, can_span.ravel(), sentinel
        )

    def merge(self, strings: Sequence[bytes]) -> list[list[int]]:
        """BPE-encode each string independently, without adding a leading space."""
        return _merge(self.processor, self.fence, strings)

    def cuts(self, data: np.ndarray, bounds: np.ndarray | Sequence[int]) -> np.ndarray:
        """Return the sorted offsets in `data` that no token can span, including the text boundaries in `bounds`."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts at every safe boundary and dictionary-encode the resulting pre-tokens.

        Return the distinct pre-tokens, the sequence of dictionary indices, and each text's offsets in that sequence.
        """
        data, bounds = flatten_to_bytes(texts)
        split_offsets = self.cuts(data, bounds)
        encoded = split_bytes(data, split_offsets).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, bounds),
        )


def _merge(
    processor: SentencePieceProcessor, sentinel: bytes, strings: Sequence[bytes]
) -> list[list[int]]:
    """Encode each string with a sentinel prefix to isolate the model's leading space, then drop those two tokens."""
    prefixed = [(sentinel + string).decode() for string in strings]
    return (
        [tokens[2:] for tokens in processor.encode(prefixed, num_threads=1)]
        if prefixed
        else []
    )


def _token_to_bytes(processor: SentencePieceProcessor, token: int) -> bytes:
    piece = processor.id_to_piece(token)
    if processor.is_byte(token):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_control(token) or processor.is_unknown(token):
        return processor.decode([token]).encode()
    return piece.replace(SPACE_MARK, " ").encode()
