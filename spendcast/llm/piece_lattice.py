"""Byte-pair encoding as a lattice path search, so that chunks of a text can be processed independently.

The lattice edges are the pieces that occur in the text. A transition between two pieces is valid if their
concatenation, encoded in isolation, yields the same two pieces. A sequence of pieces is the model's encoding if and
only if all its transitions are valid (Berglund and van der Merwe, 2023). A path therefore only needs to track its last
piece, and from a given start at most one piece can end at each offset. In max-plus terms, a valid transition has
weight -1 and an invalid one negative infinity.

The *state* at a chunk boundary is the piece covering the byte before it, together with the piece's *overhang*: the
number of bytes it extends past the boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from spendcast.llm.batches import flatten_to_bytes, lengths_to_offsets, iter_text_slices
from spendcast.llm.max_plus import Matrix
from spendcast.llm.vocabulary import Vocabulary

# States are packed as `piece * OVERHANG_LIMIT + overhang`; a text starts and ends in state `TEXT_EDGE`.
OVERHANG_LIMIT = 1024
TEXT_EDGE = 0

_UNREACHED = -1
_LATTICE_BYTES = 256 << 10


class Chunk(NamedTuple):
    """A slice of text with context on each side, up to the longest piece. Context is empty at the text's ends."""

    before: bytes
    body: bytes
    after: bytes


class _Lane(NamedTuple):
    """The bytes a path must traverse from one entry state. The chunk ends at offset `cut`."""

    chunk: int
    entry: int
    previous: int
    text: bytes
    cut: int


class Lattice:
    """Vectorized path search over a batch of strings, advancing one offset at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._lengths = np.array(
            [len(surface) for surface in vocabulary.surfaces], np.int32
        )
        self._longest = int(self._lengths.max())
        self._is_byte = np.isin(np.arange(len(self._lengths)), vocabulary.byte_ids)
        self._no_piece = int(vocabulary.byte_ids[0])
        self._known_pairs: dict[int, bool] = {}

        nodes = {b"": 0}
        for piece in vocabulary.whole:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in nodes
            ]
        )
        self._piece_at_node = np.array(
            [vocabulary.whole.get(prefix, -1) for prefix in nodes], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode strings that are aligned to token boundaries. Each distinct pre-token is backtraced only once."""
        unique_pre_tokens, inverse_indices, offsets = self._vocabulary.pre_tokens(texts)
        encoded = [
            self._backtrace(unique_pre_tokens[rows])
            for rows in iter_text_slices(unique_pre_tokens, _LATTICE_BYTES)
        ]
        tokens = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(inverse_indices)
        )
        return pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def transfer_matrices(self, chunks: Sequence[Chunk]) -> list[Matrix]:
        """Return a matrix per chunk with the negated token count for each connected pair of entry and exit states."""
        contracted = [
            self._contract(chunk_index, chunk)
            for chunk_index, chunk in enumerate(chunks)
        ]
        interior_tokens = self.encode(
            pa.array([interior for interior, _ in contracted], pa.large_binary())
        )
        omitted_counts = np.maximum(interior_tokens.value_lengths().to_numpy() - 1, 0)
        lanes = [lane for _, chunk_lanes in contracted for lane in chunk_lanes]
        texts = pa.array([lane.text for lane in lanes], pa.large_binary())

        matrices: list[Matrix] = [[] for _ in chunks]
        for rows in iter_text_slices(texts, _LATTICE_BYTES):
            last_piece, token_counts, base_offsets = self._forward(
                texts[rows], [lane.previous for lane in lanes[rows]]
            )
            for lane, base_offset in zip(lanes[rows], base_offsets.tolist()):
                for overhang in range(
                    min(self._longest, len(lane.text) - lane.cut + 1)
                ):
                    end = base_offset + lane.cut + overhang
                    if (
                        last_piece[end] != _UNREACHED
                        and self._lengths[last_piece[end]] > overhang
                    ):
                        state = (
                            int(last_piece[end]) * OVERHANG_LIMIT + overhang
                            if chunks[lane.chunk].after
                            else TEXT_EDGE
                        )
                        matrices[lane.chunk].append(
                            (
                                lane.entry,
                                state,
                                -int(token_counts[end] + omitted_counts[lane.chunk]),
                            )
                        )
        return matrices

    def _contract(self, chunk_index: int, chunk: Chunk) -> tuple[bytes, list[_Lane]]:
        """Return the chunk's interior and one lane per entry state, with the interior replaced by a separator byte.

        The interior lies between two safe split points, so it is encoded identically on every path.
        """
        text = b"".join(chunk)
        body_start, body_end = len(chunk.before), len(text) - len(chunk.after)
        splits = self._vocabulary.cuts(np.frombuffer(text, np.uint8), [0, len(text)])
        start_index, end_index = np.searchsorted(splits, [body_start, body_end])
        text, interior = (
            text[: splits[end_index]],
            text[splits[start_index] : splits[end_index - 1]],
        )
        entries = (
            self._entries(
                text, body_start, splits[start_index - 1], splits[start_index]
            )
            if body_start
            else [(TEXT_EDGE, self._no_piece, 0)]
        )
        if interior:
            text = (
                text[: splits[start_index]]
                + self._vocabulary.fence
                + text[splits[end_index - 1] :]
            )
            body_end -= len(interior) - 1
        return interior, [
            _Lane(chunk_index, state, piece, text[end:], body_end - end)
            for state, piece, end in entries
        ]

    def _entries(
        self, text: bytes, boundary: int, low: int, high: int
    ) -> list[tuple[int, int, int]]:
        """Return `(state, piece, end)` for each piece within `low:high` that covers the byte before `boundary`."""
        piece_ids = self._vocabulary.whole
        covering_pieces = [
            (piece_ids[text[start:end]], end)
            for start in range(max(low, boundary - self._longest), boundary)
            for end in range(boundary, min(high, start + self._longest) + 1)
            if text[start:end] in piece_ids
        ] or [(int(self._vocabulary.byte_ids[text[boundary - 1]]), boundary)]
        return [
            (piece * OVERHANG_LIMIT + end - boundary, piece, end)
            for piece, end in covering_pieces
        ]

    def _backtrace(self, texts: pa.Array) -> pa.ListArray:
        last_piece, token_counts, base_offsets = self._forward(texts, self._no_piece)
        positions = base_offsets[1:] - 1
        token_offsets = lengths_to_offsets(token_counts[positions])
        on_path = np.zeros(len(last_piece), bool)
        while len(positions := positions[token_counts[positions] > 0]):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), last_piece[on_path]
        )

    def _forward(
        self, texts: pa.Array, previous_piece: int | Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning the last piece and token count at each offset and each text's base offset."""
        data, offsets = flatten_to_bytes(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        starts, pieces = self._edges(data, offsets[1:][text_indices])
        depths = starts - offsets[text_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = (starts + text_indices[starts])[order]
        pieces = pieces[order]

        base_offsets = offsets + np.arange(len(offsets))
        last_piece = np.full(base_offsets[-1], _UNREACHED, np.int32)
        token_counts = np.zeros(base_offsets[-1], np.int32)
        last_piece[base_offsets[:-1]] = previous_piece
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            edges = low + np.flatnonzero(last_piece[starts[low:high]] != _UNREACHED)
            edges = edges[self._may_follow(last_piece[starts[edges]], pieces[edges])]
            ends = starts[edges] + self._lengths[pieces[edges]]
            last_piece[ends], token_counts[ends] = (
                pieces[edges],
                token_counts[starts[edges]] + 1,
            )
        return last_piece, token_counts, base_offsets

    def _edges(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence, with byte-fallback tokens for uncovered bytes."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        match_ends = np.zeros(len(data), np.int64)
        match_starts, match_pieces, length = [], [], 0
        while len(starts):
            nodes = self._trie.get_indexer(nodes * 256 + data[starts + length])
            length += 1
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self._piece_at_node[nodes]
            match_starts.append(starts[pieces >= 0])
            match_pieces.append(pieces[pieces >= 0])
            match_ends[match_starts[-1]] = match_starts[-1] + length
            in_bounds = starts + length < text_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        uncovered = np.flatnonzero(
            np.maximum.accumulate(match_ends) <= np.arange(len(data))
        )
        byte_tokens = self._vocabulary.byte_ids[data[uncovered]]
        return np.concatenate([*match_starts, uncovered]), np.concatenate(
            [*match_pieces, byte_tokens]
        )

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the valid transitions from `left` to `right`.

        Byte tokens never merge, so they are always valid. Other pairs are checked against the model and cached per task.
        """
        allowed = self._is_byte[left] | self._is_byte[right]
        vocab_size = len(self._lengths)
        surfaces = self._vocabulary.surfaces
        cache = self._known_pairs
        codes, unique_pairs = pd.factorize(
            (left.astype(np.int64) * vocab_size + right)[~allowed]
        )
        pairs = unique_pairs.tolist()
        uncached = [
            list(divmod(pair, vocab_size)) for pair in pairs if pair not in cache
        ]
        for (a, b), tokens in zip(
            uncached,
            self._vocabulary.merge([surfaces[a] + surfaces[b] for a, b in uncached]),
        ):
            cache[a * vocab_size + b] = tokens == [a, b]
        allowed[~allowed] = np.array([cache[pair] for pair in pairs], bool)[codes]
        return allowed
