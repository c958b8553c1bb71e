"""Phrase search within one index segment by positional posting list intersection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendcast.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    iter_slices,
    concat_ranges,
)
from spendcast.llm.documents import KEY_COLUMNS

_MATCH_COLUMNS = [*KEY_COLUMNS, "phrase_id", "start", "end"]
MATCH_SCHEMA = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)

_CANDIDATE_BATCH_SIZE = 1 << 20
_LIST_STRIDE = 1 << 36


class _Postings:
    """Posting lists in one sorted array, offset by a fixed stride so a single binary search can probe any list."""

    def __init__(self, packed_positions: pa.Array) -> None:
        data, offsets = flatten_to_bytes(packed_positions)
        self.bounds = offsets // 4
        self.sizes = np.diff(self.bounds)
        self.positions = data.view("<i4")
        shifted = (
            np.repeat(np.arange(len(self.sizes)) * _LIST_STRIDE, self.sizes)
            + self.positions
        )
        self._shifted = np.concatenate(
            ([-_LIST_STRIDE], shifted, [len(self.sizes) * _LIST_STRIDE])
        )

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a large sentinel if none exists."""
        base = term_ids * _LIST_STRIDE
        next_positions = (
            self._shifted[np.searchsorted(self._shifted, base + positions)] - base
        )
        return np.minimum(next_positions, _LIST_STRIDE // 2)

    def at_or_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before the given position, or a negative sentinel if none exists."""
        base = term_ids * _LIST_STRIDE
        prev_positions = (
            self._shifted[np.searchsorted(self._shifted, base + positions, "right") - 1]
            - base
        )
        return np.maximum(prev_positions, -_LIST_STRIDE // 2)


def search_segment(index_rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Return the matches of `phrases` (`phrase_id`, `terms`) in one segment's index rows."""
    term_rows = index_rows.filter(index_rows["term"].is_valid())
    docs = index_rows.filter(pc.greater(index_rows["n_words"], 0)).sort_by(
        "first_position"
    )
    postings = _Postings(term_rows["positions"].combine_chunks())
    terms = phrases["terms"].combine_chunks()
    term_ids = (
        pc.index_in(terms.flatten(), term_rows["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    widths = terms.value_lengths().to_numpy()
    offsets = lengths_to_offsets(widths)

    matches = [np.zeros((0, 3), np.int64)]
    for width in np.unique(widths):
        phrase_rows = np.flatnonzero(widths == width)
        term_matrix = term_ids[offsets[phrase_rows, None] + np.arange(width)]
        has_all_terms = (term_matrix >= 0).all(axis=1)
        phrase_rows = phrase_rows[has_all_terms]
        term_matrix = term_matrix[has_all_terms]
        for batch in iter_slices(
            lengths_to_offsets(postings.sizes[term_matrix].min(axis=1)),
            _CANDIDATE_BATCH_SIZE,
        ):
            phrase_idx, first, last = _intersect(postings, term_matrix[batch], slop)
            matches.append(
                np.unique(
                    np.column_stack([phrase_rows[batch][phrase_idx], first, last]),
                    axis=0,
                )
            )

    phrase_idx, first, last = np.concatenate(matches).T
    doc_starts = docs["first_position"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, first, "right") - 1
    start = first - doc_starts[doc_idx]
    end = last + 1 - doc_starts[doc_idx]
    columns = [
        *(docs[name].take(doc_idx) for name in KEY_COLUMNS),
        phrases["phrase_id"].take(phrase_idx),
        start,
        end,
    ]
    return pa.table(columns, _MATCH_COLUMNS).filter(
        end <= docs["n_words"].to_numpy()[doc_idx]
    )


def _intersect(
    postings: _Postings, term_matrix: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first position and last position of each match of the phrases in `term_matrix`.

    All phrases have the same length. Candidate starts are the rarest term's positions minus its offset in the phrase.
    The remaining terms, rarest first, filter the candidates: each must occur within `slop` of its expected position.
    """
    width = term_matrix.shape[1]
    by_rarity = np.argsort(postings.sizes[term_matrix], axis=1, kind="stable")
    rarest = term_matrix[np.arange(len(term_matrix)), by_rarity[:, 0]]
    rows = np.repeat(np.arange(len(term_matrix)), postings.sizes[rarest])
    start = (
        postings.positions[
            concat_ranges(postings.bounds[rarest], postings.sizes[rarest])
        ]
        - by_rarity[rows, 0]
    )
    for rank in range(1, width):
        offset = by_rarity[rows, rank]
        is_match = (
            postings.at_or_after(term_matrix[rows, offset], start + offset - slop)
            <= start + offset + slop
        )
        rows, start = rows[is_match], start[is_match]
    if not slop:
        return rows, start, start + width - 1

    first, last = _find_minimal_spans(
        postings, term_matrix[rows], by_rarity[rows, 0], start + by_rarity[rows, 0]
    )
    is_match = (first >= 0) & (last - first < width + slop)
    return rows[is_match], first[is_match], last[is_match]


def _find_minimal_spans(
    postings: _Postings,
    term_matrix: np.ndarray,
    anchor_offset: np.ndarray,
    pos: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of the minimal in-order span for each candidate.

    Scans backward from the anchor to the first term, forward to the earliest end, then backward to the latest start.
    """
    width = term_matrix.shape[1]
    for offset in reversed(range(width - 1)):
        pos = np.where(
            offset < anchor_offset,
            postings.at_or_before(term_matrix[:, offset], pos - 1),
            pos,
        )
    for offset in range(1, width):
        pos = postings.at_or_after(term_matrix[:, offset], pos + 1)
    last = pos
    for offset in reversed(range(width - 1)):
        pos = postings.at_or_before(term_matrix[:, offset], pos - 1)
    return pos, last
