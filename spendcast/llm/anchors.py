"""Partition text windows by minimizer (Roberts et al., 2004) so that identical windows are co-located.

A window's *anchor* (minimizer) is the smallest hash among its fixed-length byte n-grams, so it depends only on the
window's contents. Adjacent windows usually share an anchor, and a run of such windows forms a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendcast.llm.batches import eight_byte_words, concat_ranges

_TILE_WINDOWS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays holding each segment's text index, offset in the data, length in bytes and anchor.

    Only a `periodic` segment, in which the anchor occurs more than once, can contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def find_segments(
    data: np.ndarray, bounds: np.ndarray, window_size: int, gram_size: int
) -> Iterator[Segments]:
    """Yield segments that cover every `window_size`-byte window of each text exactly once, one tile at a time."""
    grams_per_window = window_size - gram_size + 1
    for tile_start in range(0, len(data) - window_size + 1, _TILE_WINDOWS):
        hashes = _gram_hashes(
            data[tile_start : tile_start + _TILE_WINDOWS + window_size - 1], gram_size
        )
        anchor_pos = _sliding_argmin(hashes, grams_per_window)
        changes = np.flatnonzero(anchor_pos[1:] != anchor_pos[:-1]) + 1
        local_bounds = (
            bounds[
                slice(
                    *np.searchsorted(
                        bounds, [tile_start, tile_start + len(anchor_pos) + window_size]
                    )
                )
            ]
            - tile_start
        )
        splits = [
            [0, len(anchor_pos)],
            changes[hashes[anchor_pos[changes]] != hashes[anchor_pos[changes - 1]]],
            local_bounds,
            local_bounds - window_size + 1,
        ]
        splits = np.sort(np.clip(np.concatenate(splits), 0, len(anchor_pos)))

        segment_counts = -(-np.diff(splits) // grams_per_window)
        starts = np.repeat(
            splits[:-1], segment_counts
        ) + grams_per_window * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        ends = np.append(starts[1:], len(anchor_pos))
        text_indices = np.searchsorted(bounds, tile_start + starts, "right") - 1
        in_bounds = tile_start + starts + window_size <= bounds[text_indices + 1]
        starts, ends = starts[in_bounds], ends[in_bounds]
        anchors = hashes[anchor_pos[starts]].view(np.int64)
        periodic = anchor_pos[starts] != anchor_pos[ends - 1]
        yield Segments(
            text_indices[in_bounds],
            tile_start + starts,
            ends - starts + window_size - 1,
            anchors,
            periodic,
        )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the `gram_size` bytes at every offset, doubling the hashed width on each pass."""
    span = min(gram_size, 8)
    hashes = eight_byte_words(data, "<u8")[: len(data) - span + 1] & np.uint64(
        (1 << 8 * span) - 1
    )
    hashes *= _HASH_MULTIPLIER
    while span < gram_size:
        shift = min(span, gram_size - span)
        hashes = (hashes[:-shift] ^ (hashes[:-shift] >> np.uint64(29))) + hashes[shift:]
        hashes *= _HASH_MULTIPLIER
        span += shift
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes. Indices replace the low hash bits."""
    index_mask = np.uint64((1 << (_TILE_WINDOWS + width).bit_length()) - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        shift = min(span, width - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span += shift
    return (minima & index_mask).view(np.int64)
