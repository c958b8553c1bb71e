"""A run-length compressed Burrows-Wheeler transform (BWT) with sampled run ends (Gagie, Navarro and Prezza, 2020).

The BWT of a repetitive text has few runs. The index stores four integers per run instead of the text or its suffix
array. A backward traversal yields the text's matching statistics against itself, as in Boucher et al. (2021): for
every position, the start of the lexicographically preceding suffix and the length of their longest common prefix (LCP).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendcast.llm.batches import eight_byte_words

# Block size in bytes. The backward traversal is vectorized across blocks.
_STRIDE = 64
_END_SENTINEL = 0xFF


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, with the empty suffix first. The text must not end in a zero byte.

    Suffixes are ranked by their first 8 bytes, then re-ranked by as many consecutive ranks as fit in one integer.
    """
    size = len(text)
    rank_bits = size.bit_length()
    keys = eight_byte_words(text, ">u8")[:size].astype(np.uint64)
    prefix_length = 8
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        dense_ranks = np.cumsum(
            np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
        )
        if dense_ranks[-1] == size:
            return np.concatenate(([size], order))
        ranks = np.empty(size, np.int64)
        ranks[order] = dense_ranks
        keys = ranks.copy()
        for shift in range(
            prefix_length, 63 // rank_bits * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        prefix_length *= 63 // rank_bits


@dataclass(frozen=True)
class RunLengthIndex:
    """Stores each BWT run's first row, that row's LF-mapping target, and the target's match with its preceding row.

    The preceding row is always the LF-mapping of another run's end, so its text position is sampled. Match lengths
    are exact below the `max_lcp` passed to `build`, and at least `max_lcp` otherwise. `entries` holds the row, match
    position and match length at every `_STRIDE`-th position, which are the starting points of the backward traversal.
    """

    run_starts: np.ndarray
    landing_rows: np.ndarray
    sampled_positions: np.ndarray
    sampled_lengths: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def build(cls, data: np.ndarray, max_lcp: int) -> RunLengthIndex:
        """Build an index over `data`, padded with sentinel bytes to a multiple of `_STRIDE`."""
        text = np.concatenate(
            (data, np.full(_STRIDE - len(data) % _STRIDE, _END_SENTINEL, np.uint8))
        )
        suffixes = build_suffix_array(text)
        bwt = np.concatenate(([-1], text), dtype=np.int16)[suffixes]
        run_starts = np.flatnonzero(np.concatenate(([True], bwt[1:] != bwt[:-1])))
        run_ends = np.append(run_starts[1:], len(bwt))

        by_symbol = np.argsort(bwt[run_starts], kind="stable")
        run_lengths = (run_ends - run_starts)[by_symbol]
        lf_rows = np.empty_like(run_starts)
        samples = np.empty_like(run_starts)
        lf_rows[by_symbol] = np.cumsum(run_lengths) - run_lengths
        samples[by_symbol] = np.roll(
            (suffixes[run_ends - 1] - 1)[by_symbol] % len(suffixes), 1
        )
        lcp = _common_prefix_lengths(
            text, (suffixes[run_starts] - 1) % len(suffixes), samples, max_lcp
        )

        rows = np.flatnonzero((suffixes % _STRIDE == 0) & (suffixes > 0))
        rows = rows[np.argsort(suffixes[rows])]
        entries = (
            rows,
            suffixes[rows - 1],
            _common_prefix_lengths(text, suffixes[rows], suffixes[rows - 1], max_lcp),
        )
        return cls(run_starts, lf_rows, samples, lcp, entries)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of the lexicographically preceding suffix and the match length for each position.

        Within a run, the preceding row has the same BWT symbol, so the match extends by one byte. At the start of a
        run, the match is reset from the run's sample.
        """
        rows, position, length = self.entries
        positions, lengths = np.empty((2, _STRIDE, len(rows)), np.int32)
        for step in reversed(range(_STRIDE)):
            run = np.searchsorted(self.run_starts, rows, "right") - 1
            offset_in_run = rows - self.run_starts[run]
            rows = self.landing_rows[run] + offset_in_run
            positions[step] = position = np.where(
                offset_in_run, position - 1, self.sampled_positions[run]
            )
            lengths[step] = length = np.where(
                offset_in_run, length + 1, self.sampled_lengths[run]
            )
        return positions.T.ravel(), lengths.T.ravel()


def flag_repeated_windows(
    data: np.ndarray, window_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier one in `window_starts`, which must be ascending."""
    positions, lengths = RunLengthIndex.build(data, window_size).matching_statistics()
    root = np.arange(len(positions), dtype=np.int32)
    active = np.flatnonzero(lengths >= window_size)
    root[active] = positions[active]
    # Long matches link all occurrences of a substring into a chain; pointer jumping resolves each to its root.
    while len(active := active[root[root[active]] != root[active]]):
        root[active] = root[root[active]]
    first_occurrence = np.full(len(root), len(root))
    np.minimum.at(first_occurrence, root[window_starts], window_starts)
    return window_starts > first_occurrence[root[window_starts]]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at `left` and `right`, comparing 8 bytes at a time until `max_lcp`."""
    words = eight_byte_words(np.concatenate((text, np.zeros(max_lcp, np.uint8))), "<u8")
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, max_lcp, 8):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lcp[active] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int64)
        active = active[diff_bits == 0]
    return np.minimum(lcp, len(text) - np.maximum(left, right))
