"""T-occurrence search over the posting lists of one block of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set can meet the Jaccard threshold only if it appears in at least T of the query's posting lists. The L longest
lists are excluded from a heap merge, which finds the candidates that appear in at least T - L of the short lists.
Binary searches in the long lists then complete each candidate's overlap count.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

from spendcast.llm.batches import lengths_to_offsets, concat_ranges

# Cost of a binary search relative to a heap operation, from the paper. Determines the number of long lists.
_MU = 0.0085
_CANDIDATE_BATCH_SIZE = 16


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` in ascending order for values in at least `threshold` of the sorted posting lists."""
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            # No value below the threshold-th smallest head can appear in enough lists, so skip ahead to that head.
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, pos in popped:
            pos = bisect_left(posting_lists[list_id], target, pos)
            if pos < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][pos], list_id, pos))


class Matches(NamedTuple):
    """Indices of matching sets within a block, and their Jaccard similarities to the query."""

    members: np.ndarray
    similarities: np.ndarray


class InvertedIndex:
    """Maps each shingle in a block to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, list_ids, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._starts = lengths_to_offsets(self._lengths)
        self._entries = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self._sizes)
        )

    def search(
        self, query: np.ndarray, threshold_pct: int, eligible: np.ndarray
    ) -> Iterator[Matches]:
        """Yield eligible sets with at least `threshold_pct` percent Jaccard similarity, batched in index order."""
        query_size = len(query)
        num_sets = len(self._sizes)
        eligible = (
            eligible
            & (100 * self._sizes >= threshold_pct * query_size)
            & (100 * query_size >= threshold_pct * self._sizes)
        )
        if not eligible.any():
            return
        min_overlap = -(
            -threshold_pct
            * (query_size + int(self._sizes[eligible].min()))
            // (100 + threshold_pct)
        )
        list_ids = np.searchsorted(self._shingles[:-1], query)
        list_ids = list_ids[self._shingles[list_ids] == query]
        if len(list_ids) < min_overlap:
            return

        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_ids, long_ids = np.split(list_ids, [len(list_ids) - num_long])
        candidates = merge_skip(
            self._members(short_ids, eligible), min_overlap - num_long
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            members, overlaps = np.array(batch).T
            probes = long_ids * num_sets + members[:, None]
            overlaps = overlaps + (
                self._entries[np.searchsorted(self._entries[:-1], probes)] == probes
            ).sum(axis=1)
            union_sizes = query_size + self._sizes[members] - overlaps
            is_similar = 100 * overlaps >= threshold_pct * union_sizes
            if is_similar.any():
                yield Matches(members[is_similar], (overlaps / union_sizes)[is_similar])

    def _members(self, list_ids: np.ndarray, eligible: np.ndarray) -> list[list[int]]:
        members = self._entries[
            concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        ] % len(self._sizes)
        offsets = lengths_to_offsets(eligible[members])[
            lengths_to_offsets(self._lengths[list_ids])
        ].tolist()
        values = members[eligible[members]].tolist()
        return [values[start:end] for start, end in pairwise(offsets) if start < end]


def merge_similar_labels(
    sets: Sequence[np.ndarray], num_indexed: int, labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return new labels in which each cluster of similar sets shares its minimum label.

    The first `num_indexed` sets form the indexed block and the rest are queries. With no queries, this is a self-join.
    Sets that already share the query's label are skipped, so a near-duplicate cluster costs one search per member.
    """
    index = InvertedIndex(sets[:num_indexed])
    labels = labels.copy()
    for query_id, unseen in _iter_queries(len(sets), num_indexed):
        while matches := next(
            index.search(
                sets[query_id],
                threshold_pct,
                unseen & (labels[:num_indexed] != labels[query_id]),
            ),
            None,
        ):
            labels_to_merge = np.append(labels[matches.members], labels[query_id])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            unseen[: matches.members[-1] + 1] = False
    return labels


def find_all_matches(
    sets: Sequence[np.ndarray], num_indexed: int, threshold_pct: int
) -> Iterator[tuple[int, Matches]]:
    """Yield `(query_id, matches)`, reporting each pair once. See `merge_similar_labels` for the layout of `sets`."""
    index = InvertedIndex(sets[:num_indexed])
    for query_id, eligible in _iter_queries(len(sets), num_indexed):
        for matches in index.search(sets[query_id], threshold_pct, eligible):
            yield query_id, matches


def _iter_queries(num_sets: int, num_indexed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and a boolean mask of the indexed sets to compare it with."""
    for query_id in range(num_indexed, num_sets) or range(num_indexed):
        yield query_id, np.arange(num_indexed) > (
            query_id if query_id < num_indexed else -1
        )
