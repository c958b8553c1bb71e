"""Simple tree matching (Yang, 1991) for trees of any width and depth.

Subtrees with the same shape are matched without a search, and weights are computed once per distinct sibling shape.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from math import isqrt
from typing import Protocol, Self

import numpy as np

# Smaller subtrees are cheap to realign, and a wide page has too many such pairs to memoize.
_MEMO_SIZE_THRESHOLD = 16

# The number of matched node pairs in two trees, and the index pairs of their roots' matched children.
type _Alignment = tuple[int, list[tuple[int, int]]]
type _Known = dict[tuple[bytes, bytes], _Alignment]


class Node(Protocol):
    """A tree node. `size` is its subtree's node count, and `shape` fingerprints the subtree's structure and labels."""

    label: str
    children: list[Self]
    size: int
    shape: bytes


def match_trees[N: Node](left: N, right: N) -> dict[N, N]:
    """Return a maximum matching of same-label nodes that preserves parent-child relationships and sibling order.

    Parents precede their children in the result.
    """
    pairs = [(left, right)] if left.label == right.label else []
    memo = {}
    for left_node, right_node in pairs:
        if left_node.shape == right_node.shape:
            pairs += zip(left_node.children, right_node.children, strict=True)
        else:
            pairs += [
                (left_node.children[i], right_node.children[j])
                for i, j in _align(left_node, right_node, memo)[1]
            ]
    return dict(pairs)


def _align(left: Node, right: Node, memo: _Known) -> _Alignment:
    """Run `_alignment_steps` on an explicit stack, since tree depth may exceed Python's recursion limit."""
    stack = [_alignment_steps(left, right, memo)]
    result = None
    while stack:
        try:
            stack.append(_alignment_steps(*stack[-1].send(result), memo))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _alignment_steps(
    left: Node, right: Node, memo: _Known
) -> Generator[tuple[Node, Node], _Alignment, _Alignment]:
    """Align two same-label nodes, yielding each child pair to recurse into and receiving its alignment via `send`."""
    if cached := memo.get((left.shape, right.shape)):
        return cached
    left_nodes, right_nodes, start, score = left.children, right.children, 0, 1
    while (
        start < min(len(left_nodes), len(right_nodes))
        and left_nodes[start].shape == right_nodes[start].shape
    ):
        start, score = start + 1, score + left_nodes[start].size
    pairs = [(i, i) for i in range(start)]

    if common_labels := {node.label for node in left_nodes[start:]} & {
        node.label for node in right_nodes[start:]
    }:
        rows = [
            i
            for i in range(start, len(left_nodes))
            if left_nodes[i].label in common_labels
        ]
        columns = [
            j
            for j in range(start, len(right_nodes))
            if right_nodes[j].label in common_labels
        ]
        right_by_shape = {right_nodes[j].shape: right_nodes[j] for j in columns}
        weights = {}
        for left_node in {left_nodes[i].shape: left_nodes[i] for i in rows}.values():
            row = weights[left_node.shape] = np.zeros(
                len(right_by_shape), np.min_scalar_type(left_node.size)
            )
            for shape_id, right_node in enumerate(right_by_shape.values()):
                if left_node.shape == right_node.shape:
                    row[shape_id] = left_node.size
                elif left_node.label == right_node.label:
                    row[shape_id] = (
                        (yield left_node, right_node)[0]
                        if left_node.children and right_node.children
                        else 1
                    )
        shape_to_id = {shape: shape_id for shape_id, shape in enumerate(right_by_shape)}
        shape_ids = np.array([shape_to_id[right_nodes[j].shape] for j in columns])
        weight, matches = _max_weight_alignment(
            [weights[left_nodes[i].shape] for i in rows], shape_ids
        )
        score += weight
        pairs += [(rows[i], columns[j]) for i, j in matches]

    if min(left.size, right.size) >= _MEMO_SIZE_THRESHOLD:
        memo[left.shape, right.shape] = score, pairs
    return score, pairs


def _max_weight_alignment(
    weights: Sequence[np.ndarray], shape_ids: np.ndarray
) -> _Alignment:
    """Find the strictly increasing pairs `(i, j)` that maximize the sum of `weights[i][shape_ids[j]]`.

    The dynamic programming table is held in memory one band of rows at a time. The traceback recomputes each band
    from its checkpointed first row.
    """
    band_height = max(isqrt(len(weights)), 64)

    def compute_band(checkpoint: np.ndarray, band_start: int) -> list[np.ndarray]:
        rows = [checkpoint]
        for row_weights in weights[band_start : band_start + band_height]:
            row = rows[-1].copy()
            row[1:] = np.maximum(row[1:], row[:-1] + row_weights[shape_ids])
            rows.append(np.maximum.accumulate(row))
        return rows

    checkpoints = {}
    band = [np.zeros(len(shape_ids) + 1, np.int32)]
    for band_start in range(0, len(weights), band_height):
        checkpoints[band_start] = band[-1]
        band = compute_band(band[-1], band_start)

    total = int(band[-1][-1])
    pairs = []
    i = len(weights)
    j = len(shape_ids)
    while score := band[i - band_start][j]:
        if i == band_start:
            band_start -= band_height
            band = compute_band(checkpoints[band_start], band_start)
        if score == band[i - band_start - 1][j]:
            i -= 1
        elif score == band[i - band_start][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return total, pairs[::-1]
