"""Parallel scan over sparse max-plus matrices to find the best path through a chain of chunks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sparse matrix of `(entry state, exit state, score)` cells; omitted cells are negative infinity.
Matrix = list[tuple[int, int, int]]
MATRIX_TYPE = "array<struct<entry: int, exit: int, score: long>>"


def product(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product: the best score from each entry state of `left` to each exit state of `right`.

    The product is associative.
    """
    right_by_entry: dict[int, list[tuple[int, int]]] = {}
    for middle, end, score in right:
        right_by_entry.setdefault(middle, []).append((end, score))
    best_scores: dict[tuple[int, int], int] = {}
    for start, middle, left_score in left:
        for end, right_score in right_by_entry.get(middle, ()):
            best_scores[start, end] = max(
                left_score + right_score, best_scores.get((start, end), -math.inf)
            )
    return [(start, end, score) for (start, end), score in sorted(best_scores.items())]


def best_path(chain: Sequence[Matrix], first: int, last: int) -> list[tuple[int, int]]:
    """Return each matrix's entry and exit state on the best path from state `first` to state `last`."""
    prefixes = list(accumulate(chain[:-1], product, initial=[(first, first, 0)]))
    path = []
    for matrix, prefix in zip(reversed(chain), reversed(prefixes), strict=True):
        prefix_scores = {state: score for _, state, score in prefix}
        incoming_edges = [
            (start, score)
            for start, end, score in matrix
            if end == last and start in prefix_scores
        ]
        _, entry = max(
            (prefix_scores[start] + score, start) for start, score in incoming_edges
        )
        path.append((entry, last))
        last = entry
    return path[::-1]


def boundary_states(
    matrices: DataFrame,
    keys: Sequence[str],
    max_parts: int,
    terminal_state: int,
    fan_in: int,
) -> DataFrame:
    """Compute the entry and exit state of every part on each chain's best path.

    The input has `keys`, `part` and `matrix`; the output has `keys`, `part`, `entry` and `exit`. Chains start and end
    in `terminal_state` and have at most `max_parts` parts, numbered from 0. The up-sweep multiplies each group of
    `fan_in` adjacent matrices, and the down-sweep derives each member's states from those of its group, so no task
    processes more than `fan_in` matrices of a chain at once.
    """
    sorted_matrices = F.sort_array(F.collect_list(F.struct("part", "matrix"))).matrix
    groups = matrices.groupBy(
        *keys, F.floor(F.col("part") / fan_in).alias("group")
    ).agg(sorted_matrices.alias("chain"))
    if max_parts <= fan_in:
        groups_with_states = groups.withColumns(
            {"entry": F.lit(terminal_state), "exit": F.lit(terminal_state)}
        )
    else:
        product_udf = F.udf(
            lambda chain: reduce(product, chain), MATRIX_TYPE, useArrow=True
        )
        products = groups.select(
            *keys, F.col("group").alias("part"), product_udf("chain").alias("matrix")
        )
        parent_states = boundary_states(
            products, keys, math.ceil(max_parts / fan_in), terminal_state, fan_in
        )
        groups_with_states = groups.join(
            parent_states.withColumnRenamed("part", "group"), [*keys, "group"]
        )

    best_path_udf = F.udf(
        best_path, "array<struct<entry: int, exit: int>>", useArrow=True
    )
    steps = groups_with_states.select(
        *keys,
        "group",
        F.posexplode(best_path_udf("chain", "entry", "exit")).alias("member", "step"),
    )
    return steps.select(
        *keys, (F.col("group") * fan_in + F.col("member")).alias("part"), "step.*"
    )
