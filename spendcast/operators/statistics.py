"""Built-in statistics for profile specs, and three classes for defining custom ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_STATISTICS = (
    "mean",
    "max",
    "min",
    "sum",
    "count",
    "std",
    "skew",
    "signed_range",
    "median",
)

# Aggregate templates: {value} is the input column, {addend} is that column in the type used for summing, and
# {position} is the row's sort key. They are SQL strings because a spec expands to hundreds of expressions, and
# each string needs only one JVM call.
MERGEABLE_STATISTICS = {
    "mean": "try_divide(cast(sum({addend}) AS double), count({value}))",
    "max": "max({value})",
    "min": "min({value})",
    "sum": "coalesce(sum({addend}), 0)",
    "count": "count({value})",
    "size": "count(*)",
    "std": "stddev_samp({value})",
    "skew": """CASE WHEN count({value}) < 3 THEN NULL
                    WHEN min({value}) = max({value}) THEN 0
                    ELSE skewness({value}) * sqrt(count({value}) * (count({value}) - 1D)) / (count({value}) - 2)
               END""",
    "signed_range": "max({value}) - abs(min({value}))",
    "majority": """CASE WHEN sum({addend}) * 2 > count({value}) THEN 1
                        WHEN sum({addend}) * 2 < count({value}) THEN 0
                   END""",
    "first": "min_by({value}, if({value} IS NULL, NULL, {position}))",
    "last": "max_by({value}, if({value} IS NULL, NULL, {position}))",
}

# A median needs the group's sorted values. Deriving the other statistics from that array is several times
# faster than updating an aggregation buffer of hundreds of fields for every row. The first stage aggregates;
# each later stage derives helper columns from the earlier ones.
SORTED_VALUE_STAGES = (
    {
        "values": "sort_array(collect_list({value}))",
        "sum": "cast(sum({addend}) AS double)",
    },
    {"n": "size({values})", "mean": "try_divide({sum}, size({values}))"},
    {"offsets": "transform({values}, x -> x - {mean})"},
    {
        "m2": "aggregate({offsets}, 0D, (s, x) -> s + x * x)",
        "m3": "aggregate({offsets}, 0D, (s, x) -> s + x * x * x)",
    },
)
SORTED_VALUE_STATISTICS = {
    "mean": "{mean}",
    "max": "get({values}, {n} - 1)",
    "min": "get({values}, 0)",
    "sum": "coalesce({sum}, 0)",
    "count": "{n}",
    "std": """CASE WHEN {n} < 2 THEN NULL
                   WHEN get({values}, 0) = get({values}, {n} - 1) THEN 0
                   ELSE sqrt({m2} / ({n} - 1))
              END""",
    "skew": """CASE WHEN {n} < 3 THEN NULL
                    WHEN get({values}, 0) = get({values}, {n} - 1) THEN 0
                    ELSE try_divide({m3}, pow({m2}, 1.5D)) * {n} * sqrt({n} - 1) / ({n} - 2)
               END""",
    "signed_range": "get({values}, {n} - 1) - abs(get({values}, 0))",
    "median": "get({values}, shiftright({n} - 1, 1)) / 2 + get({values}, shiftright({n}, 1)) / 2",
}

NAMED_STATISTICS = (*MERGEABLE_STATISTICS, "median", "nunique")


@dataclass(frozen=True)
class ColumnStatistic:
    """A statistic built from Spark's aggregate functions, such as `lambda x: F.max(x) / F.avg(x)`."""

    name: str
    aggregate: Callable[[Column], Column]


@dataclass(frozen=True)
class PythonStatistic:
    """A Python statistic, `compute(values, counts)`, over a group's distinct non-null values and their counts.

    Values are passed as ascending doubles, so `np.repeat(values, counts)` is the sorted group. Counts are
    pre-aggregated before the shuffle regardless of group size. Use `MergingStatistic` if a group's distinct values
    do not fit in one task's memory. The result is null for a group with no values.
    """

    name: str
    compute: Callable[[np.ndarray, np.ndarray], float]

    def of(self, value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate the `_value` and `_copies` columns by `keys` into a `_result` column."""
        return value_counts.groupBy(*keys).agg(
            _apply_to_value_counts(self.compute, "double").alias("_result")
        )


@dataclass(frozen=True)
class MergingStatistic:
    """A Python statistic computed by partial aggregation, so no step holds an entire group.

    Distinct values are hashed into `pieces` buckets. `partial(values, counts)` reduces a bucket to a state (an array
    of doubles), `merge` combines two states, and `finish` converts the final state to the result.
    """

    name: str
    partial: Callable[[np.ndarray, np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], float]
    pieces: int = 4096

    def of(self, value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate the `_value` and `_copies` columns by `keys` into a `_result` column."""
        merge, finish = self.merge, self.finish

        def finalize_groups(groups: pd.Series) -> pd.Series:
            return pd.Series(
                [finish(reduce(merge, states)) for states in groups], dtype="float64"
            )

        bucket = F.pmod(F.xxhash64("_value"), F.lit(self.pieces)).alias("_piece")
        states = value_counts.groupBy(*keys, bucket).agg(
            _apply_to_value_counts(self.partial, "array<double>").alias("_state")
        )
        sorted_states = F.sort_array(F.collect_list(F.struct("_piece", "_state")))[
            "_state"
        ]
        return states.groupBy(*keys).agg(
            F.pandas_udf(finalize_groups, "double")(sorted_states).alias("_result")
        )


def _apply_to_value_counts(
    func: Callable[[np.ndarray, np.ndarray], object], result_type: str
) -> Column:
    def apply_per_group(values: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(list(map(func, values, counts)))

    pairs = F.sort_array(F.collect_list(F.struct("_value", "_copies")))
    return F.pandas_udf(apply_per_group, result_type)(pairs["_value"], pairs["_copies"])


Statistic = str | ColumnStatistic | PythonStatistic | MergingStatistic
