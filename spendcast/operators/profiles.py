"""Grouped profiling: compute the statistics listed in a spec for each column, returning one row per key.

Most statistics support partial aggregation, so they are unaffected by data skew. Medians and distinct counts need
all of a group's values, so group sizes are counted first. Groups within the size limit are aggregated in a single
shuffle, while the few larger ones use distributed algorithms that give the same exact results. Python statistics
are aggregated separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType

from spendcast.functions.names import quoted, require_columns
from spendcast.operators.blocks import group_row_limit
from spendcast.operators.lookups import Lookup, prepare_lookup
from spendcast.operators.medians import exact_median
from spendcast.operators.statistics import (
    SORTED_VALUE_STATISTICS,
    MERGEABLE_STATISTICS,
    NAMED_STATISTICS,
    SORTED_VALUE_STAGES,
    ColumnStatistic,
    MergingStatistic,
    PythonStatistic,
    Statistic,
)

Spec = Mapping[str, Sequence[Statistic]]

# Spark disables whole-stage code generation above 100 aggregation buffer fields, and each column uses up to 16.
COLUMNS_PER_AGGREGATE = 6


def output_names(spec: Spec) -> list[str]:
    """Return the output column names, formatted as `<column>_<statistic>`, in spec order."""
    return [
        _output_name(column, statistic)
        for column, statistics in spec.items()
        for statistic in statistics
    ]


def profile(
    df: DataFrame,
    keys: Sequence[str],
    spec: Spec,
    order_by: Sequence[str] = (),
    as_double: bool = True,
    groups: Literal["any", "small", "large"] = "any",
) -> DataFrame:
    """Compute the statistics in `spec` for each non-null key, ignoring null and NaN values.

    For a group with no values, 'sum', 'count' and 'nunique' are 0 and the others are null. 'size' always
    counts all rows. 'std' and 'skew' are sample statistics, and are null for fewer than two and three values
    respectively. 'signed_range' is max - |min|. 'majority' is 1 if most values are 1, and 0 if most are 0.
    'first' and 'last' are ordered by `order_by`. Non-string outputs are cast to double unless `as_double`
    is false, in which case they keep their exact types.

    If all groups are known to be small or all large, set `groups` accordingly to skip counting group sizes.
    Streaming DataFrames are supported if the spec has no 'median', 'nunique' or Python statistics.
    """
    require_columns(df.columns, [*keys, *spec, *order_by], "the profiled table")
    measures = [
        _build_measure(df, column, statistic, order_by, as_double)
        for column, statistics in spec.items()
        for statistic in statistics
    ]
    rows = _prepare_rows(df, keys, spec)

    result = _profile_in_spark(
        rows, keys, [measure for measure in measures if not measure.in_python], groups
    )
    for measure in measures:
        if measure.in_python:
            result = result.join(
                _compute_python_statistic(rows, keys, measure), list(keys), "left"
            )

    uncast_columns = {
        name for name, dtype in result.dtypes if dtype == "string" or not as_double
    }
    outputs = (
        ("{0}" if m.name in uncast_columns else "double({0}) AS {0}").format(
            quoted(m.name)
        )
        for m in measures
    )
    return result.selectExpr(*map(quoted, keys), *outputs)


@dataclass(frozen=True)
class _Measure:
    """Definition of one output column. `value`, `addend` and `position` populate the statistic's SQL template."""

    name: str
    statistic: Statistic
    column: str
    value: str
    addend: str
    position: str

    @property
    def mergeable(self) -> bool:
        return (
            isinstance(self.statistic, ColumnStatistic)
            or self.statistic in MERGEABLE_STATISTICS
        )

    @property
    def in_python(self) -> bool:
        return isinstance(self.statistic, PythonStatistic | MergingStatistic)

    def aggregate(self) -> Column:
        """Return the aggregate expression. Non-mergeable measures hold the group's values in memory."""
        if isinstance(self.statistic, ColumnStatistic):
            return self.statistic.aggregate(F.col(self.value)).alias(self.name)
        if self.statistic == "nunique":
            return F.size(F.collect_set(self.value)).cast("bigint").alias(self.name)
        sql = MERGEABLE_STATISTICS[self.statistic].format(
            value=self.value, addend=self.addend, position=self.position
        )
        return F.expr(f"{sql} AS {quoted(self.name)}")


def _output_name(column: str, statistic: Statistic) -> str:
    return f"{column}_{statistic if isinstance(statistic, str) else statistic.name}"


def _temp_column_name(role: str, column: str) -> str:
    return quoted(f"_{role}_{column}")


def _build_measure(
    df: DataFrame,
    column: str,
    statistic: Statistic,
    order_by: Sequence[str],
    as_double: bool,
) -> _Measure:
    """Validate a statistic for a column and build its measure.

    Doubles are much faster than decimals, so only sums and distinct counts always use the exact column.
    """
    if isinstance(statistic, str) and statistic not in NAMED_STATISTICS:
        raise ValueError(
            f"unknown statistic {statistic!r}; choose from {', '.join(NAMED_STATISTICS)}"
        )
    if statistic in ("first", "last") and not order_by:
        raise ValueError(f"statistic {statistic!r} needs order_by")

    dtype = df.schema[column].dataType
    needs_double = statistic == "median" or isinstance(
        statistic, PythonStatistic | MergingStatistic
    )
    if needs_double and not isinstance(dtype, NumericType):
        raise ValueError(f"{_output_name(column, statistic)} needs a numeric column")
    use_double = needs_double or (
        as_double and statistic != "nunique" and isinstance(dtype, NumericType)
    )
    value = _temp_column_name("double", column) if use_double else quoted(column)
    addend = quoted(column) if isinstance(dtype, DecimalType) else value
    ordering = ", ".join(map(quoted, order_by))
    position = f"struct({ordering})" if len(order_by) > 1 else ordering
    return _Measure(
        _output_name(column, statistic), statistic, column, value, addend, position
    )


def _prepare_rows(df: DataFrame, keys: Sequence[str], spec: Spec) -> DataFrame:
    dtypes = {column: df.schema[column].dataType for column in spec}
    float_columns = [
        column
        for column, dtype in dtypes.items()
        if isinstance(dtype, DoubleType | FloatType)
    ]
    numeric_columns = [
        column for column, dtype in dtypes.items() if isinstance(dtype, NumericType)
    ]
    return (
        df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        .withColumns({column: F.nanvl(column, F.lit(None)) for column in float_columns})
        .selectExpr(
            "*",
            *(
                f"cast({quoted(column)} AS double) AS {_temp_column_name('double', column)}"
                for column in numeric_columns
            ),
        )
    )


def _profile_in_spark(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[_Measure], groups: str
) -> DataFrame:
    if not measures:
        return rows.select(*keys).distinct()
    if groups == "small" or all(measure.mergeable for measure in measures):
        return _profile_in_one_shuffle(rows, keys, measures)
    if groups == "large":
        return _profile_large_groups(rows, keys, measures)
    large_keys = _large_groups(rows, keys)
    if large_keys.is_empty:
        return _profile_in_one_shuffle(rows, keys, measures)
    small_group_rows, large_group_rows = (
        large_keys.join_to(rows, keys, how) for how in ("left_anti", "left_semi")
    )
    small_group_profiles = _profile_in_one_shuffle(small_group_rows, keys, measures)
    return small_group_profiles.unionByName(
        _profile_large_groups(large_group_rows, keys, measures)
    )


def _large_groups(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    limit = group_row_limit(rows.sparkSession)
    return prepare_lookup(
        group_sizes.filter(F.col("_rows") > limit).drop("_rows"), "large-groups"
    )


def _profile_in_one_shuffle(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[_Measure]
) -> DataFrame:
    """Aggregate in a single shuffle, reusing the values sorted for a column's median for its other statistics."""
    placeholders = {
        m.value: _sorted_value_placeholders(m)
        for m in measures
        if m.statistic == "median"
    }
    derived_exprs = {
        m.name: SORTED_VALUE_STATISTICS[m.statistic].format(**placeholders[m.value])
        for m in measures
        if m.value in placeholders and m.statistic in SORTED_VALUE_STATISTICS
    }
    collect_exprs, *projection_stages = (
        [
            f"{sql.format(**names)} AS {names[role]}"
            for names in placeholders.values()
            for role, sql in stage.items()
        ]
        for stage in SORTED_VALUE_STAGES
    )
    aggregates = (m.aggregate() for m in measures if m.name not in derived_exprs)
    aggregated = rows.groupBy(*keys).agg(*map(F.expr, collect_exprs), *aggregates)
    for stage in projection_stages:
        aggregated = aggregated.selectExpr("*", *stage)
    outputs = (
        f"{derived_exprs.get(m.name, quoted(m.name))} AS {quoted(m.name)}"
        for m in measures
    )
    return aggregated.selectExpr(*map(quoted, keys), *outputs)


def _sorted_value_placeholders(median: _Measure) -> dict[str, str]:
    names = {
        role: _temp_column_name(role, median.column)
        for stage in SORTED_VALUE_STAGES
        for role in stage
    }
    return {**names, "value": median.value, "addend": median.addend}


def _profile_large_groups(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[_Measure]
) -> DataFrame:
    """Profile large groups with separate aggregations and join the results on the keys.

    Each aggregation reads only the columns it needs and returns one row per group.
    """
    agg_dfs = []
    if distinct_measures := [m for m in measures if m.statistic == "nunique"]:
        agg_dfs.append(
            rows.groupBy(*keys).agg(
                *(F.count_distinct(m.value).alias(m.name) for m in distinct_measures)
            )
        )

    if median_measures := {m.value: m for m in measures if m.statistic == "median"}:
        median_lookup = prepare_lookup(
            _compute_exact_medians(rows, keys, list(median_measures.values())),
            "medians",
        )
        rows = median_lookup.join_to(rows, keys, "left")
        measures = [
            (
                _center_on_median(m, median_measures[m.value])
                if m.value in median_measures
                else m
            )
            for m in measures
        ]
    mergeable = [measure for measure in measures if measure.mergeable]
    for columns in batched(
        dict.fromkeys(measure.column for measure in mergeable), COLUMNS_PER_AGGREGATE
    ):
        agg_dfs.append(
            rows.groupBy(*keys).agg(
                *(m.aggregate() for m in mergeable if m.column in columns)
            )
        )
    return reduce(lambda joined, agg_df: joined.join(agg_df, list(keys)), agg_dfs)


def _center_on_median(measure: _Measure, median: _Measure) -> _Measure:
    """Rewrite a measure for rows that have been joined to their group's median.

    Centering on the median keeps the moments numerically stable for very large values.
    """
    if measure.statistic == "median":
        return replace(measure, statistic="max", value=quoted(median.name))
    if measure.statistic in ("std", "skew"):
        return replace(measure, value=f"({measure.value} - {quoted(median.name)})")
    return measure


def _compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[_Measure]
) -> DataFrame:
    values = ", ".join(measure.value for measure in measures)
    unpivoted = rows.selectExpr(
        *map(quoted, keys), f"posexplode(array({values})) AS (_slot, _measured)"
    )
    pivot_exprs = (
        F.expr(f"max(if(_slot = {slot}, median, NULL)) AS {quoted(m.name)}")
        for slot, m in enumerate(measures)
    )
    return (
        exact_median(unpivoted, [*keys, "_slot"], "_measured")
        .groupBy(*keys)
        .agg(*pivot_exprs)
    )


def _compute_python_statistic(
    rows: DataFrame, keys: Sequence[str], measure: _Measure
) -> DataFrame:
    non_null_rows = rows.filter(F.col(measure.value).isNotNull())
    value_counts = non_null_rows.groupBy(
        *keys, F.col(measure.value).alias("_value")
    ).agg(F.count("*").alias("_copies"))
    return measure.statistic.of(value_counts, keys).withColumnRenamed(
        "_result", measure.name
    )
