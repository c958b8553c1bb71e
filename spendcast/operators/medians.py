"""Exact medians for groups of any size, using selection instead of a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numbers import signed_log
from spendcast.operators.lookups import prepare_lookup
from spendcast.operators.sequences import Step, with_sequences
from spendcast.sources.workspace import materialize

# Bins are 0.4% wide, so fewer than 400,000 of them cover the full range of doubles.
BINS_PER_LOG_UNIT = 256


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact `median` per group, averaging the two middle values for even counts.

    Groups with null keys or no values are omitted. The first pass builds a histogram with fixed log-scale bins
    and finds the one or two bins containing the middle values. The second pass ranks only the distinct values
    in those bins. Both passes aggregate before shuffling.
    """
    value = F.col("_value")
    binned_df = (
        df.select(*keys, F.col(column).cast("double").alias("_value"))
        .filter(~F.isnan(value) & value.isNotNull())
        .withColumn("_bin", F.rint(signed_log(value) * BINS_PER_LOG_UNIT))
    )
    median_bins = prepare_lookup(_find_median_bins(binned_df, keys), "middle-bins")
    candidates_df = materialize(
        median_bins.join_to(binned_df, [*keys, "_bin"])
        .groupBy(*keys, "_bin", "_below_bin", "_size", "_value")
        .agg(F.count("*").alias("_copies")),
        "middle-values",
    )
    ranked_df = with_sequences(
        candidates_df, [Step("_in_bin", (*keys, "_bin"), "_copies", "sum")], ["_value"]
    )
    cumulative_count = F.col("_below_bin") + F.col("_in_bin")
    lower, upper = F.min(value), F.max(value)
    return (
        ranked_df.filter(
            _contains_median_rank(cumulative_count - F.col("_copies"), cumulative_count)
        )
        .groupBy(*keys)
        .agg(
            F.when(lower == upper, lower)
            .otherwise(lower / 2 + upper / 2)
            .alias("median")
        )
    )


def _find_median_bins(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_bin")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        binned_df.groupBy(*keys, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_below_bin": F.sum("_rows").over(window) - F.col("_rows"),
                "_size": F.sum("_rows").over(full_window),
            }
        )
        .filter(
            _contains_median_rank(
                F.col("_below_bin"), F.col("_below_bin") + F.col("_rows")
            )
        )
        .drop("_rows")
    )


def _contains_median_rank(preceding_count: Column, cumulative_count: Column) -> Column:
    """Return whether ranks `preceding_count` + 1 through `cumulative_count` include a middle rank of the group."""
    return (preceding_count * 2 <= F.col("_size")) & (
        cumulative_count * 2 >= F.col("_size")
    )
