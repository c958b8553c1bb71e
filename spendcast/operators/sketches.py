"""Single-pass approximate aggregates using mergeable sketches, for tables where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.calendar import first_of_month, year_month
from spendcast.operators.metrics import auc_from_counts

AUC_QUANTILES = 2_500
AUC_SKETCH_ACCURACY = 10_000
MEDIAN_SKETCH_ACCURACY = 1_000
# 2**15 registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def approx_auc(
    df: DataFrame, by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Estimate the AUC per group, with bounds that contain the true value. Rows must have a score and a 0/1 label.

    Each label's scores are approximated by evenly spaced quantiles. The error in its CDF is at most half a
    quantile step plus the sketch's rank error, even with ties, and the AUC error is at most the sum of the
    two labels' CDF errors. The bounds are 0.0016 apart.
    """
    grid = f"array({', '.join(f'{(step + 0.5) / AUC_QUANTILES}D' for step in range(AUC_QUANTILES))})"
    quantiles_df = df.groupBy(*by, "label").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(score_col, F.expr(grid), AUC_SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    # Each quantile represents an equal share of its label's rows; weights are scaled up to remain integers.
    counts = (
        quantiles_df.withColumn(score_col, F.explode("quantiles"))
        .groupBy(*by, score_col)
        .agg(
            F.sum(F.col("rows") * F.col("label")).alias("positives"),
            F.sum(F.col("rows") * (1 - F.col("label"))).alias("negatives"),
        )
    )
    max_error = 2 * (0.5 / AUC_QUANTILES + 2 / AUC_SKETCH_ACCURACY)
    auc = F.col("auc")
    return auc_from_counts(counts, by, score_col).select(
        *by,
        F.expr(f"scored DIV {AUC_QUANTILES} AS scored"),
        F.expr(f"positives DIV {AUC_QUANTILES} AS positives"),
        auc.alias("auc_estimate"),
        F.when(auc.isNotNull(), F.greatest(auc - max_error, F.lit(0.0))).alias(
            "auc_low"
        ),
        F.when(auc.isNotNull(), F.least(auc + max_error, F.lit(1.0))).alias("auc_high"),
    )


def approx_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count and approximate median (within 0.1% rank error) per key and column."""
    agg_exprs = []
    for name in columns:
        median = F.percentile_approx(
            F.col(name).cast("double"), 0.5, MEDIAN_SKETCH_ACCURACY
        )
        agg_exprs += [
            F.count(name).alias(f"{name}_count"),
            median.alias(f"{name}_median"),
        ]
    return df.groupBy(*keys).agg(*agg_exprs)


def monthly_distinct_counts(order_lines: DataFrame) -> DataFrame:
    """Return each month's order line count and approximate distinct counts of customers, orders and products.

    `known_customers` merges the customer sketches of all earlier months, which avoids a second scan of the input.
    """
    id_cols = {
        "active_customers": "customer_id",
        "order_count": "order_id",
        "product_count": "product_id",
    }
    monthly_sketches = (
        order_lines.filter(F.col("order_date").isNotNull())
        .groupBy(first_of_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            *(_distinct_sketch(key).alias(name) for name, key in id_cols.items()),
        )
    )
    earlier_months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly_sketches.select(
        year_month("month").alias("year_month"),
        "line_count",
        *(_distinct_estimate(F.col(name)).alias(name) for name in id_cols),
        _distinct_estimate(
            F.hll_union_agg("active_customers").over(earlier_months)
        ).alias("known_customers"),
    )


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because the sketch would ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union forces a register-only estimate, independent of row order."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union(sketch, sketch)), F.lit(0))
