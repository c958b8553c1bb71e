"""Queries for aggregate statistics per customer, product, day and month."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import FORECAST_MONTH
from spendcast.features import periods
from spendcast.features.catalog import (
    DISTINCT_PURCHASES,
    LINE_MEASURES,
    LOG_ORDER,
    build_standard_stats_spec,
)
from spendcast.features.snapshots import with_time_columns
from spendcast.functions.numbers import threshold_flag
from spendcast.operators.labels import history_before
from spendcast.operators.profiles import profile
from spendcast.operators.sketches import approx_medians, monthly_distinct_counts
from spendcast.operators.statistics import ColumnStatistic, Statistic
from spendcast.sources.tables import read_table

BULK_QUANTITY = 6
RANGE_NET_OF_REFUNDS = ColumnStatistic(
    "custom", lambda column: F.max(column) - F.abs(F.min(column))
)


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line statistics, distinct order and customer counts, and first and last sale per product."""
    agg_spec = {
        **build_standard_stats_spec(*LINE_MEASURES),
        "order_id": ("nunique",),
        "customer_id": ("nunique",),
        "order_ts": ("first", "last"),
    }
    return profile(
        with_time_columns(read_table(spark, data_dir, "order_lines")),
        ["product_id"],
        agg_spec,
        LOG_ORDER,
    )


def monthly_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line amount statistics and distinct order and product counts per customer and month."""
    agg_spec = {**build_standard_stats_spec("total"), **DISTINCT_PURCHASES}
    return periods.aggregate_monthly(
        read_table(spark, data_dir, "order_lines"), agg_spec
    )


def daily_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases per customer and active day, keeping sums exact."""
    agg_spec = {
        "row_seq": ("size",),
        **DISTINCT_PURCHASES,
        "quantity": ("sum",),
        "total": ("sum", "min", "max", "mean"),
    }
    daily_df = periods.aggregate_daily(
        read_table(spark, data_dir, "order_lines"), agg_spec, as_double=False
    )
    return daily_df.withColumnRenamed("row_seq_size", "line_count")


def period_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features from each customer's net spend per active day and per active month."""
    return periods.period_spend_features(_read_history(spark, data_dir))


def season_weighted_spend(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[int, float | Decimal] = periods.HOLIDAY_WEIGHTS,
) -> DataFrame:
    """Sum spend per customer, upweighting October and November by default to highlight early holiday shoppers."""
    spend_df = periods.season_weighted_spend(_read_history(spark, data_dir), weights)
    return spend_df.withColumn(
        "weighted_total", F.col("weighted_total").cast("decimal(30,5)")
    )


def majority_flags(
    spark: SparkSession, data_dir: str, bulk_above: int = BULK_QUANTITY
) -> DataFrame:
    """Flag customers whose order lines are mostly bulk purchases; the flag is null on a tie."""
    flagged_df = _read_history(spark, data_dir).withColumn(
        "bulk", threshold_flag(F.col("quantity"), bulk_above)
    )
    profile_df = profile(
        flagged_df,
        ["customer_id"],
        {"bulk": ("count", "mean", "majority")},
        as_double=False,
    )
    return profile_df.toDF("customer_id", "counted_lines", "bulk_share", "majority")


def custom_aggregate_profile(
    spark: SparkSession, data_dir: str, statistic: Statistic = RANGE_NET_OF_REFUNDS
) -> DataFrame:
    """Compute the count, mean and a custom aggregate of each customer's quantities and amounts."""
    agg_spec = dict.fromkeys(("quantity", "total"), ("count", "mean", statistic))
    profile_df = profile(_read_history(spark, data_dir), ["customer_id"], agg_spec)
    return profile_df.withColumns(
        {
            f"{column}_count": F.col(f"{column}_count").cast("bigint")
            for column in agg_spec
        }
    )


def approx_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's median quantity, price and amount in a single pass with bounded memory."""
    return approx_medians(
        _read_history(spark, data_dir), ["customer_id"], LINE_MEASURES
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct customer, order and product counts, and the cumulative distinct customer count."""
    return monthly_distinct_counts(read_table(spark, data_dir, "order_lines"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_before(read_table(spark, data_dir, "order_lines"), FORECAST_MONTH)
