"""Calendar features: daily and monthly aggregates, and seasonally weighted spend."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.features.catalog import build_standard_stats_spec
from spendcast.functions.calendar import first_of_month, year_month
from spendcast.functions.numbers import decimal_lit, net_sum
from spendcast.operators.labels import customer_lines
from spendcast.operators.profiles import Spec, profile

# Shoppers who plan ahead buy for the December holidays in October and November.
HOLIDAY_WEIGHTS = {10: Decimal("1.5"), 11: Decimal("2")}


def aggregate_daily(lines: DataFrame, spec: Spec, as_double: bool = True) -> DataFrame:
    """Compute the statistics in `spec` per customer and `order_day`."""
    lines_with_day = customer_lines(lines).withColumn(
        "order_day", F.to_date("order_date")
    )
    return profile(
        lines_with_day, ["customer_id", "order_day"], spec, as_double=as_double
    )


def aggregate_monthly(
    lines: DataFrame, spec: Spec, as_double: bool = True
) -> DataFrame:
    """Compute the statistics in `spec` per customer and `year_month`."""
    lines_with_month = customer_lines(lines).withColumn(
        "year_month", first_of_month("order_date")
    )
    monthly_stats = profile(
        lines_with_month, ["customer_id", "year_month"], spec, as_double=as_double
    )
    return monthly_stats.withColumn("year_month", year_month("year_month"))


def period_spend_features(lines: DataFrame) -> DataFrame:
    """Compute the nine standard statistics of each customer's net spend per active day and per active month.

    Group size is bounded by the number of calendar days, regardless of how many order lines a customer has.
    """
    daily_spend = (
        customer_lines(lines)
        .groupBy("customer_id", F.to_date("order_date").alias("day"))
        .agg(net_sum("total").alias("daily_spend"))
        .repartition("customer_id")
    )
    month_window = Window.partitionBy("customer_id", first_of_month("day"))
    is_first_active_day = F.col("day") == F.min("day").over(month_window)
    spend = daily_spend.withColumn(
        "monthly_spend",
        F.when(is_first_active_day, F.sum("daily_spend").over(month_window)),
    )
    return profile(
        spend,
        ["customer_id"],
        build_standard_stats_spec("daily_spend", "monthly_spend"),
        groups="small",
    )


def season_weighted_spend(
    lines: DataFrame, weights: Mapping[int, float | Decimal] = HOLIDAY_WEIGHTS
) -> DataFrame:
    """Compute each customer's net spend, both unweighted and weighted by calendar month (default weight 1)."""
    weight_by_month = F.array(
        *(decimal_lit(weights.get(month, 1)) for month in range(1, 13))
    )
    weighted_total = F.col("total") * F.element_at(
        weight_by_month, F.month("order_date")
    )
    return (
        customer_lines(lines)
        .groupBy("customer_id")
        .agg(
            net_sum("total").alias("total"),
            F.coalesce(F.sum(weighted_total), F.lit(0)).alias("weighted_total"),
        )
    )
