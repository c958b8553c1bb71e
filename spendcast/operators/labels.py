"""Monthly net spend, the labels derived from it, and a naive baseline forecast.

A customer is *known* in a month if they have an order line dated before it. Refunds are netted against spend,
duplicate lines are counted, and lines with a null customer or date are ignored. Amounts are summed as decimals,
so summation order cannot move a customer across the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.functions.calendar import (
    before_month,
    first_of_month,
    in_month,
    month_starts_array,
    shift_month,
    year_month,
)
from spendcast.functions.numbers import (
    MONEY_TYPE,
    clipped_ratio,
    decimal_lit,
    net_sum,
    threshold_flag,
)


def customer_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null customer ID and order date."""
    return lines.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )


def history_before(lines: DataFrame, month: str) -> DataFrame:
    """Return the customer lines dated before `month`."""
    return customer_lines(lines).filter(before_month(month))


def filter_to_month(lines: DataFrame, month: str) -> DataFrame:
    """Return the customer lines dated within `month`."""
    return customer_lines(lines).filter(in_month(month))


def known_customers(lines: DataFrame, month: str) -> DataFrame:
    """Return the distinct IDs of customers with a line dated before `month`."""
    return history_before(lines, month).select("customer_id").distinct()


def spend_label(total: Column, threshold: float = SPEND_THRESHOLD) -> Column:
    """Return 1 if net spend is strictly above the threshold, otherwise 0."""
    return threshold_flag(total, decimal_lit(threshold))


def aggregate_monthly_lines(lines: DataFrame) -> DataFrame:
    """Aggregate to one line per customer and month, dated at the start of the month. Labels are unaffected."""
    month_start = first_of_month("order_date").alias("order_date")
    grouped = customer_lines(lines).groupBy("customer_id", month_start)
    return grouped.agg(
        F.count("*").alias("line_count"), net_sum("total").alias("total")
    ).withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))


def monthly_spend(lines: DataFrame) -> DataFrame:
    """Return each customer's line count and net spend for every month in which they have lines."""
    return aggregate_monthly_lines(lines).select(
        "customer_id",
        year_month("order_date").alias("year_month"),
        "line_count",
        "total",
    )


def build_label_table(
    lines: DataFrame, months: Sequence[str], threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Build one row per month and known customer, with that month's net spend (0 if no lines) and label."""
    month_structs = (
        F.struct(
            F.lit(month).alias("year_month"),
            F.col(_spend_column_name(month)).alias("total"),
            before_month(month, "first_seen").alias("known"),
        )
        for month in months
    )
    return (
        _aggregate_customer_activity(lines, months)
        .select("customer_id", F.inline(F.array(*month_structs)))
        .filter("known")
        .select(
            "customer_id",
            "year_month",
            "total",
            spend_label(F.col("total"), threshold).alias("label"),
        )
    )


def label_history(
    lines: DataFrame, months: Sequence[str], threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return the same rows as `build_label_table`, at a per-line cost that doesn't grow with the number of months."""
    total = F.coalesce(F.try_element_at("spend", F.col("start")), F.lit(0)).cast(
        MONEY_TYPE
    )
    return (
        aggregate_monthly_lines(history_before(lines, shift_month(max(months), 1)))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct("order_date", "total"))).alias(
                "spend"
            ),
        )
        .select("*", F.inline(month_starts_array(months)))
        .filter(F.col("first_month") < F.col("start"))
        .select(
            "customer_id",
            "year_month",
            total.alias("total"),
            spend_label(total, threshold).alias("label"),
        )
    )


def baseline_scores(
    lines: DataFrame,
    month: str,
    threshold: float = SPEND_THRESHOLD,
    include_new: bool = False,
) -> DataFrame:
    """Label each known customer and score them by the previous month's spend as a fraction of the threshold.

    New customers, whose first purchase was in the previous month, have no label row for that month. Their previous
    spend is treated as 0 unless `include_new` is set. This is a single aggregation, so it also supports streaming.
    """
    previous_month = shift_month(month, -1)
    is_new_customer = ~before_month(previous_month, "first_seen")
    previous_total = F.col(_spend_column_name(previous_month))
    if not include_new:
        previous_total = F.when(is_new_customer, F.lit(0).cast(MONEY_TYPE)).otherwise(
            previous_total
        )
    return (
        _aggregate_customer_activity(lines, [previous_month, month])
        .filter(before_month(month, "first_seen"))
        .select(
            "customer_id",
            F.lit(month).alias("year_month"),
            F.col(_spend_column_name(month)).alias("total"),
            spend_label(F.col(_spend_column_name(month)), threshold).alias("label"),
            is_new_customer.alias("is_newcomer"),
            previous_total.alias("previous_total"),
            clipped_ratio(previous_total, threshold).alias("probability"),
        )
    )


def _spend_column_name(month: str) -> str:
    return f"spend_{month.replace('-', '_')}"


def _aggregate_customer_activity(lines: DataFrame, months: Sequence[str]) -> DataFrame:
    """Compute each customer's first order time and spend per month, with one shuffle and no join."""
    spend_aggs = (
        net_sum(F.when(in_month(month), F.col("total"))).alias(
            _spend_column_name(month)
        )
        for month in months
    )
    return (
        history_before(lines, shift_month(max(months), 1))
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_seen"), *spend_aggs)
    )
