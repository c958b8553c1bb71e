"""Queries for running aggregates, lag differences and time columns per order line."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spendcast.features import catalog
from spendcast.features.snapshots import enrich_lines
from spendcast.functions.calendar import (
    epoch_seconds,
    scaled_bucket,
    time_bucket,
    year_month,
)
from spendcast.functions.rules import map_values
from spendcast.operators.labels import customer_lines
from spendcast.operators.sequences import Step, with_sequences
from spendcast.sources.tables import read_table

RUNNING_VALUES = [
    *(
        Step(f"running_{column}", ("customer_id",), column, "sum")
        for column in ("total", "quantity", "price")
    ),
    Step("max_total", ("customer_id",), "total", "max"),
    Step("min_total", ("customer_id",), "total", "min"),
]


def line_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 19 cumulative, lag and time features for each order line, in log order."""
    return enrich_lines(read_table(spark, data_dir, "order_lines")).select(
        "row_seq", *catalog.LINE_COLUMNS
    )


def customer_running_values(
    spark: SparkSession, data_dir: str, order_by: Sequence[str] = catalog.TIME_ORDER
) -> DataFrame:
    """Compute per-customer running sums and min/max amounts, by default in event-time rather than arrival order."""
    lines_df = customer_lines(read_table(spark, data_dir, "order_lines"))
    enriched_df = with_sequences(lines_df, RUNNING_VALUES, order_by)
    return enriched_df.select(
        "row_seq", "customer_id", *catalog.step_names(RUNNING_VALUES)
    )


def product_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of amount, quantity and price per product, across all customers."""
    return _with_steps(spark, data_dir, catalog.PRODUCT_SUMS, "product_id")


def order_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of amount, quantity and price within each order."""
    return _with_steps(spark, data_dir, catalog.ORDER_SUMS, "order_id")


def customer_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time, quantity, price and amount differences from each customer's previous order line."""
    return _with_steps(spark, data_dir, catalog.CUSTOMER_DIFFS, "customer_id")


def customer_id_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer ID difference between consecutive order lines within each second and each time bucket."""
    return _with_steps(
        spark, data_dir, catalog.ID_STEPS, "order_ts", "bucket"
    ).selectExpr(
        "row_seq",
        "order_ts",
        "bucket",
        "order_ts_custom1 AS step_in_second",
        "order_ts_diff_month_only AS step_in_bucket",
    )


def custom_sequence_features(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[Step] = catalog.EXPERIMENTAL_STEPS,
) -> DataFrame:
    """Compute sequence features from custom (key, column, operation) steps; defaults to five experimental steps."""
    return _with_steps(spark, data_dir, steps)


def mapped_time_columns(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Any], Any] = lambda seconds: scaled_bucket(time_bucket(seconds)),
    result_type: str | None = None,
) -> DataFrame:
    """Derive month and epoch columns for each order line and apply `rule` to its epoch seconds.

    `rule` is a Column-to-Column function that defaults to computing the scaled time bucket. If `result_type` is
    given, `rule` is treated as a scalar Python function instead.
    """
    time_df = read_table(spark, data_dir, "order_lines").select(
        "row_seq",
        year_month("order_date").alias("year_month"),
        year_month("order_date", shift=-1).alias("previous_month"),
        epoch_seconds("order_date").alias("order_ts"),
    )
    mapped_column = (
        map_values("order_ts", rule, result_type)
        if result_type
        else rule(time_df["order_ts"])
    )
    return time_df.withColumn("order_ts_month_only", mapped_column)


def _with_steps(
    spark: SparkSession, data_dir: str, steps: Sequence[Step], *shown: str
) -> DataFrame:
    enriched_df = enrich_lines(read_table(spark, data_dir, "order_lines"), steps)
    return enriched_df.select("row_seq", *shown, *catalog.step_names(steps))
