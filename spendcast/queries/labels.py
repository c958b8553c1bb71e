"""Queries for monthly spend, labels, cross-validation folds and baseline scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import (
    FOLDS,
    FORECAST_MONTH,
    SEED,
    SPEND_THRESHOLD,
    TRAINING_MONTH,
)
from spendcast.functions.calendar import month_range
from spendcast.operators import folds, labels
from spendcast.plans.backfill import backfill_labels
from spendcast.plans.backtest import backtest_baseline
from spendcast.sources.order_tables import order_totals
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import materialize, new_folder

FIRST_LABEL_MONTH = "2010-01"


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order line count and net spend per customer and active month."""
    return labels.monthly_spend(read_table(spark, data_dir, "order_lines"))


def spend_labels(
    spark: SparkSession,
    data_dir: str,
    month: str = TRAINING_MONTH,
    threshold: float = SPEND_THRESHOLD,
) -> DataFrame:
    """Label known customers by whether their net spend in the month exceeds the threshold, sorted by customer ID."""
    return labels.build_label_table(
        read_table(spark, data_dir, "order_lines"), [month], threshold
    ).orderBy("customer_id")


def label_history(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_LABEL_MONTH,
    last: str = FORECAST_MONTH,
) -> DataFrame:
    """Backfill the label table from `first` to `last`, partitioned by month, and read it back."""
    lines_df = read_table(spark, data_dir, "order_lines")
    return backfill_labels(
        lines_df, month_range(first, last), new_folder(spark, "label-history")
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, fold_count: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign training customers to folds, stratified by label."""
    labels_df = labels.build_label_table(
        read_table(spark, data_dir, "order_lines"), [TRAINING_MONTH]
    )
    return folds.stratified_folds(
        materialize(labels_df.select("customer_id", "label"), "labels"),
        fold_count,
        seed,
    )


def baseline_scores(
    spark: SparkSession,
    data_dir: str,
    month: str = FORECAST_MONTH,
    threshold: float = SPEND_THRESHOLD,
) -> DataFrame:
    """Return each known customer's month-to-date label and high-spend probability based only on prior-month spend."""
    return labels.baseline_scores(
        read_table(spark, data_dir, "order_lines"), month, threshold
    ).drop("is_newcomer")


def baseline_with_newcomers(
    spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Return baseline scores with and without the default score of 0 for customers first seen in the prior month."""
    history_df = labels.history_before(
        read_table(spark, data_dir, "order_lines"), month
    )
    default_probability = F.when(F.col("is_newcomer"), 0.0).otherwise(
        F.col("probability")
    )
    return labels.baseline_scores(history_df, month, include_new=True).select(
        "customer_id",
        "is_newcomer",
        "previous_total",
        "probability",
        default_probability.alias("default_probability"),
    )


def baseline_from_order_tables(
    spark: SparkSession,
    data_dir: str,
    month: str = "2000-12",
    threshold: float = 100_000,
) -> DataFrame:
    """Compute labels and baseline scores from separate order header and line item tables."""
    lines_df = order_totals(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
    return labels.baseline_scores(lines_df, month, threshold).drop("is_newcomer")


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_LABEL_MONTH,
    last: str = TRAINING_MONTH,
) -> DataFrame:
    """Backtest the baseline forecast and return its monthly AUC as a benchmark for trained models."""
    backtest = backtest_baseline(
        read_table(spark, data_dir, "order_lines"), first, last
    )
    return backtest.monthly_auc.withColumnRenamed("scored", "customers")
