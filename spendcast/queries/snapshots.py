"""Queries for customer feature snapshots as of a cutoff date, and reports on those features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.defaults import FORECAST_MONTH, TRAINING_MONTH
from spendcast.features import reports, snapshots
from spendcast.features.catalog import EXTRA_SPEC, FEATURES
from spendcast.functions.calendar import shift_month
from spendcast.operators.preprocessing import preprocess
from spendcast.plans import training_data
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import materialize


def customer_features(
    spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Compute the 157 features for each known customer as of the start of the month, leaving missing values null."""
    return snapshots.customer_features(
        read_table(spark, data_dir, "order_lines"), [month]
    ).drop("year_month")


def leak_free_customer_features(
    spark: SparkSession, data_dir: str, month: str = TRAINING_MONTH
) -> DataFrame:
    """Filter to the cutoff before computing the 157 features, so late-arriving lines cannot leak future data."""
    return snapshots.leak_free_features(
        read_table(spark, data_dir, "order_lines"), month
    ).drop("year_month")


def extra_spec_features(
    spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Compute the 29 customer features not included in the default spec."""
    lines_df = read_table(spark, data_dir, "order_lines")
    return snapshots.customer_features(
        lines_df, [month], snapshots.FeatureSet(EXTRA_SPEC)
    ).drop("year_month")


def train_test_snapshots(
    spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Return the train and test snapshots as one wide labelled table, with missing feature values filled with 0."""
    labelled_df = snapshots.labelled_snapshots(
        read_table(spark, data_dir, "order_lines"), _train_test_months(month)
    )
    return preprocess(labelled_df.drop("total"), FEATURES).rows


def feature_vectors(
    spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Assemble each customer's features into a dense array for model input, for the train and test snapshots."""
    return training_data.feature_vectors(
        read_table(spark, data_dir, "order_lines"), _train_test_months(month)
    ).drop("total")


def snapshot_feature_summary(
    spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Summarize each feature's missing values, range, mean and median per snapshot to detect drift before training."""
    months = _train_test_months(month)
    features_df = snapshots.customer_features(
        read_table(spark, data_dir, "order_lines"), months
    )
    return reports.summarize_features(features_df, months, FEATURES)


def feature_auc_screen(
    spark: SparkSession, data_dir: str, month: str = TRAINING_MONTH
) -> DataFrame:
    """Compute each feature's univariate AUC against the month's high-spend label."""
    snapshot_df = snapshots.labelled_snapshots(
        read_table(spark, data_dir, "order_lines"), [month]
    )
    return reports.feature_auc(materialize(snapshot_df, "snapshot"), FEATURES)


def _train_test_months(month: str) -> list[str]:
    return [shift_month(month, -1), month]
