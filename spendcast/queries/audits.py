"""Data quality and leakage checks on the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.defaults import TRAINING_MONTH
from spendcast.operators.audits import audit_cutoff_leakage, audit_log_quality
from spendcast.sources.tables import read_table


def order_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per month that distort labels and sequence features, e.g. nulls, duplicates, out-of-order rows."""
    return audit_log_quality(read_table(spark, data_dir, "order_lines"))


def cutoff_leak_audit(
    spark: SparkSession, data_dir: str, month: str = TRAINING_MONTH
) -> DataFrame:
    """Report, per customer, where late-arriving lines leak post-cutoff purchases into running aggregates."""
    return audit_cutoff_leakage(read_table(spark, data_dir, "order_lines"), month)
