"""Queries on raw CSV order exports: ingestion, rejected records and baseline scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.plans.ingest import ingest_exports, score_exports
from spendcast.sources.order_exports import select_rejected_records, parse_export_lines
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import new_folder


def ingest_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, quarantine invalid records and return the valid ones as a typed table."""
    return ingest_exports(
        read_table(spark, data_dir, "order_csv"), new_folder(spark, "ingest")
    ).orders


def order_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records, each with its first validation failure."""
    return select_rejected_records(
        parse_export_lines(read_table(spark, data_dir, "order_csv"))
    )


def csv_to_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write baseline scores for the customers in the exports to CSV and read them back."""
    return score_exports(
        read_table(spark, data_dir, "order_csv"), new_folder(spark, "export-scores")
    ).scores
