"""Evaluate stored predictions against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.metrics import roc_auc
from spendcast.operators.scores import deduplicate_scores, with_labels
from spendcast.sources.csv_files import csv_columns, read_csv
from spendcast.sources.workspace import materialize

DEFAULT_RUN_ID = 0


def evaluate_runs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each run's exact `auc` and its `scored`, `positives` and `left_out` customer counts.

    Customers without a valid probability or a 0/1 label are counted only in `left_out`.
    """
    labelled_scores = materialize(
        with_labels(deduplicate_scores(scores), labels, "left").drop("customer_id"),
        "paired-scores",
    )
    return (
        labelled_scores.groupBy("run_id")
        .agg(F.count_if(F.isnull("probability") | F.isnull("label")).alias("left_out"))
        .join(roc_auc(labelled_scores, ["run_id"]), "run_id", "left")
        .fillna(0, ["scored", "positives"])
        .select("run_id", "scored", "positives", "left_out", "auc")
    )


def evaluate_folders(
    spark: SparkSession, label_dir: str, prediction_dir: str
) -> DataFrame:
    """Run `evaluate_runs` on CSV files, selecting columns by header name.

    The run ID comes from a `run_id` column or `run_id=<n>` partition directories, and defaults to 0.
    Predictions are joined to labels on `customer_id`. If there is no `run_id` and either side lacks the join key,
    rows are joined by position instead, and the row counts must match.
    """
    prediction_columns = csv_columns(spark, prediction_dir)
    run_id_schema = {"run_id": "bigint"} if "run_id" in prediction_columns else {}
    if run_id_schema or (
        "customer_id" in prediction_columns
        and "customer_id" in csv_columns(spark, label_dir)
    ):
        labels = read_csv(spark, label_dir, {"customer_id": "bigint", "label": "int"})
        scores = read_csv(
            spark,
            prediction_dir,
            {**run_id_schema, "customer_id": "bigint", "probability": "double"},
        )
    else:
        labels = read_csv(spark, label_dir, {"label": "int"}, position="customer_id")
        scores = read_csv(
            spark, prediction_dir, {"probability": "double"}, position="customer_id"
        )
        if labels.count() != scores.count():
            raise ValueError(
                "without customer ids, labels and predictions must have equally many rows"
            )
    return evaluate_runs(
        (
            scores
            if run_id_schema
            else scores.withColumn("run_id", F.lit(DEFAULT_RUN_ID).cast("bigint"))
        ),
        labels,
    )
