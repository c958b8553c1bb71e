"""Backfill monthly partitions of the label table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.operators.labels import label_history


def backfill_labels(
    lines: DataFrame,
    months: Sequence[str],
    output_dir: str,
    threshold: float = SPEND_THRESHOLD,
) -> DataFrame:
    """Overwrite only the given months' partitions of `<output_dir>/labels` and return the full table."""
    path = f"{output_dir}/labels"
    labels = label_history(lines, months, threshold)
    labels.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("year_month").parquet(path)
    return (
        lines.sparkSession.read.schema(labels.schema)
        .parquet(path)
        .select(*labels.columns)
    )
