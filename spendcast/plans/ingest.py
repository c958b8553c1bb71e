"""Ingest raw CSV order exports, or compute baseline scores directly from them."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.defaults import FORECAST_MONTH, SPEND_THRESHOLD
from spendcast.operators.labels import baseline_scores
from spendcast.sources.csv_files import write_csv
from spendcast.sources.order_exports import (
    select_rejected_records,
    select_valid_records,
    parse_export_lines,
)
from spendcast.sources.workspace import temporary_table

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The typed orders and quarantined records, read back from storage."""

    orders: DataFrame
    quarantine: DataFrame


class ExportScores(NamedTuple):
    """The scores read back from storage, and the number of rejected records."""

    scores: DataFrame
    bad_record_count: int


def ingest_exports(raw_lines: DataFrame, output_dir: str) -> IngestResult:
    """Parse the output of `read_export_lines` and overwrite `<output_dir>/records` with the result.

    Both partitions are written in a single pass: `status=good` holds typed orders and `status=bad` holds
    quarantined records. Raw text is retained only for quarantined records.
    """
    path = f"{output_dir}/records"
    parsed = parse_export_lines(raw_lines)
    records = parsed.filter(F.col("status") != "skipped").withColumn(
        "raw_line", F.when(F.col("status") == "bad", F.col("raw_line"))
    )
    records.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("status").parquet(path)
    stored_records = raw_lines.sparkSession.read.schema(records.schema).parquet(path)
    return IngestResult(
        select_valid_records(stored_records), select_rejected_records(stored_records)
    )


def score_exports(
    raw_lines: DataFrame,
    output_dir: str,
    month: str = FORECAST_MONTH,
    threshold: float = SPEND_THRESHOLD,
) -> ExportScores:
    """Compute baseline scores from raw exports and write them to `<output_dir>/scores`, sorted by `customer_id`."""
    projected = parse_export_lines(raw_lines).select(
        "status", "customer_id", "order_date", "total"
    )
    with temporary_table(projected, "parsed-exports") as parsed:
        bad_record_count = select_rejected_records(parsed).count()
        log.info("%d bad records were left out", bad_record_count)
        scores = baseline_scores(select_valid_records(parsed), month, threshold)
        scores = scores.select("customer_id", "previous_total", "probability")
        return ExportScores(
            write_csv(scores, output_dir, "scores", ["customer_id"]), bad_record_count
        )
