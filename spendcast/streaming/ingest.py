"""Streaming ingestion of CSV order exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numbers import net_sum
from spendcast.sources.load_tables import LOAD_COLUMN, LoadTable
from spendcast.sources.order_exports import (
    select_rejected_records,
    select_valid_records,
    parse_export_lines,
)
from spendcast.sources.workspace import cached
from spendcast.streaming.base import StreamJob

_STATUS_COUNTS = {"skipped": "skipped", "loaded": "good", "rejected": "bad"}


def watch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export files arriving in a folder as a stream of `file_name` and `raw_line`."""
    return spark.readStream.text(folder).select(
        "_metadata.file_name", F.col("value").alias("raw_line")
    )


@dataclass(frozen=True)
class ExportIngest(StreamJob):
    """Appends valid records to a typed table, quarantines rejected records and tracks counts per file."""

    def orders(self) -> DataFrame:
        """Return the typed records ingested so far."""
        return self._table("orders").read().drop(LOAD_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return the records rejected so far, with their raw text and first validation error."""
        return self._table("quarantine").read().drop(LOAD_COLUMN)

    def read(self) -> DataFrame:
        """Return each file's `skipped`, `loaded` and `rejected` line counts and the `total` of its loaded lines."""
        counts = (F.sum(name).alias(name) for name in _STATUS_COUNTS)
        return (
            self._table("tallies")
            .read()
            .groupBy("file_name")
            .agg(*counts, net_sum("total").alias("total"))
        )

    def _table(self, name: str) -> LoadTable:
        return LoadTable(self.spark, f"{self.folder}/{name}")

    def _plan(self, stream: DataFrame) -> DataFrame:
        return parse_export_lines(stream)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            F.count_if(F.col("status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        )
        loaded_total = net_sum(F.when(F.col("status") == "good", F.col("total"))).alias(
            "total"
        )
        with cached(batch):
            self._table("orders").write(batch_id, select_valid_records(batch))
            self._table("quarantine").write(batch_id, select_rejected_records(batch))
            self._table("tallies").write(
                batch_id, batch.groupBy("file_name").agg(*counts, loaded_total)
            )
