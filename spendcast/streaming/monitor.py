"""Streaming evaluation metrics for model runs, updated as predictions arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.defaults import DECISION_THRESHOLD
from spendcast.operators.metrics import confusion_counts, with_rates
from spendcast.operators.scores import deduplicate_scores, with_labels
from spendcast.sources.load_tables import LoadTable
from spendcast.streaming.base import StreamJob

_RUN_CUSTOMER = ["run_id", "customer_id"]
_COUNT_COLUMNS = ("left_out", "tp", "fp", "fn", "tn")


@dataclass(frozen=True)
class ScoreMonitor(StreamJob):
    """Tracks each run's confusion counts, precision, recall and F1 against a static `labels` table.

    Predictions are deduplicated within and across batches. Duplicates are combined map-side before the shuffle,
    unlike in Spark's streaming deduplication, which sends every duplicate of a row to the same task.
    """

    labels: DataFrame
    threshold: float = DECISION_THRESHOLD

    @property
    def _tallies(self) -> LoadTable:
        return LoadTable(self.spark, f"{self.folder}/tallies")

    def read(self) -> DataFrame:
        """Return one row of metrics per run; `left_out` counts customers that lack a valid score or a 0/1 label."""
        return with_rates(
            self._tallies.read()
            .groupBy("run_id")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_RUN_CUSTOMER, "probability")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        predictions = LoadTable(
            self.spark, f"{self.folder}/predictions", bucket_by=("run_id",)
        )
        scores = deduplicate_scores(batch)
        existing = predictions.read_before(batch_id, batch.select("run_id").distinct())
        predictions.write(
            batch_id,
            (
                scores
                if existing is None
                else scores.join(existing, _RUN_CUSTOMER, "left_anti")
            ),
        )

        labeled_scores = with_labels(
            predictions.read_load(batch_id), self.labels, "left"
        )
        excluded = F.count_if(F.isnull("probability") | F.isnull("label")).alias(
            "left_out"
        )
        self._tallies.write(
            batch_id,
            labeled_scores.groupBy("run_id").agg(
                excluded, *confusion_counts(self.threshold)
            ),
        )
