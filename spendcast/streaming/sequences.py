"""Running aggregates over a stream of order lines whose batches arrive in ascending `row_seq` order.

A per-key stateful operator would send all of a hot customer's lines in a batch to a single task. To avoid this
skew, these jobs apply block-wise window functions to each batch and store each key's latest state in a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.features.snapshots import with_time_columns
from spendcast.functions.calendar import year_month
from spendcast.functions.numbers import decimal_lit
from spendcast.operators.labels import customer_lines
from spendcast.operators.sequences import Step
from spendcast.plans.refresh import EnrichedLog, SequenceState
from spendcast.sources.load_tables import LOAD_COLUMN, LoadTable
from spendcast.streaming.base import StreamJob

CUSTOMER_STEPS = (
    Step("running_total", ("customer_id",), "total", "sum"),
    Step("max_total", ("customer_id",), "total", "max"),
    Step("min_total", ("customer_id",), "total", "min"),
    Step("total_diff", ("customer_id",), "total", "diff"),
    Step("order_ts_diff", ("customer_id",), "order_ts", "diff"),
)

_CUSTOMER_MONTH = ("customer_id", "year_month")


@dataclass(frozen=True)
class CustomerSequences(StreamJob):
    """Enriches each customer order line exactly once with the running aggregates and differences in `steps`."""

    steps: Sequence[Step] = CUSTOMER_STEPS

    def read(self) -> DataFrame:
        """Return all order lines enriched so far."""
        return EnrichedLog(self.spark, self.folder, self.steps).read().drop(LOAD_COLUMN)

    def _plan(self, stream: DataFrame) -> DataFrame:
        input_columns = (
            name for step in self.steps for name in (*step.keys, step.column)
        )
        lines = with_time_columns(stream.filter(F.col("customer_id").isNotNull()))
        return lines.select(*dict.fromkeys(["row_seq", "customer_id", *input_columns]))

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        EnrichedLog(batch.sparkSession, self.folder, self.steps).apply(batch_id, batch)


@dataclass(frozen=True)
class ThresholdCrossings(StreamJob):
    """Emits one alert per customer and month, on the first line where running net spend exceeds the threshold.

    A later refund does not retract the alert, and crossing the threshold again does not emit another.
    """

    threshold: float = SPEND_THRESHOLD

    @property
    def _alerts(self) -> LoadTable:
        return LoadTable(
            self.spark,
            f"{self.folder}/alerts",
            _CUSTOMER_MONTH,
            bucket_by=("year_month",),
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read().drop(LOAD_COLUMN)

    def _plan(self, stream: DataFrame) -> DataFrame:
        lines = customer_lines(stream).filter(F.col("total").isNotNull())
        month = year_month("order_date").alias("year_month")
        return lines.select("customer_id", month, "row_seq", "order_date", "total")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        state = SequenceState(
            self.spark,
            self.folder,
            [Step("running_total", _CUSTOMER_MONTH, "total", "sum")],
        )
        crossings = (
            state.advance(batch_id, batch)
            .filter(F.col("running_total") > decimal_lit(self.threshold))
            .groupBy(*_CUSTOMER_MONTH)
            .agg(
                *(
                    F.min_by(name, "row_seq").alias(name)
                    for name in ("row_seq", "order_date", "running_total")
                )
            )
        )
        existing_alerts = self._alerts.read_before(
            batch_id, batch.select(*_CUSTOMER_MONTH).distinct()
        )
        if existing_alerts is not None:
            crossings = crossings.join(
                existing_alerts, list(_CUSTOMER_MONTH), "left_anti"
            )
        self._alerts.write(batch_id, crossings)
