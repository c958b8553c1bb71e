"""Streaming aggregations of order lines into labels, baseline scores, month-end totals and customer profiles."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.defaults import FORECAST_MONTH, SPEND_THRESHOLD
from spendcast.features.catalog import LOG_ORDER
from spendcast.features.snapshots import with_time_columns
from spendcast.functions.calendar import first_of_month, year_month
from spendcast.functions.numbers import net_sum
from spendcast.operators.labels import baseline_scores, customer_lines, spend_label
from spendcast.operators.profiles import Spec, profile
from spendcast.streaming.base import AVAILABLE_NOW, AggregateJob, Trigger

SPEND_SPEC: Spec = {
    "total": ("mean", "max", "min", "sum", "count", "std", "skew", "signed_range"),
    "order_ts": ("first", "last"),
}


@dataclass(frozen=True)
class BaselineScores(AggregateJob):
    """Maintains each known customer's label and baseline score. Late data can retroactively make a customer known."""

    month: str = FORECAST_MONTH
    threshold: float = SPEND_THRESHOLD

    def _plan(self, stream: DataFrame) -> DataFrame:
        return baseline_scores(stream, self.month, self.threshold).drop(
            "year_month", "is_newcomer"
        )


@dataclass(frozen=True)
class CustomerProfiles(AggregateJob):
    """Maintains per-customer statistics over all lines with an order date. The spec's statistics must be mergeable."""

    spec: Spec = field(default_factory=lambda: SPEND_SPEC)

    def _plan(self, stream: DataFrame) -> DataFrame:
        return profile(
            with_time_columns(customer_lines(stream)), self.keys, self.spec, LOG_ORDER
        )


@dataclass(frozen=True)
class MonthClose(AggregateJob):
    """Tracks spend as of month-end close, late-arriving spend and the final label based on both.

    A month closes `grace_hours` after it ends. Lateness is determined by each line's `loaded_at` rather than
    processing time, so a replay gives the same result as the live run.
    """

    keys = ("customer_id", "year_month")

    grace_hours: int = 72
    threshold: float = SPEND_THRESHOLD

    def start(
        self, stream: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start the monthly aggregation and a second query that appends late-arriving lines to a side table."""
        late_writer = (
            customer_lines(stream)
            .filter(self._is_late())
            .writeStream.format("parquet")
            .trigger(**trigger)
        )
        late_writer = late_writer.option(
            "checkpointLocation", f"{self.folder}/late_checkpoint"
        )
        return [
            *super().start(stream, trigger),
            late_writer.start(f"{self.folder}/late_lines"),
        ]

    def late_lines(self) -> DataFrame:
        """Return the order lines that were loaded after their month had closed."""
        return self.spark.read.parquet(f"{self.folder}/late_lines")

    def _is_late(self) -> Column:
        month_end = F.add_months(first_of_month("order_date"), 1).cast("timestamp_ntz")
        return F.col("loaded_at") >= month_end + F.make_dt_interval(
            hours=F.lit(self.grace_hours)
        )

    def _plan(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("is_late")
        closed_total = F.col("closed_total")
        return (
            customer_lines(stream)
            .withColumn("is_late", self._is_late())
            .groupBy("customer_id", first_of_month("order_date").alias("year_month"))
            .agg(
                net_sum(F.when(~is_late, F.col("total"))).alias("closed_total"),
                F.count_if(is_late).alias("late_lines"),
                net_sum(F.when(is_late, F.col("total"))).alias("late_total"),
            )
            .withColumns(
                {
                    "year_month": year_month("year_month"),
                    "label": spend_label(closed_total, self.threshold),
                    "final_label": spend_label(
                        closed_total + F.col("late_total"), self.threshold
                    ),
                }
            )
        )
