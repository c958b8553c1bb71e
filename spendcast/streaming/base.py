"""Base classes for streaming jobs with checkpointed, idempotent sinks, and a helper to replay stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.sources.load_tables import LOAD_COLUMN, LoadTable
from spendcast.sources.workspace import new_folder

Trigger = Mapping[str, str | bool]

AVAILABLE_NOW: Trigger = {"availableNow": True}
REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`.

    Each micro-batch is written with its batch ID as the load number. Spark retries an interrupted batch on
    restart and load writes are idempotent, which gives exactly-once semantics.
    """

    spark: SparkSession
    folder: str

    def start(
        self, stream: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start or resume the job's queries. By default they process all available data and then stop."""
        writer = (
            self._plan(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        ]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    @abstractmethod
    def _plan(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `_plan`'s output."""


@dataclass(frozen=True)
class AggregateJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table.

    Spark pre-aggregates each partition, so a hot key adds one row per partition to the shuffle. There is no
    watermark, because late data must never be dropped.
    """

    keys = ("customer_id",)

    @property
    def _table(self) -> LoadTable:
        return LoadTable(self.spark, f"{self.folder}/current", self.keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop(LOAD_COLUMN)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if not self._table.write(batch_id, batch):
            # Consume the batch even though it is already written; otherwise Spark won't commit its state.
            batch.write.format("noop").mode("append").save()


def replay(
    df: DataFrame, order_by: str, job: StreamJob, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill a new job from a stored table, and return the job's result.

    Rows are appended to a staging folder in ascending ranges of `order_by`, a non-null numeric column. After
    each range, the job resumes from its checkpoint and processes the new files.
    """
    spark = df.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(order_by, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    staging_dir = new_folder(spark, "inbox")
    for lower, upper in pairwise([None, *sorted(set(boundaries or ())), None]):
        batch = df if lower is None else df.filter(F.col(order_by) > lower)
        batch = batch if upper is None else batch.filter(F.col(order_by) <= upper)
        batch.write.mode("append").parquet(staging_dir)
        for query in job.start(spark.readStream.schema(df.schema).parquet(staging_dir)):
            query.awaitTermination()
    return job.read()
