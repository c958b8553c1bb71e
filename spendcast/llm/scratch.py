"""Helpers for materializing intermediate tables and checking table size before a broadcast."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spendcast.sources.workspace import materialize, temporary_table

BROADCAST_SETTING = "spark.spendcast.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_FIXED_ROW_BYTES = 96
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace(ExitStack):
    """Context manager for temporary Parquet tables in the shared checkpoint directory, which are deleted on exit."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` for reuse within the `with` block."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return self.enter_context(temporary_table(df, label))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory until the application ends, so a returned DataFrame can read it."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the threshold.

    `payload_bytes` is the size of a row's strings and arrays. Larger tables use a sort-merge join, where adaptive
    query execution can split skewed partitions because a materialized table has no existing partitioning.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = (
        df.agg(F.sum(F.lit(_FIXED_ROW_BYTES).cast("long") + payload_bytes)).first()[0]
        or 0
    )
    return F.broadcast(df) if estimated_bytes <= threshold else df.hint("merge")


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as an operator's templates, from a literal embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, since the files aren't needed once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
