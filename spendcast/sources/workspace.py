"""Intermediate tables in shared storage that truncate lineage and survive executor loss.

They are written to a per-application folder under `spark.checkpoint.dir` and deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.folders import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_OWN_FOLDER = f"spendcast-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's workspace."""
    workspace = f"{shared_folder(spark).rstrip('/')}/{_OWN_FOLDER}"
    file_system, hadoop_path = resolve_path(spark, workspace)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{workspace}/{purpose}-{uuid.uuid4().hex[:12]}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a reliable checkpoint directory for MLlib's iterative algorithms, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_folder(spark, "checkpoints"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet and read it back, so that multiple passes do not recompute it."""
    return _write_and_read(df, new_folder(df.sparkSession, purpose))


def materialize_in_buckets(
    df: DataFrame, purpose: str, key: str, buckets: int
) -> DataFrame:
    """Materialize `df` as a bucketed table so joins on `key` don't shuffle it. Each task should hold a single bucket.

    Spark reads bucketing metadata only from the catalog. The catalog entry is dropped immediately; the files remain.
    """
    spark = df.sparkSession
    table_name = f"spendcast_{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, new_folder(spark, purpose))
    path = file_system.makeQualified(hadoop_path).toString()
    df.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_table(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `df` and delete its files when the `with` block exits."""
    folder = new_folder(df.sparkSession, purpose)
    try:
        yield _write_and_read(df, folder, partition_by)
    finally:
        file_system, hadoop_path = resolve_path(df.sparkSession, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(folder, partitionBy=list(partition_by) or None, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
