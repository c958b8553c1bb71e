"""Incremental Parquet tables written as numbered loads, for idempotent, restartable jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.sources.folders import glob_paths

LOAD_COLUMN = "load_no"

BUCKETS_SETTING = "spark.spendcast.keyBuckets"
DEFAULT_BUCKETS = 256

_BUCKET = "key_bucket"


class _Folder(NamedTuple):
    load: int
    is_snapshot: bool
    buckets: int
    path: str


@dataclass(frozen=True)
class LoadTable:
    """A Parquet table with one folder per load. A load is committed once Spark writes its `_SUCCESS` marker.

    Files are never overwritten or deleted, so an interrupted write leaves the previous version readable and
    retrying a committed load is a no-op. Without `keys`, loads are appended. With `keys`, they are upserted:
    reads return each key's row from the latest load that contains it.

    A table with `keys` or `bucket_by` is compacted into a snapshot after every `snapshot_every` loads, partitioned by
    a hash of `bucket_by` (by default the keys). A read that filters on those columns uses partition pruning,
    scanning only the matching snapshot partitions and the loads written since.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    snapshot_every: int = 16
    bucket_by: tuple[str, ...] = ()

    def loads(self) -> list[int]:
        """Return all committed load numbers in ascending order."""
        return sorted({folder.load for folder in self._newest_first()})

    def latest(self) -> int | None:
        """Return the highest committed load number, or None if there are no committed loads."""
        return next((folder.load for folder in self._newest_first()), None)

    def has(self, load_no: int) -> bool:
        """Return whether the load is committed."""
        return any(
            folder.load == load_no and self._is_complete(folder)
            for folder in self._listed()
        )

    def write(self, load_no: int, df: DataFrame) -> bool:
        """Write `df` as load `load_no`. Skip the write and return False if that load is already committed."""
        if load_no < 0:
            raise ValueError(f"load numbers start at 0, got {load_no}")
        if self.has(load_no):
            return False
        self._write_folder(
            load_no, "load", df.withColumn(LOAD_COLUMN, F.lit(load_no).cast("bigint"))
        )
        if (self.keys or self.bucket_by) and len(
            folders := self._current_folders()
        ) > self.snapshot_every:
            self._write_snapshot(folders)
        return True

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, with `load_no` identifying the load that wrote each one.

        If `filter_df` is given, the table is filtered by a left semi join on all columns of `filter_df`.
        """
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"{self.path} holds no complete load")
        return self._merge(folders, filter_df)

    def read_load(self, load_no: int) -> DataFrame:
        """Return the rows written by a single load."""
        attempts = (
            folder
            for folder in self._listed()
            if folder.load == load_no and not folder.is_snapshot
        )
        return self._merge([next(filter(self._is_complete, attempts))]).drop(
            LOAD_COLUMN
        )

    def read_before(
        self, load_no: int, filter_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table as it was before a load, without the `load_no` column, or None for the first load."""
        folders = self._current_folders(before=load_no)
        return self._merge(folders, filter_df).drop(LOAD_COLUMN) if folders else None

    def _write_snapshot(self, folders: list[_Folder]) -> None:
        df = self._merge(folders)
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        if self._scan(folders).isEmpty():
            # An empty partitioned write produces no data files, so the schema would be lost.
            self._write_folder(folders[-1].load, "snapshot", df)
        else:
            bucketed = df.withColumn(_BUCKET, self._bucket(df, num_buckets)).hint(
                "rebalance", _BUCKET
            )
            self._write_folder(folders[-1].load, "snapshot", bucketed, num_buckets)

    def _write_folder(
        self, load_no: int, kind: str, df: DataFrame, num_buckets: int = 0
    ) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        path = f"{self.path}/{kind}-{load_no:012d}-{uuid.uuid4().hex[:8]}"
        if num_buckets:
            writer.parquet(f"{path}-{num_buckets}", partitionBy=_BUCKET)
        else:
            writer.parquet(path)

    def _bucket(self, df: DataFrame, num_buckets: int) -> Column:
        hash_columns = (
            F.col(name).cast(df.schema[name].dataType)
            for name in self.bucket_by or self.keys
        )
        return F.pmod(F.xxhash64(*hash_columns), F.lit(num_buckets)).cast("int")

    def _listed(self) -> Iterator[_Folder]:
        for path in glob_paths(self.spark, f"{self.path}/{{load,snapshot}}-*"):
            kind, load_no, _, *bucket_suffix = path.rpartition("/")[2].split("-")
            yield _Folder(int(load_no), kind == "snapshot", int(*bucket_suffix), path)

    def _is_complete(self, folder: _Folder) -> bool:
        return bool(glob_paths(self.spark, f"{folder.path}/_SUCCESS"))

    def _newest_first(self) -> Iterator[_Folder]:
        """Yield committed folders, newest first, checking `_SUCCESS` markers lazily."""
        previous_key = None
        for folder in sorted(self._listed(), reverse=True):
            if folder[:2] != previous_key and self._is_complete(folder):
                previous_key = folder[:2]
                yield folder

    def _current_folders(self, before: int | None = None) -> list[_Folder]:
        folders = []
        for folder in self._newest_first():
            if before is None or folder.load < before:
                folders.append(folder)
                if folder.is_snapshot:
                    break
        return folders[::-1]

    def _scan(
        self, folders: list[_Folder], filter_df: DataFrame | None = None
    ) -> DataFrame:
        unbucketed_paths = [folder.path for folder in folders if not folder.buckets]
        dfs = [self.spark.read.parquet(*unbucketed_paths)] if unbucketed_paths else []
        if num_buckets := folders[0].buckets:
            snapshot = self.spark.read.parquet(folders[0].path)
            if filter_df is not None and set(self.bucket_by or self.keys) <= set(
                filter_df.columns
            ):
                bucket_ids = [
                    row[0]
                    for row in filter_df.select(self._bucket(snapshot, num_buckets))
                    .distinct()
                    .collect()
                ]
                snapshot = snapshot.filter(F.col(_BUCKET).isin(bucket_ids))
            dfs.append(snapshot.drop(_BUCKET))
        return reduce(DataFrame.unionByName, dfs)

    def _merge(
        self, folders: list[_Folder], filter_df: DataFrame | None = None
    ) -> DataFrame:
        stored = self._scan(folders, filter_df)
        df = (
            stored
            if filter_df is None
            else stored.join(filter_df, filter_df.columns, "left_semi")
        )
        if self.keys and len(folders) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc(LOAD_COLUMN))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                F.col("_age") == 1
            )
        return df.select(*stored.columns)
