"""Order-preserving salting for window functions over hot keys.

A window sends all rows for a key to one task. To distribute a hot key, the sort order is split into ranges (blocks)
of roughly equal size, and the window is partitioned by key and block. Block boundaries and hot keys are estimated
from a bounded sample. The sample only affects load balancing: results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

Keys = tuple[str, ...]

BLOCK = "_block"

GROUP_ROWS_SETTING = "spark.spendcast.groupRows"
DEFAULT_GROUP_ROWS = 65_536

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 16_384
MIN_BLOCK_ROWS = 512
SAMPLES_PER_BLOCK = 32

# A task can sort this many rows of a few hundred bytes each without spilling.
TASK_ROWS = 524_288

# Boundaries are serialized as JSON so thousands fit in one literal; these formats preserve microseconds.
_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def group_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a group is processed by a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class Blocks:
    """Ascending block boundaries (`cuts`), each a JSON object of the `order_by` columns, and the hot key hashes."""

    order_by: Sequence[str]
    cuts: Sequence[str] = ()
    hot_hashes: Mapping[Keys, Sequence[int]] = field(default_factory=dict)

    @property
    def count(self) -> int:
        """The number of blocks."""
        return len(self.cuts) + 1

    def splits(self, keys: Keys) -> bool:
        """Return whether any group for these keys is salted across blocks."""
        return bool(self.hot_hashes.get(keys))

    def is_hot(self, keys: Keys) -> Column:
        """Return a predicate matching rows with a hot key. A hash collision only salts one extra group."""
        return _key_hash(keys).isin(list(self.hot_hashes.get(keys, ())))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Set the `BLOCK` column to each row's block ID. IDs increase with the sort order.

        Uses a binary search with one projection per level to stay within Spark's generated code.
        """
        sort_key = F.struct(*self.order_by)
        boundaries_type = ArrayType(df.select(*self.order_by).schema)
        df = df.withColumn(BLOCK, F.lit(0))
        for height in reversed(range(len(self.cuts).bit_length())):
            level_boundaries = self.cuts[2**height - 1 :: 2 ** (height + 1)]
            boundary = F.get(
                F.from_json(
                    F.lit(f"[{','.join(level_boundaries)}]"),
                    boundaries_type,
                    _JSON_TIMES,
                ),
                BLOCK,
            )
            df = df.withColumn(
                BLOCK, 2 * F.col(BLOCK) + F.when(sort_key >= boundary, 1).otherwise(0)
            )
        return df

    def salted(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Set the `BLOCK` column to the block ID for rows with a hot key, and to 0 for all others."""
        if not self.splits(keys):
            return df.withColumn(BLOCK, F.lit(0))
        return self.numbered(df).withColumn(
            BLOCK, F.when(self.is_hot(keys), F.col(BLOCK)).otherwise(0)
        )


def repartition_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition by `key`, exceeding the session's shuffle partition count if sorting `rows` rows would spill."""
    min_partitions = -(-rows // TASK_ROWS)
    if min_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(key)
    return df.repartition(min_partitions, key)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that saturates the cluster and respects `TASK_ROWS`, or 1 within the group row limit."""
    if rows <= group_row_limit(spark):
        return 1
    return min(
        rows, max(2 * spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    )


def plan_task_blocks(df: DataFrame, order_by: Sequence[str]) -> Blocks:
    """Split the sort order into one block per task. A table within the group row limit gets a single block."""
    row_count = df.count()
    block_count = min(task_count(df.sparkSession, row_count), MAX_BLOCKS)
    if block_count == 1:
        return Blocks(order_by)
    sample = _sorted_sample(
        df, order_by, (), min(1.0, SAMPLES_PER_BLOCK * block_count / row_count)
    )
    return Blocks(order_by, _select_block_boundaries(sample, block_count))


def sample_blocks(
    df: DataFrame, order_by: Sequence[str], key_sets: Sequence[Keys] = ()
) -> Blocks:
    """Split the sort order into blocks and detect the hot keys in each key set.

    A key is hot if its row count exceeds both the block size and the group row limit. The empty key set, `()`, covers
    the whole table and is always hot.
    This counts and samples `df`, so materialize it first if it is expensive to compute.
    """
    row_count = df.count()
    row_limit = group_row_limit(df.sparkSession)
    block_count = _block_count(
        df.sparkSession, row_count // min(row_limit, MIN_BLOCK_ROWS)
    )
    if block_count < 2 or (row_count <= row_limit and () not in key_sets):
        return Blocks(order_by)

    sample = _sorted_sample(
        df, order_by, key_sets, min(1.0, SAMPLES_PER_BLOCK * block_count / row_count)
    )
    hot_threshold = len(sample) * max(1 / block_count, row_limit / row_count)
    hot_hashes = {}
    for index, keys in enumerate(key_sets):
        key_counts = Counter(row.hashes[index] for row in sample)
        hot_hashes[keys] = [
            key_hash
            for key_hash, count in key_counts.items()
            if count >= hot_threshold or not keys
        ]
    return Blocks(order_by, _select_block_boundaries(sample, block_count), hot_hashes)


def _select_block_boundaries(sample: Sequence[Row], block_count: int) -> list[str]:
    return [
        sample[len(sample) * block // block_count].position
        for block in range(1, block_count)
    ]


def _sorted_sample(
    df: DataFrame, order_by: Sequence[str], key_sets: Sequence[Keys], share: float
) -> list[Row]:
    """Collect a sorted sample with each row's sort key (`position`) and key `hashes`.

    `MAX_BLOCKS` bounds the sample size, so a single task can sort it.
    """
    return (
        df.sample(share, seed=0)
        .select(
            F.struct(*order_by).alias("position"),
            F.array(*map(_key_hash, key_sets)).alias("hashes"),
        )
        .repartition(1)
        .sortWithinPartitions("position")
        .select(F.to_json("position", _JSON_TIMES).alias("position"), "hashes")
        .collect()
    )


def _block_count(spark: SparkSession, most: int) -> int:
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(most, BLOCKS_PER_TASK * num_tasks, MAX_BLOCKS)


def _key_hash(keys: Keys) -> Column:
    return F.xxhash64(F.lit(0), *keys)
