"""Lookups against tables that may grow with the data. Sizes are checked rather than assumed to be small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.blocks import sample_blocks
from spendcast.sources.workspace import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per join key."""

    table: DataFrame
    is_small: bool
    is_empty: bool = False

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to `rows`, broadcasting it if it is small and salting hot keys otherwise."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how)


def prepare_lookup(df: DataFrame, purpose: str) -> Lookup:
    """Materialize a lookup table ahead of a join and check whether it is small enough to broadcast."""
    materialized_df = materialize(df, purpose)
    head = materialized_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return Lookup(materialized_df, is_small=False)
    return Lookup(
        df.sparkSession.createDataFrame(head, df.schema),
        is_small=True,
        is_empty=head.num_rows == 0,
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a lookup table of any size, salting hot keys. Supports inner, left, semi and anti joins.

    Rows with a hot key, including null, are salted by their source partition ID, and only the lookup rows for
    those keys are replicated. Adaptive query execution alone isn't enough here: it doesn't split a skewed join
    when an aggregation on the same keys comes directly before or after it.
    """
    # Cast the join keys to a common type first, since an int and an equal bigint hash differently.
    key_schema = rows.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(*(F.col(key).cast(key_schema[key].dataType) for key in keys))
    hash_cols = ("_key_hash",)
    blocks = sample_blocks(
        rows.select(key_hash.alias(*hash_cols)), hash_cols, [hash_cols]
    )
    if not blocks.splits(hash_cols):
        return rows.join(lookup_df, list(keys), how)
    num_salts = F.when(blocks.is_hot(hash_cols), blocks.count).otherwise(1)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(*hash_cols, key_hash)
            .withColumn("_salt", salt)
            .drop(*hash_cols)
        )

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        add_salt(rows, F.spark_partition_id() % num_salts)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def collect_distinct_values(df: DataFrame, column: str, most: int) -> list[Any]:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as run IDs.

    Raises `ValueError` if there are more than `most` values; the result is never truncated.
    """
    values = [
        row[0]
        for row in df.select(column).dropna().distinct().limit(most + 1).collect()
    ]
    if len(values) > most:
        raise ValueError(f"{column} has more than {most} distinct values")
    return sorted(values)
