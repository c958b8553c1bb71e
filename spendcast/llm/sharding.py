"""Shard assignment using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key maps to the first virtual node clockwise from its hash and
overflows clockwise if that shard is full. All keys in an arc share the same probe sequence, so overflow can be
planned from per-arc row counts, and a row's rank within its arc then determines its shard and slot.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.names import quoted
from spendcast.operators.sequences import with_row_number
from spendcast.sources.tables import create_small_table

# Caps the size of the collected counts and the broadcast plan, regardless of the row count.
MAX_POINTS = 1 << 20


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of sorted 64-bit points and their owning shards. Arc i ends at point i."""

    points: np.ndarray
    owners: Sequence[int]

    @classmethod
    def build(cls, num_shards: int, virtual_nodes: int) -> HashRing:
        """Build the ring. A shard's points depend only on its id, so adding a shard moves no existing points."""
        if (
            min(num_shards, virtual_nodes) < 1
            or num_shards * virtual_nodes > MAX_POINTS
        ):
            raise ValueError(
                f"shards times virtual nodes must be between 1 and {MAX_POINTS}"
            )
        nodes = sorted(
            (_hash_virtual_node(shard, node), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        return cls(
            np.array([point for point, _ in nodes]), [shard for _, shard in nodes]
        )

    def arc(self, key_hash: Column) -> Column:
        """Return the index of the arc that contains a 64-bit hash."""

        def find_arcs(hashes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(self.points, hashes.to_numpy()) % len(self.points),
                pa.int32(),
            )

        return F.arrow_udf(find_arcs, "int")(key_hash)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's contiguous 0-based index within its shard.

    Without `slack`, shard sizes differ by at most one row. With it, a shard holds up to `1 + slack` times the mean,
    and fewer rows are reassigned when rows or shards are added. Null and duplicate keys hash and overflow like any
    other key; ties are broken by a row hash, and identical rows get consecutive positions. The result is independent
    of the input partitioning, and empty input returns no rows. Keys are counted in a separate pass before the single
    shuffle, so materialize the input first if it is expensive to compute.
    """
    if slack < 0:
        raise ValueError("the slack cannot be negative")
    ring = HashRing.build(num_shards, virtual_nodes)
    key_hash = F.xxhash64(quoted(key))
    hashable_cols = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    payload_cols = [
        quoted(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    hashed_df = df.select(
        F.struct(*payload_cols).alias("row"),
        key_hash.alias("position"),
        F.xxhash64(*hashable_cols).alias("tie"),
        ring.arc(key_hash).alias("arc"),
    )

    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    assignments = plan_overflow(
        ring.owners,
        arc_counts,
        compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    plan = create_small_table(
        df.sparkSession,
        assignments,
        "arc int, skipped long, taken long, shard int, first_slot long",
    )

    offset = F.col("rank") - 1 - F.col("skipped")
    return (
        with_row_number(hashed_df, "rank", ["position", "tie"], ("arc",))
        .join(F.broadcast(plan), "arc")
        .filter((offset >= 0) & (offset < F.col("taken")))
        .select("row.*", "shard", (F.col("first_slot") + offset).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def plan_overflow(
    owners: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> list[tuple[int, int, int, int, int]]:
    """Return assignments `(arc, offset in arc, row count, shard, first slot)`. Each drains an arc or fills a shard.

    Every arc probes its own point before any probes the next, so overflow never displaces a row from its primary shard.
    """
    loads, assignments = [0] * len(capacities), []
    pending = [(arc, 0) for arc in sorted(arc_counts)]
    probe_distance = 0
    while pending:
        overflow = []
        for arc, offset in pending:
            shard = owners[(arc + probe_distance) % len(owners)]
            num_rows = min(arc_counts[arc] - offset, capacities[shard] - loads[shard])
            if num_rows:
                assignments.append((arc, offset, num_rows, shard, loads[shard]))
                loads[shard] += num_rows
            if offset + num_rows < arc_counts[arc]:
                overflow.append((arc, offset + num_rows))
        pending = overflow
        probe_distance = probe_distance + 1
    return assignments


def _hash_virtual_node(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
    )
