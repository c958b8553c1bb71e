"""Shuffle rows as compressed Arrow IPC payloads (the `parcel` column), each holding rows for one target partition.

With columnar compression, order lines take less than half the space they take in a row-based format.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.operators.blocks import BLOCK

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 48 << 20
BATCH_ROWS = 16_384
PARCELS = f"{BLOCK} int, parcel binary"
ASIDE = -1

# Maximum length of a string that Arrow stores inline in a string view.
_INLINE_BYTES = 12

Task = Callable[..., Iterable[pa.RecordBatch]]


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC, compressing each column and then the whole stream to shrink its headers.

    More tasks mean fewer rows per payload, which increases the relative header overhead.
    """
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
            writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payloads: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more payloads into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
        for payload in payloads
    )
    tables = (
        pa.ipc.open_stream(stream, options=options).read_all() for stream in streams
    )
    return pa.concat_tables(map(_from_string_views, tables))


def wrapped(table: pa.Table) -> pa.RecordBatch:
    """Serialize a non-empty table into a batch with the `PARCELS` schema, one payload per `BLOCK` value."""
    block_ids = table[BLOCK].to_numpy()
    rows = _to_string_views(
        table.drop_columns(BLOCK).take(block_ids.argsort(kind="stable"))
    )
    blocks, sizes = np.unique(block_ids, return_counts=True)
    payloads = [
        serialize_table(rows.slice(end - size, size))
        for end, size in zip(sizes.cumsum(), sizes, strict=True)
    ]
    return pa.record_batch({BLOCK: blocks, "parcel": payloads})


def _to_string_views(table: pa.Table) -> pa.Table:
    """Cast columns of short strings to string views, which inline the data and avoid poorly compressible offsets."""
    for i, (field, column) in enumerate(zip(table.schema, table.columns, strict=True)):
        if (
            field.type == pa.string()
            and 0 < (pc.max(pc.binary_length(column)).as_py() or 0) <= _INLINE_BYTES
        ):
            views = column.combine_chunks().cast(pa.string_view())
            views = pa.Array.from_buffers(
                views.type, len(views), views.buffers()[:2], offset=views.offset
            )
            table = table.set_column(i, field.with_type(views.type), views)
    return table


def _from_string_views(table: pa.Table) -> pa.Table:
    for i, field in enumerate(table.schema):
        if field.type == pa.string_view():
            table = table.set_column(
                i, field.with_type(pa.string()), table.column(i).cast(pa.string())
            )
    return table


def buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly `BUFFER_BYTES` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_blocks(
    dfs: Sequence[DataFrame], count: int, task: Task, schema: StructType | str
) -> DataFrame:
    """Shuffle by `BLOCK` and call `task` on each block with one table per input, or None if that input has no rows.

    Block IDs must be less than `count`, and each block must fit in memory. Blocks with no rows from the first
    input are skipped.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(wrapped, buffer_batches(batches))

    payload_dfs = (
        df.mapInArrow(serialize_batches, PARCELS).withColumn("side", F.lit(i))
        for i, df in enumerate(dfs)
    )
    return _map_shuffled_blocks(
        reduce(DataFrame.union, payload_dfs).repartitionById(count, BLOCK),
        len(dfs),
        task,
        schema,
    )


def map_serialized_blocks(
    payload_df: DataFrame,
    count: int,
    task: Task,
    schema: StructType,
    side_output_schema: StructType,
) -> tuple[DataFrame, DataFrame]:
    """Like `map_blocks`, but for rows already serialized by `wrapped`. Block `ASIDE` is returned as a side output.

    The side output stays distributed across tasks regardless of its size. Both DataFrames read the same shuffle
    output, which separate jobs can only reuse through its RDD.
    """
    is_side_output = F.col(BLOCK) == ASIDE
    side_output_cols = side_output_schema.names
    partition_id = F.when(is_side_output, F.spark_partition_id() % count).otherwise(
        F.col(BLOCK)
    )
    shuffled_df = payload_df.withColumns(
        {"side": is_side_output.cast("int"), BLOCK: partition_id}
    ).repartitionById(count, BLOCK)
    shared_df = payload_df.sparkSession.createDataFrame(
        shuffled_df.rdd, shuffled_df.schema, verifySchema=False
    )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["parcel"].to_pylist()
        ):
            yield from deserialize_table([payload]).select(side_output_cols).to_batches(
                BATCH_ROWS
            )

    side_output_df = shared_df.filter("side = 1").mapInArrow(
        deserialize_batches, side_output_schema
    )
    return (
        _map_shuffled_blocks(shared_df.filter("side = 0"), 1, task, schema),
        side_output_df,
    )


def _map_shuffled_blocks(
    shuffled_df: DataFrame, num_inputs: int, task: Task, schema: StructType | str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payloads_by_input = [[] for _ in range(num_inputs)]
        for batch in batches:
            for input_idx, payload in zip(
                batch["side"].to_pylist(), batch["parcel"].to_pylist(), strict=True
            ):
                payloads_by_input[input_idx].append(payload)
        if payloads_by_input[0]:
            yield from task(
                *(
                    deserialize_table(payloads) if payloads else None
                    for payloads in payloads_by_input
                )
            )

    return shuffled_df.mapInArrow(process_partition, schema)
