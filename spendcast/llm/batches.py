"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since several copies of each are held in memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given offsets into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert element lengths to start offsets, followed by the end offset of the last element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices(offsets: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield slices of consecutive elements totalling at most `max_length`. An oversized element gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    return iter_slices(flatten_to_bytes(texts)[1], max_bytes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer keys so no group spans batches. Yield each batch with its group boundaries."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        key_columns = [combined[key].to_numpy() for key in keys]
        key_changes = (
            np.flatnonzero(
                np.logical_or.reduce(
                    [column[1:] != column[:-1] for column in key_columns]
                )
            )
            + 1
        )
        bounds = np.concatenate(([0], key_changes))
        if len(key_changes):
            yield combined.slice(0, bounds[-1]), bounds
        pending = combined.slice(bounds[-1])
    if pending is not None and pending.num_rows:
        yield pending, np.array([0, pending.num_rows])


def eight_byte_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the 8 bytes at each offset from 0 through `len(data)` as a `dtype` integer, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
