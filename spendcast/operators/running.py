"""Vectorized sequence steps over the Arrow columns of one task. Integer and decimal arithmetic is exact."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Output(NamedTuple):
    """A step definition without its keys, plus the Arrow type of its result."""

    name: str
    column: str
    operation: str
    kind: pa.DataType


Outputs = Mapping[tuple[str, ...], Sequence[Output]]


def sort_rows(table: pa.Table, order_by: Sequence[str]) -> pa.Table:
    """Sort ascending with nulls first, matching Spark's default ordering."""
    return table.combine_chunks().sort_by(
        [(name, "ascending") for name in order_by], null_placement="at_start"
    )


def with_outputs(
    table: pa.Table, outputs: Outputs, carries: Sequence[pa.Table | None] = ()
) -> pa.Table:
    """Append the output columns to a sorted table. Each key set's carry holds initial values by output name."""
    for (keys, group), carry in zip(
        outputs.items(), carries or [None] * len(outputs), strict=True
    ):
        offset = 0 if carry is None else len(carry)
        parts = [table] if carry is None else [carry, table]
        key_columns = [
            pa.concat_arrays([part[key].combine_chunks() for part in parts])
            for key in keys
        ]
        order, group_ids = _group_row_indices(key_columns, offset + len(table))
        for output in group:
            columns = (
                [table[output.column]]
                if carry is None
                else [carry[output.name], table[output.column]]
            )
            values = np.concatenate(
                [_to_unscaled(column.combine_chunks()) for column in columns]
            )
            is_valid = np.concatenate(
                [column.is_valid().to_numpy() for column in columns]
            )
            if values.dtype == np.int64 and np.abs(values, dtype=float).sum() >= 2**62:
                values = values.astype(object)
            indices, computed = _apply_operation(
                output.operation, values, is_valid, order, group_ids
            )
            result = np.zeros_like(values)
            null_mask = np.ones(len(values), bool)
            result[indices], null_mask[indices] = computed, False
            table = table.append_column(
                output.name,
                _from_unscaled(result[offset:], null_mask[offset:], output.kind),
            )
    return table


def _group_row_indices(
    keys: Sequence[pa.Array], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows with no null keys, ordered by group, and the group id of each."""
    codes = np.array(
        [key.dictionary_encode().indices.fill_null(-1).to_numpy() for key in keys]
        or [np.zeros(num_rows)]
    )
    order = np.lexsort(codes)
    order = order[(codes >= 0).all(axis=0)[order]]
    return order, np.diff(codes[:, order], prepend=-1).any(axis=0).cumsum()


def _apply_operation(
    operation: str,
    values: np.ndarray,
    is_valid: np.ndarray,
    order: np.ndarray,
    group_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the operation within each group and return the row indices and values of the non-null results."""
    is_valid = is_valid[order]
    if operation == "diff":
        is_valid_pair = (group_ids[1:] == group_ids[:-1]) & is_valid[1:] & is_valid[:-1]
        indices = order[1:][is_valid_pair]
        prev_indices = order[:-1][is_valid_pair]
        with np.errstate(all="ignore"):
            return indices, values[indices] - values[prev_indices]
    indices = order[is_valid]
    group_ids = group_ids[is_valid]
    values = values[indices]
    if operation == "sum":
        totals = values.cumsum()
        sizes = np.bincount(group_ids)
        return indices, totals - (totals - values)[(sizes.cumsum() - sizes)[group_ids]]
    # Offset each group's ranks past those of the previous group so the running min/max resets at group boundaries.
    distinct, ranks = np.unique(values, return_inverse=True)
    ufunc, sign = (np.maximum, 1) if operation == "max" else (np.minimum, -1)
    offsets = sign * len(distinct) * group_ids
    return indices, distinct[ufunc.accumulate(ranks + offsets) - offsets]


def _to_unscaled(array: pa.Array) -> np.ndarray:
    """Convert to NumPy, filling nulls with 0. Decimals become unscaled integers of arbitrary size."""
    if pa.types.is_floating(array.type):
        return array.fill_null(0).to_numpy()
    if pa.types.is_decimal(array.type):
        array = array.view(pa.decimal128(38, 0))
    try:
        return array.cast(pa.int64()).fill_null(0).to_numpy()
    except pa.ArrowInvalid:
        return np.array([int(value or 0) for value in array.to_pylist()], object)


def _from_unscaled(
    unscaled: np.ndarray, null_mask: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Invert `_to_unscaled`, raising an error if a value does not fit `dtype`."""
    if unscaled.dtype == object:
        array = pa.array(
            list(map(Decimal, unscaled)), pa.decimal128(38, 0), mask=null_mask
        )
    else:
        array = pa.array(unscaled, mask=null_mask)
    if pa.types.is_decimal(dtype):
        return (
            array.cast(pa.decimal128(38, 0))
            .cast(pa.decimal128(dtype.precision, 0))
            .view(dtype)
        )
    return array.cast(dtype)
