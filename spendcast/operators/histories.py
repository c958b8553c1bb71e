"""Customer profiles as of the start of several months, computed in a single pass over sorted order lines.

`profile` needs a copy of each line per month, and collects and sorts those copies value by value. Here Spark
partitions the lines by customer and each task sorts a batch once per column, so each month only needs a boolean mask.
The statistics have the same definitions as in `profile`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from spendcast.functions.calendar import before_month
from spendcast.functions.names import quoted
from spendcast.operators.blocks import BLOCK, task_count
from spendcast.operators.parcels import Task, map_blocks
from spendcast.operators.profiles import Spec, output_names
from spendcast.operators.running import sort_rows, with_outputs
from spendcast.operators.sequences import Step, step_outputs
from spendcast.operators.statistics import SUMMARY_STATISTICS

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, pa.Array]

_SINCE_COL = "_since"
_PLACED_COL = "_placed"
MARKER_COLUMNS = (_SINCE_COL, _PLACED_COL)


def supports_single_pass(lines: DataFrame, spec: Spec) -> bool:
    """Return whether `history_profiles` supports every statistic in the spec, given the column types."""

    def supported_statistics(column: str) -> list[str]:
        dtype = lines.schema[column].dataType
        numeric_stats = SUMMARY_STATISTICS if isinstance(dtype, NumericType) else ()
        distinct_stats = (
            ["nunique"]
            if isinstance(dtype, IntegralType | DecimalType) or dtype == StringType()
            else []
        )
        return (
            [*numeric_stats, *distinct_stats, "first", "last"]
            if numeric_stats or distinct_stats
            else []
        )

    return all(
        stat in supported_statistics(column)
        for column, stats in spec.items()
        for stat in stats
    )


def history_profiles(
    lines: DataFrame,
    months: Sequence[str],
    spec: Spec,
    order_by: Sequence[str],
    steps: Sequence[Step] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Compute a profile per `customer_id` and `year_month` from the lines dated before that month.

    Customer IDs must be non-null, and each customer's lines must fit in memory. Customers are partitioned across
    `num_tasks` tasks with Spark's bucketing hash. The spec may reference per-customer `steps`, which are evaluated
    over all lines regardless of date.
    """
    num_tasks = num_tasks or task_count(lines.sparkSession, lines.count())
    required_cols = {
        "customer_id",
        *order_by,
        *spec,
        *(name for step in steps for name in (*step.keys, step.column)),
    }
    bucketed_df = lines.select(
        *(quoted(name) for name in lines.columns if name in required_cols),
        *history_marker_columns(months, order_by),
        customer_bucket(num_tasks).alias(BLOCK),
    )
    return map_blocks(
        [bucketed_df],
        num_tasks,
        *build_history_task(lines, months, spec, order_by, steps),
    )


def customer_bucket(num_buckets: int) -> Column:
    """Return the bucket ID that Spark's bucketing assigns to `customer_id`."""
    return F.pmod(F.hash("customer_id"), F.lit(num_buckets))


def history_marker_columns(
    months: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build the `MARKER_COLUMNS` expressions.

    A line is included in every month from index `_SINCE_COL` onward, or in none if the index is -1.
    """
    first_month_idx = (
        F.array_position(F.array(*map(before_month, sorted(set(months)))), True) - 1
    )
    has_sort_key = F.lit(True) if len(order_by) > 1 else F.col(order_by[0]).isNotNull()
    return [
        first_month_idx.cast("int").alias(_SINCE_COL),
        has_sort_key.alias(_PLACED_COL),
    ]


def build_history_task(
    lines: DataFrame,
    months: Sequence[str],
    spec: Spec,
    order_by: Sequence[str],
    steps: Sequence[Step],
) -> tuple[Task, StructType]:
    """Return the task function that computes `history_profiles`, and its output schema.

    The task's input table must include `MARKER_COLUMNS` and all lines of each customer it contains.
    """
    outputs, enriched_schema = step_outputs(lines, steps, order_by)
    batch_size = (
        max(
            int(
                lines.sparkSession.conf.get(
                    "spark.sql.execution.arrow.maxRecordsPerBatch"
                )
            ),
            0,
        )
        or None
    )
    months, names = sorted(set(months)), [
        "customer_id",
        "year_month",
        *output_names(spec),
    ]
    schema = StructType([lines.schema["customer_id"]]).add("year_month", StringType())
    for column, stats in spec.items():
        is_string = enriched_schema[column].dataType == StringType()
        for stat, name in zip(stats, output_names({column: stats}), strict=True):
            schema.add(
                name, StringType() if is_string and stat != "nunique" else DoubleType()
            )

    def iter_history_batches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_by_customer(
            sort_rows(rows, ["customer_id", *order_by]).to_batches(batch_size)
        ):
            table = with_outputs(pa.Table.from_batches([batch]), outputs)
            yield from table.filter(
                table[_SINCE_COL].to_numpy() >= 0
            ).combine_chunks().to_batches()

    def compute_profiles(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, iter_history_batches(rows)):
            customers = batch["customer_id"].dictionary_encode()
            group_ids, first_month_idx = (
                customers.indices.to_numpy().astype(np.intp),
                batch[_SINCE_COL].to_numpy(),
            )
            masks = [first_month_idx <= month_idx for month_idx in range(len(months))]
            has_sort_key = batch[_PLACED_COL].to_numpy(zero_copy_only=False)
            results = {
                column: _compute_group_statistics(
                    batch[column], spec[column], group_ids, masks, has_sort_key
                )
                for column in spec
            }
            for month_idx, month in enumerate(months):
                keys = [
                    customers.dictionary,
                    pa.repeat(month, len(customers.dictionary)),
                ]
                values = [
                    results[column][month_idx][stat]
                    for column in spec
                    for stat in spec[column]
                ]
                yield pa.record_batch(keys + values, names=names).take(
                    np.unique(group_ids[masks[month_idx]])
                )

    return compute_profiles, schema


def _align_batches_by_customer(
    batches: Sequence[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last customer over to the next batch, so no customer is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        split_idx = combined["customer_id"].index(combined["customer_id"][-1]).as_py()
        if split_idx:
            yield combined.slice(0, split_idx)
        carryover = [combined.slice(split_idx)]
    yield from carryover


def _compute_group_statistics(
    column: pa.Array,
    stats: Sequence[str],
    group_ids: np.ndarray,
    masks: Sequence[np.ndarray],
    has_sort_key: np.ndarray,
) -> list[Columns]:
    """Compute per-group statistics for each row mask. `group_ids` must be sorted in ascending order."""
    num_groups = group_ids[-1] + 1
    results = [{} for _ in masks]
    is_string = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    values = None if is_string else _to_doubles(column)
    is_valid = (
        column.is_valid().to_numpy(zero_copy_only=False)
        if is_string
        else ~np.isnan(values)
    )

    if set(stats) & set(SUMMARY_STATISTICS):
        value_order = np.flatnonzero(is_valid)[values[is_valid].argsort()]
        # Downcast the group IDs to the narrowest type so NumPy can use a radix sort.
        sort_order = value_order[
            group_ids[value_order]
            .astype(np.min_scalar_type(num_groups))
            .argsort(kind="stable")
        ]
        sums_by_mask = _sum_by_group(
            column, group_ids, [is_valid & mask for mask in masks]
        )
        for result, mask, sums in zip(results, masks, sums_by_mask, strict=True):
            indices = sort_order[mask[sort_order]]
            result |= _compute_summary_statistics(
                values[indices], group_ids[indices], sums
            )
    if "nunique" in stats:
        pair_codes = (
            group_ids * len(column)
            + column.dictionary_encode().indices.fill_null(0).to_numpy()
        )
        for result, mask in zip(results, masks, strict=True):
            distinct_counts = np.bincount(
                np.unique(pair_codes[is_valid & mask]) // len(column),
                minlength=num_groups,
            )
            result["nunique"] = pa.array(distinct_counts.astype(float))
    if set(stats) & {"first", "last"}:
        output_values = column if is_string else pa.array(values)
        for result, mask in zip(results, masks, strict=True):
            indices = np.flatnonzero(is_valid & has_sort_key & mask)
            n = np.bincount(group_ids[indices], minlength=num_groups)
            for name, positions in (
                ("first", n.cumsum() - n),
                ("last", n.cumsum() - 1),
            ):
                result[name] = output_values.take(
                    pa.array(np.append(indices, 0)[positions], mask=n == 0)
                )
    return results


def _compute_summary_statistics(
    values: np.ndarray, group_ids: np.ndarray, sums: np.ndarray
) -> Columns:
    """Compute per-group summary statistics. `values` must be sorted within each group."""
    n = np.bincount(group_ids, minlength=len(sums))
    start = n.cumsum() - n
    padded = np.append(values, np.nan)
    mins, maxs = padded[start], padded[start + n - 1]
    with np.errstate(all="ignore"):
        mean = sums / n
        deviations = values - mean[group_ids]
        squares = deviations * deviations
        m2 = np.bincount(group_ids, squares, len(n))
        m3 = np.bincount(group_ids, squares * deviations, len(n))
        skew_denominator = m2**1.5
        skew = np.where(
            mins == maxs, 0.0, m3 / skew_denominator * n * np.sqrt(n - 1) / (n - 2)
        )
        return {
            "mean": pa.array(mean, mask=n == 0),
            "max": pa.array(maxs, mask=n == 0),
            "min": pa.array(mins, mask=n == 0),
            "sum": pa.array(sums),
            "count": pa.array(n.astype(float)),
            "std": pa.array(
                np.where(mins == maxs, 0.0, np.sqrt(m2 / (n - 1))), mask=n < 2
            ),
            "skew": pa.array(
                skew, mask=(n < 3) | ((skew_denominator == 0) & (mins != maxs))
            ),
            "signed_range": pa.array(maxs - np.abs(mins), mask=n == 0),
            "median": pa.array(
                padded[start + (n - 1) // 2] / 2 + padded[start + n // 2] / 2,
                mask=n == 0,
            ),
        }


def _sum_by_group(
    column: pa.Array, group_ids: np.ndarray, masks: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the per-group sums for each mask. Decimals are summed exactly, and only the total is rounded."""
    num_groups, (unscaled, divisor) = group_ids[-1] + 1, _to_unscaled_doubles(column)
    use_doubles = not pa.types.is_decimal(column.type) or _is_exact_as_double(
        np.bincount(group_ids, np.fmax(np.abs(unscaled), 0)), divisor
    )
    for mask in masks:
        sums = np.bincount(group_ids[mask], unscaled[mask], num_groups) / divisor
        if not use_doubles:
            table = pa.table({"group": group_ids, "value": column}).filter(mask)
            totals = table.group_by("group", use_threads=False).aggregate(
                [("value", "sum")]
            )
            sums[totals["group"].to_numpy()] = _to_doubles(
                totals["value_sum"].combine_chunks()
            )
        yield sums


def _to_doubles(values: pa.Array) -> np.ndarray:
    """Convert to the nearest doubles, with NaN for null. Arrow's own decimal cast can be off in the last place."""
    unscaled, divisor = _to_unscaled_doubles(values)
    if pa.types.is_decimal(values.type) and not _is_exact_as_double(unscaled, divisor):
        unscaled, divisor = _to_unscaled_doubles(values.cast(pa.string()))
    return unscaled / divisor


def _to_unscaled_doubles(values: pa.Array) -> tuple[np.ndarray, float]:
    """Return doubles and the divisor that restores the original values. Decimals become their unscaled integers."""
    divisor = 1.0
    if pa.types.is_decimal(values.type):
        values, divisor = values.view(pa.decimal128(38, 0)), float(
            10**values.type.scale
        )
    return values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False), divisor


def _is_exact_as_double(unscaled: np.ndarray, divisor: float) -> bool:
    """Return whether the unscaled integers and the divisor fit in doubles without loss of precision."""
    return divisor < 2**53 and not (np.abs(unscaled) >= 2**53).any()
