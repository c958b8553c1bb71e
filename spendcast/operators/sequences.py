"""Exact running sums, minima, maxima and differences per key, regardless of key skew.

Hot keys are split into blocks (see `blocks`), and window functions run within each block. A block's final *state* is
one value per step: the sum, minimum, maximum or last value. A small table of block states therefore gives every block
its initial value, or *carry*. Persisting the same state between loads allows a new load to be processed incrementally,
without rereading earlier ones.

Steps with independent keys would need one shuffle per key set, with wider rows each time. A large table is instead
shuffled once, by block and as serialized Arrow tables, and only the block states are shuffled by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DecimalType, StructType

from spendcast.operators.blocks import (
    BLOCK,
    MAX_BLOCKS,
    Blocks,
    Keys,
    sample_blocks,
    plan_task_blocks,
)
from spendcast.operators.parcels import BATCH_ROWS, Task, map_blocks
from spendcast.operators.running import Output, Outputs, sort_rows, with_outputs

_RUNNING_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}
OPERATIONS = (*_RUNNING_AGGREGATES, "diff")

_IS_BLOCK_START = "_opens_block"
_CARRY_NO = "_carry_no"
_PRIOR_LOADS_BLOCK = -1

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_KEY_TYPES = (
    *_INTEGER_TYPES,
    "string",
    "boolean",
    "date",
    "timestamp",
    "timestamp_ntz",
)


@dataclass(frozen=True)
class Step:
    """A window operation that applies `operation` to `column`, partitioned by `keys`, to produce the column `name`.

    'sum', 'max' and 'min' are cumulative and include the current row. They are null where the row's value is
    null, and resume afterwards. 'diff' subtracts the previous row's value and is null if either is null.
    A row with a null key belongs to no sequence and gets null. Without keys, all rows form one sequence.
    """

    name: str
    keys: Keys
    column: str
    operation: str

    def __post_init__(self) -> None:
        if self.operation not in OPERATIONS:
            raise ValueError(
                f"unknown operation {self.operation!r}; choose from {', '.join(OPERATIONS)}"
            )
        object.__setattr__(
            self,
            "keys",
            (self.keys,) if isinstance(self.keys, str) else tuple(self.keys),
        )


def group_steps_by_keys(steps: Sequence[Step]) -> dict[Keys, list[Step]]:
    """Group steps by their keys, in order of first appearance."""
    steps_by_keys: dict[Keys, list[Step]] = {}
    for step in steps:
        steps_by_keys.setdefault(step.keys, []).append(step)
    return steps_by_keys


def with_sequences(
    df: DataFrame,
    steps: Sequence[Step],
    order_by: Sequence[str],
    prior_states: Mapping[Keys, DataFrame | None] | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add one column per step. `order_by` must uniquely order the rows within each key.

    Steps with the same keys share a shuffle. Unless a key is hot, so do steps whose keys extend those of the
    preceding steps. If no key is common to all steps, a large table is shuffled once for all of them.
    `prior_states` maps each key set to the `compute_sequence_state` result for the rows preceding `df`.
    Pass `blocks` to skip sampling for hot keys.
    """
    output_cols = [*df.columns, *(step.name for step in steps)]
    if len(set(output_cols)) < len(output_cols):
        raise ValueError(
            "every step needs a name that no other step or input column has"
        )

    steps_by_keys = group_steps_by_keys(steps)
    if blocks is None and not prior_states and _has_independent_key_sets(df, steps):
        blocks = plan_task_blocks(df, order_by)
        if 1 < blocks.count < MAX_BLOCKS and supports_vectorized_steps(
            df, steps, order_by
        ):
            return _run_with_arrow(df, steps, blocks).select(*output_cols)
        if blocks.count > 1:
            return _run_in_one_shuffle(df, steps_by_keys, blocks).select(*output_cols)
    blocks = blocks or sample_blocks(df, order_by, list(steps_by_keys))
    result = df
    for keys, group in steps_by_keys.items():
        prior_state = (prior_states or {}).get(keys)
        if prior_state is None and not blocks.splits(keys):
            window = Window.partitionBy(*keys).orderBy(*order_by)
            result = result.withColumns(
                {
                    step.name: _mask_null_inputs(step, _block_window_expr(step, window))
                    for step in group
                }
            )
        else:
            carry_input = (
                df if prior_state is not None else df.where(blocks.is_hot(keys))
            )
            carry = _compute_carry(
                blocks.salted(carry_input, keys), group, order_by, prior_state
            )
            result = _run_with_carry_join(
                blocks.salted(result, keys), carry, group, order_by
            )
    return result.select(*output_cols)


def plan_arrow_blocks(
    df: DataFrame, steps: Sequence[Step], order_by: Sequence[str]
) -> Blocks | None:
    """Return the blocks for `map_sequences`, or None if the table is small or window functions are a better fit."""
    if not (
        _has_independent_key_sets(df, steps)
        and supports_vectorized_steps(df, steps, order_by)
    ):
        return None
    blocks = plan_task_blocks(df, order_by)
    return blocks if 1 < blocks.count < MAX_BLOCKS else None


def map_sequences(
    df: DataFrame,
    steps: Sequence[Step],
    blocks: Blocks,
    task: Task,
    schema: StructType | str,
    wide_df: DataFrame | None = None,
) -> DataFrame:
    """Co-locate each block with its keys' carries, run all steps in Arrow, and call `task` with the result.

    `wide_df` is `df` with extra columns for the task. Passing it separately avoids computing them for the carries.
    """
    block_df = blocks.numbered(df)
    order_by = list(blocks.order_by)
    outputs, _ = step_outputs(df, steps, order_by)
    carries = [
        _compute_carry(block_df, group, order_by, None)
        .where(
            reduce(or_, (F.col(_carry_column_name(step)).isNotNull() for step in group))
        )
        .withColumnsRenamed({_carry_column_name(step): step.name for step in group})
        for group in group_steps_by_keys(steps).values()
    ]

    def run_block(
        table: pa.Table, *block_carries: pa.Table | None
    ) -> Iterable[pa.RecordBatch]:
        return task(with_outputs(sort_rows(table, order_by), outputs, block_carries))

    return map_blocks(
        [block_df if wide_df is None else blocks.numbered(wide_df), *carries],
        blocks.count,
        run_block,
        schema,
    )


def compute_sequence_state(
    df: DataFrame,
    steps: Sequence[Step],
    order_by: Sequence[str],
    prior_state: DataFrame | None = None,
) -> DataFrame:
    """Return each key's final state, continuing from `prior_state`. All steps must have the same keys."""
    (keys,) = group_steps_by_keys(steps)
    state = _compute_block_states(df.withColumn(BLOCK, F.lit(0)), steps, order_by)
    if prior_state is None:
        return state.drop(BLOCK)
    return (
        state.unionByName(prior_state.withColumn(BLOCK, F.lit(_PRIOR_LOADS_BLOCK)))
        .groupBy(*keys)
        .agg(
            *(
                _final_state_expr(s, s.name, F.col(BLOCK))
                .cast(state.schema[s.name].dataType)
                .alias(s.name)
                for s in steps
            )
        )
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    keys: Keys = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per key or across the whole table.

    `split_by` is a prefix of `order_by` used for block boundaries when the other columns are too large to sample.
    """
    blocks = sample_blocks(df, split_by or order_by, [keys])
    ones_df = df.withColumn("_one", F.lit(1))
    return with_sequences(
        ones_df, [Step(name, keys, "_one", "sum")], order_by, blocks=blocks
    ).drop("_one")


def sort_in_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into partitions of bounded size, shuffling them as serialized Arrow tables if their types allow."""
    blocks = plan_task_blocks(df, order_by)
    if blocks.count == 1 or not supports_vectorized_steps(df, (), order_by):
        return df.repartitionByRange(blocks.count, *order_by).sortWithinPartitions(
            *order_by
        )

    def sort_block(table: pa.Table) -> list[pa.RecordBatch]:
        return sort_rows(table, order_by).to_batches(BATCH_ROWS)

    return map_blocks([blocks.numbered(df)], blocks.count, sort_block, df.schema)


def supports_vectorized_steps(
    df: DataFrame, steps: Sequence[Step], order_by: Sequence[str]
) -> bool:
    """Return whether the `running` module matches Spark's window functions exactly for these steps and this schema."""
    decimals = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    integers, comparable, doubles = (
        {name for name, dtype in df.dtypes if dtype in dtypes}
        for dtypes in (_INTEGER_TYPES, _KEY_TYPES, ("double",))
    )
    # Spark rounds the difference of two maximum-precision decimals.
    exact_cols = integers | {
        name for name, dtype in decimals.items() if dtype.precision < 38
    }
    return (
        {*df.columns} == {*comparable, *decimals, *doubles}
        and {*order_by, *(key for step in steps for key in step.keys)} <= comparable
        and all(
            step.column
            in (exact_cols | doubles if step.operation == "diff" else exact_cols)
            for step in steps
        )
    )


def step_outputs(
    df: DataFrame, steps: Sequence[Step], order_by: Sequence[str]
) -> tuple[Outputs, StructType]:
    """Return the steps as `running.Outputs`, and the schema of `df` with their result columns appended."""
    grouped = group_steps_by_keys(steps)
    window = Window.orderBy(*order_by)
    schema = df.select(
        "*",
        *(
            _block_window_expr(s, window).alias(s.name)
            for group in grouped.values()
            for s in group
        ),
    ).schema
    outputs = {
        keys: [
            Output(
                s.name, s.column, s.operation, to_arrow_type(schema[s.name].dataType)
            )
            for s in group
        ]
        for keys, group in grouped.items()
    }
    return outputs, schema


def _has_independent_key_sets(df: DataFrame, steps: Sequence[Step]) -> bool:
    """Return whether there are multiple key sets with no key common to all, and no step depends on another."""
    key_sets = [set(keys) for keys in group_steps_by_keys(steps)]
    return (
        len(key_sets) > 1
        and not set.intersection(*key_sets)
        and {step.column for step in steps} <= {*df.columns}
    )


def _block_window_expr(
    step: Step, window: WindowSpec, value: Column | None = None
) -> Column:
    """Build the step's window expression for one block. `value` overrides the step's input column."""
    value = F.col(step.column) if value is None else value
    if step.operation == "diff":
        return value - F.lag(value).over(window)
    return _RUNNING_AGGREGATES[step.operation](value).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _mask_null_inputs(step: Step, value: Column) -> Column:
    is_valid = F.col(step.column).isNotNull()
    for key in step.keys:
        is_valid &= F.col(key).isNotNull()
    return F.when(is_valid, value)


def _final_state_expr(step: Step, column: str, sort_key: Column) -> Column:
    return (
        F.max_by(column, sort_key)
        if step.operation == "diff"
        else _RUNNING_AGGREGATES[step.operation](column)
    )


def _compute_block_states(
    df: DataFrame, steps: Sequence[Step], order_by: Sequence[str]
) -> DataFrame:
    keys = steps[0].keys
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    keyed_df = df.dropna(subset=list(keys)) if keys else df
    return keyed_df.groupBy(*keys, BLOCK).agg(
        *(
            _final_state_expr(step, step.column, sort_key).alias(step.name)
            for step in steps
        )
    )


def _compute_carry(
    df: DataFrame,
    steps: Sequence[Step],
    order_by: Sequence[str],
    prior_state: DataFrame | None,
) -> DataFrame:
    """Return the state accumulated before each block, with at most one row per key and block."""
    keys = steps[0].keys
    block_states = _compute_block_states(df, steps, order_by)
    if prior_state is not None:
        block_states = block_states.unionByName(
            prior_state.withColumn(BLOCK, F.lit(_PRIOR_LOADS_BLOCK))
        )
    window = Window.partitionBy(*keys).orderBy(BLOCK)

    def carry_expr(step: Step) -> Column:
        if step.operation == "diff":
            return F.lag(step.name).over(window)
        return _RUNNING_AGGREGATES[step.operation](step.name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return block_states.select(
        *keys,
        BLOCK,
        *(carry_expr(step).alias(_carry_column_name(step)) for step in steps),
    )


def _carry_column_name(step: Step) -> str:
    return f"_carried_{step.name}"


def _run_with_carry_join(
    df: DataFrame, carry: DataFrame, steps: Sequence[Step], order_by: Sequence[str]
) -> DataFrame:
    """Run the steps within each block, then join and apply the carry. The join reuses the window's shuffle."""
    block_keys = [*steps[0].keys, BLOCK]
    window = Window.partitionBy(*block_keys).orderBy(*order_by)
    partial_df = df.withColumns(
        {
            _IS_BLOCK_START: F.row_number().over(window) == 1,
            **{step.name: _block_window_expr(step, window) for step in steps},
        }
    )

    def apply_carry(step: Step) -> Column:
        value = F.col(step.name)
        carry_value = F.col(_carry_column_name(step))
        match step.operation:
            case "sum":
                value = F.coalesce(
                    (value + carry_value).cast(partial_df.schema[step.name].dataType),
                    value,
                )
            case "max":
                value = F.greatest(value, carry_value)
            case "min":
                value = F.least(value, carry_value)
            case "diff":
                value = F.when(
                    F.col(_IS_BLOCK_START), F.col(step.column) - carry_value
                ).otherwise(value)
        return _mask_null_inputs(step, value).alias(step.name)

    return partial_df.join(carry, block_keys, "left").select(
        *df.columns, *map(apply_carry, steps)
    )


def _run_with_arrow(df: DataFrame, steps: Sequence[Step], blocks: Blocks) -> DataFrame:
    _, schema = step_outputs(df, steps, blocks.order_by)
    return map_sequences(
        df, steps, blocks, lambda table: table.to_batches(BATCH_ROWS), schema
    )


def _run_in_one_shuffle(
    df: DataFrame, steps_by_keys: Mapping[Keys, Sequence[Step]], blocks: Blocks
) -> DataFrame:
    """Run all steps within each block. Each key's carry is unioned in as an extra row that sorts before its data."""
    result = block_df = blocks.numbered(df)
    for i, (keys, steps) in enumerate(steps_by_keys.items()):
        carry_cols = list(map(_carry_column_name, steps))
        carry = _compute_carry(block_df, steps, blocks.order_by, None)
        carry = carry.where(
            reduce(or_, (F.col(name).isNotNull() for name in carry_cols))
        )
        carry = carry.select(
            *keys,
            BLOCK,
            F.lit(i).alias(_CARRY_NO),
            F.struct(*carry_cols).alias(f"_carry_{i}"),
        )
        result = result.unionByName(carry, allowMissingColumns=True)
    result = result.repartitionById(blocks.count, BLOCK)

    is_data_row = F.col(_CARRY_NO).isNull()
    for i, (keys, steps) in enumerate(steps_by_keys.items()):
        # Carry rows for later key sets sort first and are null for the current steps.
        window = Window.partitionBy(*keys, BLOCK).orderBy(
            F.desc_nulls_last(_CARRY_NO), *blocks.order_by
        )
        schema = result.select(
            *(_block_window_expr(step, window).alias(step.name) for step in steps)
        ).schema
        columns = {}
        for step in steps:
            value = F.when(is_data_row, F.col(step.column)).otherwise(
                F.col(f"_carry_{i}")[_carry_column_name(step)]
            )
            columns[step.name] = _mask_null_inputs(
                step,
                _block_window_expr(step, window, value).cast(
                    schema[step.name].dataType
                ),
            )
        result = result.withColumns(columns).where(is_data_row | (F.col(_CARRY_NO) > i))
    return result
