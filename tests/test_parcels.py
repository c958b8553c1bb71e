"""Test that large inputs are shuffled as serialized Arrow batches and match plain window function results."""

from decimal import Decimal

import pyarrow as pa
import pytest

from spendcast.features.snapshots import enrich_lines
from spendcast.operators import blocks, parcels
from spendcast.operators.sequences import (
    OPERATIONS,
    Step,
    sort_in_blocks,
    with_sequences,
)
from tests.builders import rows_of


@pytest.mark.usefixtures("split_groups")
def test_large_input_is_shuffled_as_serialized_batches(ledger, capsys):
    enrich_lines(ledger).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange", 1)
    assert "Window" not in post_shuffle_plan and "parcel#" in pre_shuffle_plan


@pytest.mark.parametrize("kind", ["decimal(30,4)", "bigint", "double"])
def test_large_values_keep_precision_across_blocks_and_batches(
    spark, configure, monkeypatch, kind
):
    monkeypatch.setattr(parcels, "BUFFER_BYTES", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    factor = {
        "decimal(30,4)": Decimal("12345678901234567890.0001"),
        "bigint": 2**58 + 1,
        "double": 2**40,
    }[kind]
    df = spark.range(200).selectExpr(
        "id AS place",
        "nullif(id % 3, 0) AS a",
        "id % 2 AS b",
        f"cast(nullif(id % 7 - 3, 0) * {factor} AS {kind}) AS x",
    )
    steps = [
        Step(f"{operation}_{key}", key, "x", operation)
        for key in "ab"
        for operation in OPERATIONS
    ]
    expected = with_sequences(df, steps, ["place"])
    configure(blocks.GROUP_ROWS_SETTING, 3)
    actual = with_sequences(df, steps, ["place"])
    assert actual.dtypes == expected.dtypes
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.usefixtures("split_groups")
def test_large_input_is_sorted_using_serialized_batches(ledger, capsys):
    sorted_df = sort_in_blocks(ledger.repartition(3, "product_id"), ["row_seq"])
    sorted_df.explain()
    assert "parcel#" in capsys.readouterr().out
    assert list(map(tuple, sorted_df.collect())) == rows_of(ledger)


def test_short_strings_are_serialized_without_offsets():
    ids = pa.table({"order_id": [f"O{i // 9}" for i in range(20_000)]})
    (payload,) = parcels.wrapped(
        ids.append_column(blocks.BLOCK, pa.repeat(0, len(ids)))
    )["parcel"].to_pylist()
    assert parcels.deserialize_table([payload]) == ids
    assert len(payload) < len(ids)


def test_batches_of_short_long_and_null_strings_deserialize_together():
    groups = [
        ["", None, "ä" * 6, "a\0", None],
        ["ä" * 7, "b", None],
        [None, None],
        ["", ""],
    ]
    tables = (
        pa.table(
            {"text": pa.array(values, pa.string()), blocks.BLOCK: range(len(values))}
        )
        for values in groups
    )
    payloads = [
        payload
        for table in tables
        for payload in parcels.wrapped(table)["parcel"].to_pylist()
    ]
    assert parcels.deserialize_table(payloads) == pa.table(
        {"text": [value for values in groups for value in values]}
    )


def test_small_batch_has_low_header_overhead():
    table = pa.table({f"running_total_{i}": [i] for i in range(16)})
    payload = parcels.serialize_table(table)
    assert parcels.deserialize_table([payload]) == table
    assert len(payload) < 1_000
