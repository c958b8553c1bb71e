"""Test that large inputs are processed with minimal shuffles and bounded partition sizes."""

import pytest

from spendcast.features.snapshots import enrich_lines
from spendcast.operators import blocks
from spendcast.operators.sequences import OPERATIONS, Step, with_sequences
from tests.compare import assert_same_table


@pytest.mark.usefixtures("split_groups")
def test_large_input_shuffles_only_aggregated_state_by_key(ledger, capsys):
    enrich_lines(ledger).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        plan_lines[i + 1] for i, line in enumerate(plan_lines) if "Exchange" in line
    ]
    assert sum("Aggregate" not in child for child in shuffle_inputs) == 1


def test_single_shuffle_sequences_match_window_functions(spark, configure):
    df = spark.range(600).selectExpr(
        "id * 7 % 601 AS place",
        "nullif(id % 5, 0) AS a",
        "string(nullif(id % 97, 0)) AS b",
        "cast(nullif(id * id % 11, 3) - 4.5 AS decimal(18,4)) AS x",
    )
    key_sets = [("a",), ("a", "b"), ("b",), ()]
    steps = [
        Step("_".join([operation, *keys]), keys, "x", operation)
        for keys in key_sets
        for operation in OPERATIONS
    ]
    expected = with_sequences(df, steps, ["place"], blocks=blocks.Blocks(["place"]))
    configure(blocks.GROUP_ROWS_SETTING, 3)
    actual = with_sequences(df, steps, ["place"])
    assert actual.dtypes == expected.dtypes
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "TASK_ROWS", 100)
    df = spark.range(100_000)
    assert blocks.plan_task_blocks(df, ["id"]).count == 1000
    assert blocks.repartition_by_key(df, "id", 5_000).rdd.getNumPartitions() == 50
