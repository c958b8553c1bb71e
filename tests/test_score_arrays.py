from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from spendcast.operators import score_arrays
from spendcast.operators.metrics import roc_auc
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of


@pytest.mark.parametrize("task_rows", [40, 1000])
def test_auc_by_slot_is_exact_regardless_of_range_boundaries(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(score_arrays, "TASK_ROWS", task_rows)
    rng = Random(1)
    edge_values = [None, nan, inf, -inf, 0.0, -0.0, 2.5]
    rows = [
        (
            rng.choice([0, 1, 2, None]),
            [rng.random(), rng.choice(edge_values), 7.0, None],
        )
        for _ in range(400)
    ]
    df = create_small_table(spark, rows, "label int, scores array<double>").repartition(
        3
    )
    expected = roc_auc(
        df.select("label", F.posexplode("scores").alias("slot", "score")),
        ["slot"],
        "score",
    )
    actual = score_arrays.auc_by_slot(df, F.col("scores"))
    assert (actual.dtypes, rows_of(actual)) == (expected.dtypes, rows_of(expected))
