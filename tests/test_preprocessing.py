from math import inf, isnan, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendcast.operators.preprocessing import (
    impute_median,
    preprocess,
    standardize,
    to_numeric,
)
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of


def snapshots(spark, train_values, test_values):
    values = [*((True, x) for x in train_values), *((False, x) for x in test_values)]
    rows = [(i, *row) for i, row in enumerate(values)]
    return create_small_table(spark, rows, "place int, training boolean, x double")


def collect_ordered_values(df):
    return [x for _, x in rows_of(df, "place", "x")]


def test_string_columns_are_detected_and_imputation_can_be_disabled(spark):
    rows = [(1, "b", nan), (2, "b", 2.0), (3, None, None), (4, "a", inf)]
    df = create_small_table(spark, rows, "customer_id bigint, kind string, x double")
    imputed = preprocess(df, ["x", "kind"])
    assert imputed.text_columns == ["kind"]
    assert rows_of(imputed.rows) == [(1, 1, 0), (2, 1, 2), (3, 2, 0), (4, 0, 0)]

    first_row, *other_rows = rows_of(preprocess(df, ["x", "kind"], impute=False).rows)
    assert isnan(first_row[2])
    assert other_rows == [(2, 1, 2), (3, 2, None), (4, 0, inf)]


@pytest.mark.usefixtures("either_route")
def test_missing_values_are_imputed_with_training_median(spark):
    imputed = impute_median(
        snapshots(spark, [1.0, 2.0, 3.0, 10.0, inf], [None, 999.0]),
        ["x"],
        F.col("training"),
    )
    assert collect_ordered_values(imputed) == [1, 2, 3, 10, 2.5, 2.5, 999]


def test_median_and_z_scores_are_null_without_training_rows(spark):
    df = snapshots(spark, [], [nan, 4.0])
    assert collect_ordered_values(impute_median(df, ["x"], F.col("training"))) == [
        None,
        4,
    ]
    assert collect_ordered_values(standardize(df, ["x"], F.col("training"))) == [
        None,
        None,
    ]


def test_z_scores_use_population_stddev_or_one_for_constant_columns(spark):
    assert collect_ordered_values(
        standardize(snapshots(spark, [1.0, 5.0], [7.0, nan]), ["x"], F.col("training"))
    ) == [-1, 1, 2, None]
    assert collect_ordered_values(
        standardize(snapshots(spark, [0.1] * 3, [2.1]), ["x"], F.col("training"))
    ) == [0, 0, 0, 2]


def test_strict_conversion_raises_only_on_malformed_strings(spark):
    df = create_small_table(
        spark, enumerate([" 1e1 ", "", None, "5d"]), "place int, x string"
    )
    assert collect_ordered_values(to_numeric(df, ["x"])) == [10, None, None, None]
    assert collect_ordered_values(
        to_numeric(df.filter("place < 3"), ["x"], strict=True)
    ) == [10, None, None]
    with pytest.raises(SparkRuntimeException, match="x is not a number: 5d"):
        to_numeric(df, ["x"], strict=True).collect()
