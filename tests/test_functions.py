from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendcast.functions.calendar import (
    epoch_seconds,
    month_range,
    shift_month,
    time_bucket,
    year_month,
)
from spendcast.functions.numbers import (
    clipped_ratio,
    signed_exp,
    signed_log,
    threshold_flag,
    probability_or_null,
)
from spendcast.functions.rules import map_values
from spendcast.sources.tables import create_small_table


def evaluate(spark, data_type, values, expression):
    df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_month_arithmetic_crosses_year_boundaries():
    assert shift_month("2011-01", -1) == "2010-12"
    assert shift_month("2011-12", 13) == "2013-01"
    assert month_range("2010-11", "2011-01") == ["2010-11", "2010-12", "2011-01"]
    with pytest.raises(ValueError):
        shift_month("2011-13", 1)


def test_epoch_seconds_rounds_down_before_and_after_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, epoch_seconds("x")) == [
        1,
        -1,
        None,
    ]


def test_year_month_returns_previous_month_at_month_boundaries(spark):
    timestamps = [datetime(2011, 3, 31), datetime(2011, 1, 1)]
    assert evaluate(spark, "timestamp_ntz", timestamps, year_month("x", -1)) == [
        "2011-02",
        "2010-12",
    ]


def test_time_bucket_uses_leading_digits_or_fixed_width(spark):
    seconds = [1_315_216_800, 999_999_999, -1]
    assert evaluate(spark, "bigint", seconds, time_bucket(F.col("x"))) == [
        13152,
        99999,
        -1,
    ]
    assert evaluate(spark, "bigint", seconds, time_bucket(F.col("x"), 100_000)) == [
        13152,
        9999,
        -1,
    ]


def test_threshold_is_exclusive_and_ratios_are_clipped(spark):
    amounts = [-50.0, 150.0, 300.0, 301.0, None]
    assert evaluate(spark, "double", amounts, threshold_flag(F.col("x"), 300)) == [
        0,
        0,
        0,
        1,
        None,
    ]
    assert evaluate(spark, "double", amounts, clipped_ratio(F.col("x"), 300)) == [
        0,
        0.5,
        1,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="above 0"):
        clipped_ratio(F.col("x"), 0)


def test_invalid_probabilities_become_null(spark):
    values = [0.0, 1.0, 1.01, -0.01, float("nan"), None]
    assert evaluate(spark, "double", values, probability_or_null(F.col("x"))) == [
        0,
        1,
        None,
        None,
        None,
        None,
    ]


def test_signed_log_round_trip(spark):
    values = [-1e9, -0.5, 0.0, 300.0]
    assert evaluate(
        spark, "double", values, signed_exp(signed_log(F.col("x")))
    ) == pytest.approx(values)


def test_map_values_applies_function_to_non_null_values(spark):
    mapped_col = map_values("x", lambda value: f"#{value + 1}", "string")
    assert evaluate(spark, "bigint", [2**60, None, 5, 5], mapped_col) == [
        f"#{2**60 + 1}",
        None,
        "#6",
        "#6",
    ]
