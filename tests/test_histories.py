from datetime import datetime
from decimal import Decimal
from math import nan
from random import Random

from pyspark.sql import functions as F

from spendcast.functions.calendar import month_starts_array
from spendcast.operators.histories import history_profiles, supports_single_pass
from spendcast.operators.profiles import profile
from spendcast.operators.statistics import SUMMARY_STATISTICS
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of
from tests.compare import assert_same_table

MONTHS = ["2011-06", "2011-02", "2011-01"]
SCHEMA = "row_seq bigint, customer_id bigint, order_date timestamp_ntz, money decimal(28,4), x double, name string"
SPEC = {
    "money": (*SUMMARY_STATISTICS, "nunique"),
    "x": (*SUMMARY_STATISTICS, "first", "last"),
    "name": ("nunique", "first", "last"),
}


def test_single_pass_matches_per_month_profiles_across_batch_boundaries(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    random_choice = Random(1).choice
    dates = [None, *(datetime(2011, month, 1) for month in range(1, 8))]
    amounts = [
        None,
        Decimal("0.1"),
        Decimal("-7.0003"),
        Decimal("123456789012345678.9012"),
    ]
    column_values = (
        range(40),
        dates,
        amounts,
        [None, nan, 1.5, -2.0, 9.0],
        [None, "", "a", "A"],
    )
    rows = [(row_seq, *map(random_choice, column_values)) for row_seq in range(400)]
    lines = create_small_table(
        spark, [*rows, (400, 99, dates[1], None, None, None)], SCHEMA
    )

    exploded_df = lines.select("*", F.inline(month_starts_array(MONTHS))).filter(
        "order_date < start"
    )
    expected = profile(exploded_df, ["customer_id", "year_month"], SPEC, ["row_seq"])
    actual = history_profiles(
        lines.repartition(2, "customer_id"), MONTHS, SPEC, ["row_seq"]
    )
    assert actual.dtypes == expected.dtypes
    assert_same_table(actual.toArrow(), expected.toArrow())
    assert supports_single_pass(lines, SPEC) and not supports_single_pass(
        lines, {"x": ["majority"]}
    )


def test_offsetting_decimal_amounts_sum_exactly(spark):
    amounts = {1: ["0.1", "0.2", "-0.3"], 2: ["1e20", "0.0001", "-1e20"]}
    for customer, expected_total in ((1, 0.0), (2, 0.0001)):
        rows = [
            (0, customer, datetime(2011, 1, 1), Decimal(amount), None, None)
            for amount in amounts[customer]
        ]
        actual = history_profiles(
            create_small_table(spark, rows, SCHEMA).coalesce(1),
            ["2011-02"],
            SPEC,
            ["row_seq"],
        )
        assert rows_of(actual, "money_sum") == [(expected_total,)]
