from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendcast.operators.metrics import roc_auc
from spendcast.operators.sketches import (
    approx_auc,
    approx_medians,
    monthly_distinct_counts,
)
from spendcast.queries import profiles, runs
from spendcast.sources.tables import create_small_table
from tests.builders import order_lines, rows_of
from tests.compare import open_tables


def uniform(salt):
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**9)) / 10**9


def assert_within_bounds(bounds, exact):
    assert (bounds.scored, bounds.positives) == (exact.scored, exact.positives)
    if exact.auc is None:
        assert bounds.auc_estimate is bounds.auc_low is bounds.auc_high is None
    else:
        assert 0 <= bounds.auc_low <= min(exact.auc, bounds.auc_estimate)
        assert (
            max(exact.auc, bounds.auc_estimate)
            <= bounds.auc_high
            <= min(1, bounds.auc_low + 0.002)
        )


def test_auc_bounds_contain_exact_value_across_score_distributions(spark):
    label = (uniform(0) < 0.15).cast("int")
    base_score = uniform(1) * 0.8 + label * 0.2
    distributions = {
        "smooth": base_score,
        "three values": F.round(base_score * 2) / 2,
        "half tied": F.greatest(base_score, F.lit(0.5)),
        "crowded": 0.5 + base_score * 1e-9,
        "perfect": label * 1.0,
        "constant": F.lit(0.3),
    }
    wide_df = spark.range(80_000).withColumns({"label": label, **distributions})
    long_df = wide_df.unpivot("label", list(distributions), "shape", "probability")
    small_groups = [
        (1, "one label", 0.5),
        (0, "three rows", 0.2),
        (1, "three rows", 0.2),
        (1, "three rows", 0.9),
    ]
    df = long_df.union(
        create_small_table(
            spark, small_groups, "label int, shape string, probability double"
        )
    )
    exact = {row.shape: row for row in roc_auc(df, ["shape"]).collect()}
    estimates = approx_auc(df, ["shape"]).collect()
    assert len(estimates) == len(exact) == 8
    for bounds in estimates:
        assert_within_bounds(bounds, exact[bounds.shape])


def test_auc_bounds_contain_exact_value_for_stored_runs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact = {
        row.run_id: row.auc
        for row in runs.classification_report(spark, data_dir).collect()
    }
    bounds = runs.approx_auc(spark, data_dir).collect()
    assert {
        row.run_id for row in bounds if row.auc_low <= exact[row.run_id] <= row.auc_high
    } == set(exact)


def test_approx_medians_are_within_rank_error_tolerance(spark):
    key = F.when(F.col("id") < 5_000, F.floor(F.sqrt(F.col("id") * 2))).otherwise(-1)
    df = spark.range(150_000).select(
        key.alias("key"), F.when(F.col("id") > 0, F.exp(uniform(2) * 9)).alias("x")
    )
    values = df.toPandas().groupby("key")["x"]
    for row in approx_medians(df, ["key"], ["x"]).collect():
        non_null = values.get_group(row.key).dropna()
        assert row.x_count == len(non_null)
        if non_null.empty:
            assert row.x_median is None
        else:
            assert (
                max((non_null < row.x_median).mean(), (non_null > row.x_median).mean())
                <= 0.51
            )


def test_distinct_counts_handle_edge_cases(spark):
    january = datetime(2011, 1, 5)
    march = datetime(2011, 3, 5)
    rows = [
        (1, "", "p", 1, january, 1, 7, 1),
        (2, "A", "P", 1, january, 1, 7, 1),
        (3, None, None, 1, march, 1, None, 1),
        (4, "B", "Q", 1, None, 1, 8, 1),
    ]
    assert rows_of(monthly_distinct_counts(order_lines(spark, rows))) == [
        ("2011-01", 2, 1, 2, 2, 0),
        ("2011-03", 1, 0, 0, 0, 1),
    ]


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    lines = spark.range(400_000, numPartitions=1).selectExpr(
        "make_timestamp_ntz(2011, cast(id % 2 + 1 AS int), 1, 0, 0, 0) AS order_date",
        "id DIV 4 AS customer_id",
        "string(id) AS order_id",
        "string(id % 9000) AS product_id",
    )
    estimates = rows_of(monthly_distinct_counts(lines).drop("line_count"))
    assert estimates[1][1:] == pytest.approx(
        (100_000, 200_000, 4_500, 100_000), rel=0.02
    )
    assert (
        rows_of(
            monthly_distinct_counts(lines.union(lines).repartition(5)).drop(
                "line_count"
            )
        )
        == estimates
    )


def test_approx_profile_counts_match_sql_on_sample_tables(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = open_tables(data_dir)
    monthly_customers_sql = """SELECT date_trunc('month', order_date), count(DISTINCT customer_id) FROM order_lines
                WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    exact = [
        customer_count
        for _, customer_count in connection.sql(monthly_customers_sql).fetchall()
    ]
    estimates = (
        profiles.approx_distinct_counts(spark, str(data_dir))
        .orderBy("year_month")
        .collect()
    )
    assert [row.active_customers for row in estimates] == pytest.approx(exact, rel=0.05)

    counts_sql = """SELECT customer_id, count(total) FROM order_lines
                WHERE customer_id IS NOT NULL AND order_date < '2011-12-01' GROUP BY 1 ORDER BY 1"""
    medians = profiles.approx_customer_medians(spark, str(data_dir))
    assert (
        rows_of(medians, "customer_id", "total_count")
        == connection.sql(counts_sql).fetchall()
    )
