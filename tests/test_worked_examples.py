"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import nan, sqrt

import pytest
from pyspark.sql import DataFrame

from spendcast.functions.calendar import month_start
from spendcast.queries import (
    audits,
    incremental,
    labels,
    profiles,
    runs,
    sequences,
    snapshots,
)
from spendcast.sources.tables import TABLE_SCHEMAS, to_ddl, create_small_table
from tests.builders import order_lines, make_purchases, rows_of

OUTCOMES = [(1, 1), (2, 1), (3, 0), (4, 0), (5, None)]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query, lines_df: DataFrame | None = None, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        if lines_df is not None:
            lines_df.withColumn("loaded_at", month_start("2012-01")).write.parquet(
                f"{data_dir}/order_lines.parquet"
            )
        for name, rows in tables.items():
            create_small_table(spark, rows, to_ddl(TABLE_SCHEMAS[name])).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        return rows_of(query(spark, str(data_dir)))

    return run_query


def test_order_log_quality(spark, run):
    lines = [
        (1, "A", "P", 2, "2011-10-03 00:00:00", 5, 1, 10),
        (2, "A", "P", 2, "2011-10-03 00:00:00", 5, 1, 10),
        (3, "B", None, -1, "2011-10-02 00:00:00", 5, None, -4),
        (4, "C", "P", None, "2011-09-30 00:00:00", 5, 2, 7),
        (5, None, "P", 1, None, 5, None, 5),
        (6, None, "P", 1, None, 5, None, 5),
    ]
    assert run(audits.order_log_quality, order_lines(spark, lines)) == [
        ("2011-09", 1, 0, 0, 1, 0, 0, 0, 1),
        ("2011-10", 3, 1, 1, 0, 1, 1, 1, 0),
        ("undated", 2, 2, 2, 0, 0, 0, 1, 0),
    ]


def test_cutoff_leak_audit(spark, run):
    lines = [
        (1, "A", "P", 1, "2011-10-01", 1, 1, 10),
        (2, "B", "Q", 1, "2011-11-01", 1, 1, 500),
        (3, "C", "R", 1, "2011-11-02", 1, None, 7),
        (4, "B", "P", 1, "2011-10-20", 1, 1, 20),
        (5, "D", "R", 1, "2011-10-21", 1, 2, 30),
        (6, "E", "P", 1, "2011-11-05", 1, 1, 900),
    ]
    assert run(audits.cutoff_leak_audit, order_lines(spark, lines)) == [
        (1, 2, 1, 0, 1, 500),
        (2, 1, 0, 1, 0, 0),
    ]


@pytest.fixture(scope="module")
def two_months(spark):
    """Customer 1 spends 1 twice on October 5 and 4 on October 31, then is refunded 3 in November."""
    purchases = [
        ("2011-10-05", 1),
        ("2011-10-05", 1),
        ("2011-10-31 23:59:59", 4),
        ("2011-11-01", -3),
        (None, 99),
    ]
    return make_purchases(
        spark,
        *((1, *line) for line in purchases),
        (2, "2011-09-09", None),
        (None, "2011-10-05", 99),
    )


def test_monthly_spend(run, two_months):
    assert run(labels.monthly_spend, two_months) == [
        (1, "2011-10", 3, 6),
        (1, "2011-11", 1, -3),
        (2, "2011-09", 1, 0),
    ]


def test_daily_customer_profile(run, two_months):
    assert run(profiles.daily_customer_profile, two_months) == [
        (1, date(2011, 10, 5), 2, 2, 1, 2, 2, 1, 1, 1),
        (1, date(2011, 10, 31), 1, 1, 1, 1, 4, 4, 4, 4),
        (1, date(2011, 11, 1), 1, 1, 1, 1, -3, -3, -3, -3),
        (2, date(2011, 9, 9), 1, 1, 1, 1, 0, None, None, None),
    ]


def test_monthly_customer_profile(run, two_months):
    assert run(profiles.monthly_customer_profile, two_months) == [
        pytest.approx((1, "2011-10", 2, 4, 1, 6, 3, sqrt(3), sqrt(3), 3, 1, 3, 1)),
        (1, "2011-11", -3, -3, -3, -3, 1, None, None, -6, -3, 1, 1),
        (2, "2011-09", None, None, None, 0, 0, None, None, None, None, 1, 1),
    ]


def test_period_spend_features(run, two_months):
    daily_stats = (1, 4, -3, 3, 3, sqrt(13), -54 / 13**1.5, 1, 2)
    monthly_stats = (1.5, 6, -3, 3, 2, sqrt(40.5), None, 3, 1.5)
    zero_spend_stats = (0, 0, 0, 0, 1, None, None, 0, 0)
    assert run(profiles.period_spend_features, two_months) == [
        pytest.approx((1, *daily_stats, *monthly_stats)),
        (2, *zero_spend_stats * 2),
    ]


def test_season_weighted_spend(run, ledger):
    assert run(profiles.season_weighted_spend, ledger) == [
        (1, 700, 1100),
        (2, 150, 100),
        (3, 150, 300),
        (4, 550, 1050),
    ]


def test_stream_customer_profile(spark, run):
    lines = [
        (1, "1970-01-03", 1),
        (2, "1970-01-01 00:00:01.9", None),
        (1, "1970-01-04", 1),
        (1, "1970-01-02", 4),
    ]
    assert run(
        incremental.stream_customer_profile,
        make_purchases(spark, *lines, (1, None, 99)),
    ) == [
        pytest.approx((1, 2, 4, 1, 6, 3, sqrt(3), sqrt(3), 3, 172_800, 86_400)),
        (2, None, None, None, 0, 0, None, None, None, 1, 1),
    ]


def test_mapped_time_columns_applies_python_function(spark, run):
    def query_with_hex(spark, data_dir):
        return sequences.mapped_time_columns(spark, data_dir, hex, "string")

    lines_df = make_purchases(spark, (1, "1970-01-01 00:04:15", 1), (1, None, 1))
    assert run(query_with_hex, lines_df) == [
        (1, "1970-01", "1969-12", 255, "0xff"),
        (2, None, None, None, None),
    ]


def test_baseline_backtest(spark, run):
    september = [(customer_id, "2011-09-01", 900) for customer_id in (1, 2, 3)]
    october = [(1, "2011-10-01", 400), (2, "2011-10-01", 150), (4, "2011-10-01", 900)]
    november = [(1, "2011-11-01", 301), (2, "2011-11-01", 300), (4, "2011-11-01", 400)]
    lines_df = make_purchases(spark, *september, *october, *november)
    assert run(labels.baseline_backtest, lines_df) == [
        ("2011-10", 3, 1, 0.5),
        ("2011-11", 4, 2, 2.5 / 4),
    ]


def test_baseline_from_order_tables(run):
    order_specs = [(1, 7, 10), (2, 7, 11), (3, 7, 12), (4, 8, 11)]
    orders = [
        (order_key, customer_id, datetime(2000, month, 1))
        for order_key, customer_id, month in order_specs
    ]
    items = [
        (1, 1.0, "N"),
        (2, 60_000.0, "N"),
        (2, 10_000.0, "R"),
        (2, nan, "N"),
        (3, 100_000.006, "r"),
    ]
    items += [(3, 1e14, "N"), (4, 90_000.0, "N"), (9, 5.0, "N")]
    actual = run(labels.baseline_from_order_tables, orders=orders, lineitem=items)
    assert [
        (customer_id, float(total), *rest) for customer_id, _, total, *rest in actual
    ] == [
        (7, 100_000.01, 1, 50_000, 0.5),
        (8, 0, 0, 0, 0),
    ]


def test_ensemble_comparison(run):
    scores_by_submission = {
        1: [0.9, 0.4, 0.5, 0.1, 0.3],
        2: [0.4, 0.9, 0.1, 0.4, 0.3],
        3: [0.5, nan, None, 2.0, 0.3],
    }
    submissions = [
        (submission_id, customer_id, score)
        for submission_id, scores in scores_by_submission.items()
        for customer_id, score in enumerate(scores, 1)
    ]
    assert run(
        runs.ensemble_comparison, submissions=submissions * 2, spend_outcomes=OUTCOMES
    ) == [
        (1, 2, 4, 0.75, 0.875, 1, 0.125),
        (1, 3, 1, None, None, None, None),
        (2, 3, 1, None, None, None, None),
    ]


def test_submission_mismatches(run):
    submissions = [(1, 1, 0.0), (1, 2, 1.0), (2, 1, nan), (2, 1, nan), (2, 3, None)]
    actual = run(
        runs.submission_mismatches,
        submissions=submissions,
        score_template=enumerate([1, 2, 2, None]),
    )
    assert actual == [(2, 1, "unusable"), (2, 2, "missing"), (2, 3, "unexpected")]


def test_positional_alignment(run, ledger):
    assert run(
        runs.positional_alignment, ledger, score_template=[(30, 2), (10, 1), (20, None)]
    ) == [
        (1, 1, 10, 1, True),
        (2, 2, 20, None, False),
        (3, 3, 30, 2, False),
        (4, 4, None, None, False),
    ]


def test_segment_auc(run):
    segments = [
        (1, "2011-12", "a"),
        *[(3, "2011-12", "a")] * 2,
        (2, "2011-12", None),
        (4, "2011-11", "a"),
    ]
    actual = run(
        runs.segment_auc,
        submissions=[
            (1, customer_id, score)
            for customer_id, score in enumerate([0.2, 0.6, 0.3, 0.6, 0.9], 1)
        ],
        spend_outcomes=OUTCOMES,
        customer_traits=[(*row, *[None] * 5) for row in segments],
    )
    assert actual == [(1, None, 2, 1, 0.5), (1, "a", 2, 1, 0)]


def test_fold_average_and_vote_share(run):
    scores = [
        (1, fold, "2011-12", 1, score)
        for fold, score in [(1, 0.5), (2, 1.0), (2, 1.0), (3, 1.5)]
    ]
    scores += [(1, 4, "2011-11", 1, 0.0), (1, 1, "2011-12", 2, nan)]
    assert run(runs.fold_average, fold_scores=scores) == [
        (1, 1, 2, 0.75),
        (1, 2, 0, None),
    ]
    assert run(runs.fold_vote_share, fold_scores=scores) == [
        (1, 1, 2, 1, 0.5),
        (1, 2, 0, 0, None),
    ]


def test_snapshot_feature_summary(run, ledger):
    summary = {
        (month, feature): stats
        for month, feature, *stats in run(snapshots.snapshot_feature_summary, ledger)
    }
    assert len(summary) == 314
    assert summary["2011-11", "total_sum"] == pytest.approx(
        [3, 0, 50, 400, 650 / 3, 200]
    )
    assert summary["2011-12", "total_sum"] == [4, 0, 150, 700, 387.5, 350]
    assert summary["2011-11", "total_diff_max"] == [3, 2, 100, 100, 100, 100]


def test_feature_auc_screen(run, ledger):
    aucs = dict(run(snapshots.feature_auc_screen, ledger))
    assert len(aucs) == 157
    assert {
        "total_sum": 0,
        "total_count": 0.25,
        "price_min": 0.5,
        "order_ts_custom1_max": 1,
    }.items() <= aucs.items()
