from decimal import Decimal

from spendcast.functions.calendar import month_range
from spendcast.operators.labels import (
    baseline_scores,
    known_customers,
    label_history,
    build_label_table,
    filter_to_month,
)
from spendcast.plans.backfill import backfill_labels
from tests.builders import make_purchases, rows_of


def test_labels_cover_customers_seen_before_each_month(ledger):
    assert rows_of(
        build_label_table(ledger, ["2011-11", "2011-12"]),
        "year_month",
        "customer_id",
        "total",
        "label",
    ) == [
        ("2011-11", 1, 300, 0),
        ("2011-11", 2, -50, 0),
        ("2011-11", 4, 500, 1),
        ("2011-12", 1, 0, 0),
        ("2011-12", 2, 0, 0),
        ("2011-12", 3, 400, 1),
        ("2011-12", 4, 400, 1),
    ]


def test_month_intervals_are_half_open(ledger):
    assert rows_of(filter_to_month(ledger, "2011-11"), "row_seq") == [
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert rows_of(known_customers(ledger, "2011-11")) == [(1,), (2,), (4,)]


def test_decimal_amounts_sum_exactly_at_threshold(spark):
    lines = make_purchases(
        spark, (1, "2011-10-01", 1), *[(1, "2011-11-02", 0.1)] * 3000
    )
    assert rows_of(build_label_table(lines, ["2011-11"]), "total", "label") == [
        (Decimal(300), 0)
    ]
    assert rows_of(
        build_label_table(lines, ["2011-11"], threshold=299.9999), "label"
    ) == [(1,)]


def test_new_customer_scores_zero_unless_included(ledger):
    default_scores, scores_with_new = (
        baseline_scores(ledger, "2011-12", include_new=include)
        for include in (False, True)
    )
    assert rows_of(default_scores, "customer_id", "probability") == [
        (1, 1.0),
        (2, 0.0),
        (3, 0.0),
        (4, 1.0),
    ]
    assert rows_of(scores_with_new, "customer_id", "probability") == [
        (1, 1.0),
        (2, 0.0),
        (3, 0.5),
        (4, 1.0),
    ]


def test_label_history_matches_label_table_including_empty_months(ledger):
    months = month_range("2011-08", "2012-02")
    assert rows_of(label_history(ledger, months)) == rows_of(
        build_label_table(ledger, months)
    )


def test_backfill_overwrites_only_requested_month(ledger, tmp_path):
    backfill_labels(ledger, ["2011-11", "2011-12"], str(tmp_path))
    actual = backfill_labels(ledger, ["2011-11"], str(tmp_path), threshold=100)
    expected = build_label_table(ledger, ["2011-11"], threshold=100).unionByName(
        build_label_table(ledger, ["2011-12"])
    )
    assert rows_of(actual) == rows_of(expected)
