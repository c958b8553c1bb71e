import pytest

from spendcast.features.catalog import EXTRA_SPEC, FEATURES
from spendcast.features.snapshots import (
    FeatureSet,
    customer_features,
    leak_free_features,
)
from spendcast.operators.profiles import output_names
from spendcast.operators.statistics import SUMMARY_STATISTICS
from spendcast.plans.training_data import build_train_test_sets
from tests.builders import make_purchases, rows_of

RUNNING_MAX = FeatureSet({"cumsum_total_by_cust_id": ["max"]})


def test_feature_counts_and_order():
    assert len(FEATURES) == len(set(FEATURES)) == 157
    assert FEATURES[:2] == ["quantity_mean", "quantity_max"]
    assert FEATURES[90:94] == [
        "order_id_nunique",
        "product_id_nunique",
        "order_ts_first",
        "order_ts_last",
    ]
    assert FEATURES[-1] == "order_ts_custom3_median"
    assert len(output_names(EXTRA_SPEC)) == 29


def test_train_cutoff_is_one_month_earlier_and_test_set_has_no_labels(ledger):
    train, test = build_train_test_sets(ledger, "2011-12")
    assert rows_of(train, "customer_id", "label") == [(1, 0), (2, 0), (4, 1)]
    assert test.columns == ["customer_id", "year_month", "features"]

    feature_indices = [FEATURES.index(f"total_{name}") for name in SUMMARY_STATISTICS]
    totals = {
        row.customer_id: [row.features[i] for i in feature_indices]
        for row in test.collect()
    }
    assert totals[1] == pytest.approx(
        [175, 300, 100, 700, 4, 95.742711, 0.854563, 200, 150]
    )
    assert totals[2] == pytest.approx([75, 200, -50, 150, 2, 176.776695, 0, 150, 75])
    assert totals[3] == pytest.approx([150, 150, 150, 150, 1, 0, 0, 0, 150])


def test_late_arriving_row_leaks_future_spend_unless_cutoff_is_applied_first(spark):
    lines = make_purchases(
        spark, (1, "2011-10-01", 10), (1, "2011-11-05", 500), (1, "2011-10-20", 20)
    )
    assert rows_of(customer_features(lines, ["2011-11"], RUNNING_MAX)) == [
        (1, "2011-11", 530)
    ]
    assert rows_of(leak_free_features(lines, "2011-11", RUNNING_MAX)) == [
        (1, "2011-11", 30)
    ]
