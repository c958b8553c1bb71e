"""Test that wide feature rows are never shuffled when the order log is large."""

import pytest

from spendcast.features import snapshots
from spendcast.features.snapshots import FeatureSet, feature_plan, labelled_snapshots
from spendcast.operators.blocks import GROUP_ROWS_SETTING
from spendcast.plans.training_data import feature_vectors
from tests.builders import make_purchases, rows_of

MONTHS = ["2011-11", "2011-12"]
FEATURES = FeatureSet(
    {
        "cumsum_total_by_cust_id": ["median"],
        "total_diff": ["max"],
        "product_id": ["last"],
    }
)


def test_customer_sequences_and_profiles_are_computed_in_single_pass(
    ledger, configure, capsys
):
    with feature_plan(ledger, MONTHS, FEATURES) as features:
        expected = rows_of(features)
    configure(GROUP_ROWS_SETTING, ledger.count() - 1)
    with feature_plan(ledger, MONTHS, FEATURES) as features:
        features.explain()
        assert rows_of(features) == expected
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Window" not in plan


@pytest.fixture
def plan_when_large(spark, ledger, configure, capsys):
    """Return a function that captures the physical plan of the large-log code path and checks its rows are unchanged."""

    def capture_plan(build_table):
        small_df = build_table(ledger, MONTHS, features=FEATURES)
        expected = rows_of(small_df)
        tables_before = spark.catalog.listTables()
        configure(GROUP_ROWS_SETTING, ledger.count() - 1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        large_df = build_table(ledger, MONTHS, features=FEATURES)
        large_df.explain()
        assert (large_df.dtypes, rows_of(large_df)) == (small_df.dtypes, expected)
        assert spark.catalog.listTables() == tables_before
        return capsys.readouterr().out

    return capture_plan


def test_feature_label_join_shuffles_only_labels(plan_when_large):
    plan = plan_when_large(labelled_snapshots)
    assert plan.count("Exchange") == plan.count("Bucketed: true") == 1


def test_feature_vectors_shuffle_only_encoded_text_features(
    plan_when_large, monkeypatch
):
    monkeypatch.setattr("spendcast.operators.lookups.MAX_BROADCAST_ROWS", 0)
    plan = plan_when_large(feature_vectors)
    assert plan.count("Exchange") == 2 and plan.count("Bucketed: true") == 1
    assert plan.count("Exchange hashpartitioning(customer_id") == 2


@pytest.mark.parametrize(("group_rows", "large"), [(4, {1}), (11, set())])
def test_materializes_lines_only_for_large_customers(
    spark, ledger, configure, monkeypatch, group_rows, large
):
    lines = ledger.union(
        make_purchases(
            spark,
            (None, "2011-09-01", 5),
            (1, None, 7),
            (2, "2011-10-01", None),
            first_seq=20,
        )
    )
    cross_customer_features = FeatureSet(
        {
            **FEATURES.spec,
            "cumsum_total_by_prod_id": ["sum"],
            "cumsum_price_by_order_id": ["max"],
        }
    )
    expected = rows_of(
        snapshots.customer_features(lines, MONTHS, cross_customer_features)
    )
    materialized_ids = set()
    original_temporary_table = snapshots.temporary_table

    def spy_temporary_table(df, *args):
        materialized_ids.update(row.customer_id for row in df.collect())
        return original_temporary_table(df, *args)

    monkeypatch.setattr(snapshots, "temporary_table", spy_temporary_table)
    configure(GROUP_ROWS_SETTING, group_rows)
    assert (
        rows_of(snapshots.customer_features(lines, MONTHS, cross_customer_features))
        == expected
    )
    assert materialized_ids == large
