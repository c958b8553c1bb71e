"""Check physical plans for performance regressions such as extra shuffles, repeated scans and lost pushdown."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendcast.features import snapshots
from spendcast.features.snapshots import FeatureSet, enrich_lines, feature_plan
from spendcast.operators.blocks import GROUP_ROWS_SETTING
from spendcast.operators.labels import baseline_scores
from spendcast.queries import exports, profiles, sequences
from spendcast.sources.tables import read_table


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_baseline_uses_one_shuffle_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan_of
):
    scores = baseline_scores(read_table(spark, sample_dir, "order_lines"), "2011-12")
    assert plan_of(scores).count("Exchange") == 1
    formatted_plan = plan_of(scores, "formatted")
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,customer_id:bigint,total:decimal(18,4)>"
        in formatted_plan
    )
    assert re.search(r"PushedFilters: .*LessThan\(order_date", formatted_plan)


def test_sequences_over_five_keys_use_four_shuffles_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(enrich_lines(read_table(spark, sample_dir, "order_lines")))
    assert plan.count("Exchange") == 4
    assert "Python" not in plan


@pytest.mark.usefixtures("split_groups")
def test_splitting_hot_keys_shuffles_order_lines_once(
    spark, sample_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_lines = plan_of(
        sequences.product_running_totals(spark, sample_dir)
    ).splitlines()
    shuffle_inputs = [
        plan_lines[i + 1] for i, line in enumerate(plan_lines) if "Exchange" in line
    ]
    assert sum("Project [row_seq" in child for child in shuffle_inputs) == 1


def test_profile_with_medians_and_distinct_counts_uses_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(profiles.product_profile(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "Expand" not in plan


RUNNING_MEDIANS = FeatureSet(
    {
        "cumsum_total_by_cust_id": ["median"],
        "cumsum_total_by_prod_id": ["median", "nunique"],
    }
)


@pytest.mark.parametrize(
    "months", [["2011-12"], ["2011-09", "2011-10", "2011-11", "2011-12"]]
)
def test_non_skewed_customers_use_one_shuffle_for_any_number_of_months(
    ledger, plan_of, months
):
    with feature_plan(ledger, months, RUNNING_MEDIANS) as features:
        plan = plan_of(features)
        files = [Path(urlparse(uri).path) for uri in features.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert plan.index("Generate") < plan.index("Window") < plan.index("Exchange")
    assert re.search(r"PartitionFilters: \[[^]]*is_large#\d+ = 0", plan)
    assert not any(path.exists() for path in files)


def test_large_customer_scans_use_partition_pruning(
    ledger, configure, monkeypatch, plan_of
):
    captured = {}
    original_temporary_table = snapshots.temporary_table

    def spy_temporary_table(df, purpose, *partition_by):
        captured[purpose] = plan_of(df), {row.customer_id for row in df.collect()}
        return original_temporary_table(df, purpose, *partition_by)

    monkeypatch.setattr(snapshots, "temporary_table", spy_temporary_table)
    configure(GROUP_ROWS_SETTING, 3)
    with feature_plan(ledger, ["2011-12"], RUNNING_MEDIANS) as features:
        assert plan_of(features).count("PartitionFilters: [isnotnull(is_large") == 1
    plan, customer_ids = captured["large-lines"]
    assert customer_ids == {1}
    assert plan.count("FileScan") == len(
        re.findall(r"PartitionFilters: \[[^]]*is_large#\d+ = 1", plan)
    )


def test_filter_on_parsed_exports_does_not_reparse(spark, sample_dir, plan_of):
    plan = plan_of(exports.order_csv_rejects(spark, sample_dir), "formatted")
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan
