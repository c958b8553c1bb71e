import pytest
from spendcast.queries import labels
from tests.builders import rows_of


@pytest.fixture(scope="module")
def customers(spark):
    return spark.range(-5, 248).selectExpr(
        "id AS customer_id", "int(id % 7 = 0) AS label"
    )


def assert_balanced(assignments, folds):
    sizes = assignments.toPandas().value_counts(["label", "fold"]).unstack(fill_value=0)
    assert list(sizes.columns) == list(range(1, folds + 1))
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert sizes.sum().max() - sizes.sum().min() <= 1


def test_stratified_folds_are_balanced_on_sample(spark, data_root):
    assert_balanced(labels.stratified_folds(spark, str(data_root / "sf0.01")), 10)
