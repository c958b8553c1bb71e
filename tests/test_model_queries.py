"""Test the model training queries with few trees on a synthetic dataset with learnable spend patterns."""

from decimal import Decimal
from inspect import signature

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendcast.features.catalog import FEATURES, build_standard_stats_spec
from spendcast.functions.calendar import before_month
from spendcast.models.boosting import BoostedTrees
from spendcast.queries import forecasts, shared_sql
from spendcast.sources.tables import read_table
from tests.builders import rows_of, write_learnable_dataset
from tests.compare import open_tables, pairwise_auc

pytestmark = pytest.mark.usefixtures("shared_features")

SMALL_BOOSTED_TREES = BoostedTrees(rounds=3)
MIN_AUC = 0.75


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("shop"))
    write_learnable_dataset(spark, data_dir, customers=400)
    return data_dir


@pytest.fixture(scope="module")
def truth(shop):
    """Return ground-truth labels for the final months, indexed by month and customer."""
    labels = (
        open_tables(shop)
        .sql(f"SELECT * FROM {shared_sql.labels('2011-09', '2011-12')}")
        .df()
    )
    return labels.set_index(["year_month", "customer_id"]).sort_index()


@pytest.fixture(scope="module")
def other_november(spark, shop, tmp_path_factory):
    """Write a copy of the order lines with high and low spend inverted from November onward.

    Edge-case lines are left unchanged: they arrive out of date order, so their amounts affect earlier months' features.
    """
    data_dir = str(tmp_path_factory.mktemp("other"))
    is_unchanged = before_month("2011-11") | (F.col("product_id") == "P")
    total = F.when(is_unchanged, F.col("total")).otherwise(
        F.lit(Decimal(250)) - F.col("total")
    )
    lines = read_table(spark, shop, "order_lines").withColumn(
        "total", total.cast("decimal(18,4)")
    )
    lines.write.parquet(f"{data_dir}/order_lines.parquet")
    return data_dir


def assert_predicts(scores, outcomes, column="probability"):
    """Assert that exactly the labelled customers are scored, with valid probabilities and an AUC above MIN_AUC."""
    by_customer = (
        scores[["customer_id", column]]
        .dropna()
        .drop_duplicates()
        .set_index("customer_id")
        .sort_index()
    )
    assert list(by_customer.index) == list(outcomes.index)
    assert by_customer[column].between(0, 1).all()
    assert pairwise_auc(outcomes["label"], by_customer[column]) > MIN_AUC


def test_boosted_submission(spark, shop, truth):
    assert_predicts(
        forecasts.boosted_submission(spark, shop, SMALL_BOOSTED_TREES).toPandas(),
        truth.loc["2011-12"],
    )


def test_oof_boosted_submission(spark, shop, truth):
    assert_predicts(
        forecasts.oof_boosted_submission(spark, shop, round_limit=2).toPandas(),
        truth.loc["2011-12"],
    )


def test_oof_neural_submission(spark, shop, truth):
    submission = forecasts.oof_neural_submission(spark, shop).toPandas()
    assert_predicts(submission, truth.loc["2011-12"], "mean_probability")
    assert set(submission["probability"].dropna()) <= {
        votes / 10 for votes in range(11)
    }


def test_neural_scores(spark, shop, truth):
    scores = forecasts.neural_scores(spark, shop).toPandas()
    assert_predicts(scores, truth.loc["2011-12"])
    assert list(scores["prediction"]) == list(scores["probability"] > 0.5)


@pytest.mark.parametrize(
    ("query", "parameter"),
    [
        (forecasts.blended_forecast, "trees"),
    ],
)
def test_query_defaults_to_forecast_trees(query, parameter):
    trees = signature(query).parameters[parameter].default
    assert trees == forecasts.FORECAST_TREES and trees.rounds == 100


def test_blended_forecast(spark, shop, truth):
    blend = forecasts.blended_forecast(spark, shop, SMALL_BOOSTED_TREES).toPandas()
    assert list(blend["probability"]) == list(
        (blend["boosted_probability"] + blend["neural_probability"]) / 2
    )
    for column in ("boosted_probability", "neural_probability", "probability"):
        assert_predicts(blend, truth.loc["2011-12"], column)


def assert_unchanged(actual_df, expected_df, keys, column):
    assert rows_of(actual_df, *keys) == rows_of(expected_df, *keys)
    values = (
        [row[-1] for row in rows_of(df, *keys, column)]
        for df in (actual_df, expected_df)
    )
    np.testing.assert_allclose(*values, rtol=1e-8, atol=1e-8)


def test_text_feature_submission(spark, shop, truth):
    submission = forecasts.text_feature_submission(
        spark, shop, trees=SMALL_BOOSTED_TREES
    ).toPandas()
    assert list(submission) == [
        "row_no",
        "customer_id",
        "product_id_last",
        "product_code",
        "probability",
    ]
    assert_predicts(submission, truth.loc["2011-12"])

    lines = pd.read_parquet(f"{shop}/order_lines.parquet").sort_values("row_seq")
    histories = (lines[lines["order_date"] < month] for month in ("2011-11", "2011-12"))
    train, test = (
        history.groupby("customer_id")["product_id"].last() for history in histories
    )
    scored_rows = submission.dropna()
    products = sorted({*train, *test})
    assert list(scored_rows["product_id_last"]) == list(
        test[scored_rows["customer_id"]]
    )
    assert list(scored_rows["product_code"]) == list(
        map(products.index, scored_rows["product_id_last"])
    )


def test_oof_categorical_forecast(spark, shop, truth, tmp_path):
    scores = forecasts.oof_categorical_forecast(
        spark, shop, folds=3, trees=SMALL_BOOSTED_TREES, output_dir=str(tmp_path)
    )
    for month, month_scores in (
        scores.toPandas().sort_values("customer_id").groupby("year_month")
    ):
        assert_predicts(month_scores, truth.loc[month])
        assert list(month_scores["label"]) == list(truth.loc[month, "label"])
        assert set(month_scores["fold"].dropna()) == (
            {1, 2, 3} if month == "2011-11" else set()
        )
    importance = spark.read.csv(f"{tmp_path}/importance", header=True)
    assert rows_of(importance, "feature") == sorted(
        (name,) for name in [*FEATURES, "segment", "postcode"]
    )


def test_saved_model_scores(spark, shop, truth):
    scores = forecasts.saved_model_scores(
        spark, shop, trees=SMALL_BOOSTED_TREES
    ).toPandas()
    metadata = scores[
        ["model_name", "trained_month", "feature_count"]
    ].drop_duplicates()
    assert sorted(metadata.values.tolist()) == [
        ["boosted", "2011-11", 157],
        ["neural", "2011-11", 157],
    ]
    assert list(scores["probability"]) == pytest.approx(
        list(scores["fitted_probability"]), abs=1e-9
    )
    for _, model_scores in scores.groupby("model_name"):
        assert_predicts(model_scores, truth.loc["2011-12"])


def test_stacked_months_forecast(spark, shop, truth, tmp_path):
    months = ["2011-06", "2011-10", "2011-11"]
    table_path = tmp_path / "table"
    scores = forecasts.stacked_months_forecast(
        spark, shop, months, trees=SMALL_BOOSTED_TREES, table_path=str(table_path)
    ).toPandas()
    assert_predicts(scores, truth.loc["2011-12"])
    training_counts = scores.set_index("customer_id")[
        ["training_rows", "training_lines"]
    ]
    assert training_counts.loc[[5, -1, -2]].values.tolist() == [
        [2, 6 + 8],
        [2, 0],
        [0, 0],
    ]
    assert scores["positive_rows"].sum() == truth.loc[months[1:], "label"].sum()
    assert {"label", *FEATURES} < set(
        pd.read_parquet(table_path / "year_month=2011-10")
    )
