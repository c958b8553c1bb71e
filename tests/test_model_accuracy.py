"""Check that each model query's AUC on the sample data meets a minimum without suggesting label leakage.

The boosted models use few trees to keep the tests fast. All their other hyperparameters are the defaults.
"""

from dataclasses import replace
from functools import partial

import pandas as pd
import pytest

from spendcast.models.boosting import BoostedTrees
from spendcast.queries import forecasts
from tests.compare import pairwise_auc

pytestmark = pytest.mark.usefixtures("shared_features")

TREES = BoostedTrees(rounds=6)
LEAKAGE_THRESHOLD = 0.97


@pytest.fixture(scope="module")
def run(spark, data_root):
    return lambda query: query(spark, str(data_root / "sf0.01")).toPandas()


@pytest.fixture(scope="module")
def outcome_auc(data_root):
    outcomes = pd.read_parquet(data_root / "sf0.01" / "spend_outcomes.parquet").dropna()

    def compute_auc(scores, column="probability"):
        labelled = (
            scores[["customer_id", column]]
            .dropna()
            .drop_duplicates()
            .merge(outcomes, on="customer_id")
        )
        return pairwise_auc(labelled["label"], labelled[column])

    return compute_auc


def make_case(query, *expected, **query_kwargs):
    return pytest.param(partial(query, **query_kwargs), *expected, id=query.__name__)


@pytest.mark.parametrize(
    ("query", "floors"),
    [
        make_case(forecasts.boosted_submission, {"probability": 0.75}, trees=TREES),
        make_case(
            forecasts.text_feature_submission, {"probability": 0.75}, trees=TREES
        ),
        make_case(
            forecasts.oof_boosted_submission, {"probability": 0.75}, round_limit=2
        ),
        make_case(forecasts.oof_neural_submission, {"mean_probability": 0.68}),
        make_case(forecasts.neural_scores, {"probability": 0.68}),
        make_case(
            forecasts.stacked_months_forecast, {"probability": 0.77}, trees=TREES
        ),
        make_case(
            forecasts.blended_forecast,
            {
                "probability": 0.75,
                "boosted_probability": 0.75,
                "neural_probability": 0.75,
            },
            trees=TREES,
        ),
    ],
)
def test_forecast_holdout_auc_is_within_bounds(run, outcome_auc, query, floors):
    scores = run(query)
    for column, min_auc in floors.items():
        assert min_auc <= outcome_auc(scores, column) < LEAKAGE_THRESHOLD


@pytest.mark.parametrize(
    ("query", "group", "floor"),
    [
        make_case(
            forecasts.boosted_settings_search,
            "candidate_no",
            0.68,
            candidates=[
                replace(trees, rounds=3) for trees in forecasts.CANDIDATE_TREES
            ],
        ),
    ],
)
def test_backtest_auc_is_within_bounds(run, query, group, floor):
    for _, group_scores in run(query).groupby(group):
        assert (
            floor
            <= pairwise_auc(group_scores["label"], group_scores["probability"])
            < LEAKAGE_THRESHOLD
        )


def test_saved_model_auc_is_within_bounds(run, outcome_auc):
    scores = run(partial(forecasts.saved_model_scores, trees=TREES)).set_index(
        "model_name"
    )
    assert (
        0.75 <= outcome_auc(scores.loc["boosted"]) < LEAKAGE_THRESHOLD
        and 0.68 <= outcome_auc(scores.loc["neural"]) < LEAKAGE_THRESHOLD
    )


def test_categorical_forecast_is_accurate_without_label_leakage(run, outcome_auc):
    scores = run(
        partial(forecasts.oof_categorical_forecast, folds=4, trees=TREES)
    ).set_index("year_month")
    assert 0.75 <= outcome_auc(scores.loc["2011-12"]) < LEAKAGE_THRESHOLD
    assert (
        0.70
        <= pairwise_auc(
            scores.loc["2011-11", "label"], scores.loc["2011-11", "probability"]
        )
        <= 0.88
    )
