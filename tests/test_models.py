from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.models.boosting import BoostedModel, BoostedTrees, best_round
from spendcast.sources.tables import create_small_table
from spendcast.sources.workspace import materialize
from tests.builders import rows_of
from tests.compare import pairwise_auc

FEATURE_NAMES = ["signal", "weak", "noise", "constant"]
SMALL_BOOSTED_TREES = BoostedTrees(rounds=4)


def planted(spark, num_customers, seed):
    """Generate labelled rows with heavy-tailed features, the first of which largely determines spend.

    Includes one extreme outlier and one customer with zero spend.
    """
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.lognormal(3, 1, (num_customers, 3)), np.ones(num_customers)]
    )
    features[0, :3], features[1, :3] = 1e12, 0
    total = (
        3
        * features[:, 0]
        * features[:, 1] ** 0.3
        * rng.lognormal(0, 0.3, num_customers)
    )
    rows = [
        (i, list(features[i]), total[i], int(total[i] > 300))
        for i in range(num_customers)
    ]
    schema = "customer_id bigint, features array<double>, total double, label int"
    return materialize(create_small_table(spark, rows, schema), "planted")


@pytest.fixture(scope="module")
def train(spark):
    return planted(spark, 600, seed=1)


@pytest.fixture(scope="module")
def unseen(spark):
    return planted(spark, 400, seed=2)


def compute_auc(scored_df):
    return pairwise_auc(
        *zip(*scored_df.select("label", "probability").collect(), strict=True)
    )


@dataclass(frozen=True)
class MemorisingLearner:
    """Fake learner whose models score 1 for customers in the training set.

    Set ``crash_without`` to a customer ID to make ``fit`` raise when that customer is missing.
    """

    fitted: list = field(default_factory=list, repr=False)
    crash_without: int | None = field(default=None, repr=False)

    def fit(self, train, valid=None):
        customer_ids = [row.customer_id for row in train.collect()]
        if self.crash_without is not None and self.crash_without not in customer_ids:
            raise InterruptedError
        self.fitted.append(customer_ids)
        return MemorisingModel(customer_ids)


@dataclass(frozen=True)
class MemorisingModel:
    seen: list

    def score(self, df):
        return df.withColumn(
            "probability", F.col("customer_id").isin(self.seen).cast("double")
        )


def test_seeded_fit_is_independent_of_shuffle_partitions(spark, unseen, configure):
    train_df = planted(spark, 20_000, seed=3)
    scores = []
    for partitions in (2, 8):
        configure("spark.sql.shuffle.partitions", partitions)
        scores.append(
            [
                score
                for _, score in rows_of(
                    SMALL_BOOSTED_TREES.fit(train_df).score(unseen),
                    "customer_id",
                    "probability",
                )
            ]
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-12)


@pytest.mark.parametrize(
    ("curve", "best"),
    [
        ([0.6, 0.7, 0.7, 0.65], 2),
        ([0.7, 0.6, 0.8], 3),
        ([0.7, 0.6, 0.6, 0.9], 1),
        ([None, None], 1),
    ],
)
def test_best_round_is_first_maximum_within_patience(curve, best):
    assert best_round(curve, patience=2) == best


def test_early_stopping_stops_after_patience_rounds_and_keeps_best_model(
    train, unseen, tmp_path
):
    result = BoostedTrees(rounds=500, patience=4, max_depth=1).fit_until_stalled(
        train, unseen
    )
    assert result.best_round > 7, "the best round should lie beyond the first fit"
    assert len(result.valid_auc) == result.grown.rounds == result.best_round + 4
    assert (
        result.valid_auc.index(max(result.valid_auc)) + 1
        == result.best_round
        == result.model.rounds
    )

    result.model.save(str(tmp_path / "model"))
    reloaded = BoostedModel.load(str(tmp_path / "model"))
    assert compute_auc(reloaded.score(unseen)) == pytest.approx(max(result.valid_auc))


def test_early_stopping_evaluates_each_round_once(train, unseen, monkeypatch):
    round_counts = []
    auc_batches = []
    original_auc_by_round = BoostedModel.auc_by_round

    def spy_auc_by_round(model, df, skipped=0):
        round_counts.append(model.rounds)
        auc_batches.append(original_auc_by_round(model, df, skipped))
        return auc_batches[-1]

    monkeypatch.setattr(BoostedModel, "auc_by_round", spy_auc_by_round)
    result = BoostedTrees(rounds=20, patience=4, max_depth=1).fit_until_stalled(
        train, unseen
    )
    assert len(round_counts) > 1 and sum(map(len, auc_batches)) == round_counts[-1]
    assert sum(round_counts) < 4 * round_counts[-1]
    assert result.valid_auc == original_auc_by_round(result.grown, unseen)


def test_truncated_model_matches_fit_with_fewer_rounds(train, unseen):
    larger_model = BoostedTrees(rounds=SMALL_BOOSTED_TREES.rounds + 3).fit(train)
    assert rows_of(
        larger_model.up_to(SMALL_BOOSTED_TREES.rounds).score(unseen)
    ) == rows_of(SMALL_BOOSTED_TREES.fit(train).score(unseen))


def create_segmented_table(spark, rows):
    df = create_small_table(
        spark, rows, "customer_id bigint, segment string, label int"
    )
    return df.withColumn("features", F.array(F.lit(0.0)))


def test_early_stopping_requires_validation_data(train):
    with pytest.raises(ValueError, match="needs validation rows"):
        BoostedTrees(patience=1).fit(train)
