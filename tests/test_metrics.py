import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from spendcast.operators.metrics import (
    classification_report,
    cv_report,
    roc_auc,
    threshold_curve,
)
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of
from tests.compare import pairwise_auc

SCORES = [
    (0, 0.1),
    (0, 0.4),
    (1, 0.4),
    (0, 0.5),
    (1, 0.5),
    (0, 0.7),
    (1, 0.8),
    (1, 0.9),
]


def scored(spark, rows):
    return create_small_table(spark, rows, "label int, probability double")


@pytest.mark.usefixtures("either_route")
def test_auc_matches_pairwise_reference(spark):
    rng = random.Random(5)
    groups = {
        "tied": [(rng.randrange(2), rng.randrange(4) / 4) for _ in range(60)],
        "distinct": [(rng.randrange(2), rng.random()) for _ in range(60)],
        None: [(0, -0.0), (1, 0.0), (1, 0.0)],
        "one label": [(1, 0.2), (1, 0.3)],
    }
    rows = [(group, *row) for group, group_rows in groups.items() for row in group_rows]
    invalid_rows = [
        ("tied", None, 0.5),
        ("tied", 2, 0.5),
        ("tied", 1, None),
        ("tied", 1, float("nan")),
    ]
    df = create_small_table(
        spark, rows + invalid_rows, "name string, label int, probability double"
    )
    expected = {
        group: pairwise_auc(*zip(*group_rows, strict=True))
        for group, group_rows in groups.items()
    }
    assert dict(roc_auc(df, ["name"]).select("name", "auc").collect()) == pytest.approx(
        expected
    )


def test_large_group_auc_matches_unbinned_mllib_evaluator(spark):
    label = (F.col("id") % 5 == 0).cast("int")
    score = F.when(F.col("id") % 3 == 0, 0.5).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6 + label / 4
    )
    df = spark.range(200_000).select(label.alias("label"), score.alias("probability"))
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(df)
    assert rows_of(roc_auc(df)) == [
        (200_000, 40_000, pytest.approx(expected, abs=1e-9))
    ]


def test_auc_is_null_for_empty_input(spark):
    assert rows_of(roc_auc(scored(spark, []))) == [(0, 0, None)]


def test_classification_report_at_two_thresholds(spark):
    df = scored(spark, SCORES)
    assert rows_of(classification_report(df)) == [
        pytest.approx((2, 1, 2, 3, 2 / 3, 1 / 2, 4 / 7, 0.75))
    ]
    assert rows_of(classification_report(df, threshold=0.9)) == [
        (0, 0, 4, 4, 0, 0, 0, 0.75)
    ]


def test_best_f1_tie_selects_lowest_threshold(spark):
    rows = [(0, 0.1), (1, 0.2), (0, 0.3), (0, 0.4), (1, 0.5)]
    curve = threshold_curve(
        scored(spark, rows).withColumn("run_id", F.lit(1)), ["run_id"]
    )
    assert rows_of(curve.filter(F.col("f1") > 0.6), "threshold", "is_best") == [
        (0.1, True),
        (0.4, False),
    ]


def test_single_class_fold_is_excluded_from_mean_auc_but_included_in_oof_auc(spark):
    rows = [(1, 0, 0.1), (1, 1, 0.2), (2, 0, 0.6), (2, 1, 0.5), (3, 1, 0.9)]
    report = cv_report(
        create_small_table(spark, rows, "fold int, label int, probability double")
    )
    assert rows_of(report, "fold", "fold_auc") == [(1, 1.0), (2, 0.0), (3, None)]
    assert set(rows_of(report, "mean_auc", "oof_auc")) == {(0.5, 4 / 6)}
