"""Backtest forecasts against historical outcomes in the order log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.functions.calendar import month_range, shift_month
from spendcast.functions.numbers import clipped_ratio
from spendcast.models.base import Learner, run_concurrently
from spendcast.operators.labels import label_history
from spendcast.operators.metrics import roc_auc
from spendcast.plans.training_data import materialize_snapshots
from spendcast.sources.workspace import materialize


class BacktestResult(NamedTuple):
    """The `label` and `probability` per customer and month, and the ROC AUC per month."""

    scores: DataFrame
    monthly_auc: DataFrame


def backtest_baseline(
    lines: DataFrame,
    start_month: str,
    end_month: str,
    threshold: float = SPEND_THRESHOLD,
) -> BacktestResult:
    """Backtest the baseline from `start_month` to `end_month` inclusive, in a single scan of the order log."""
    labels = label_history(
        lines, month_range(shift_month(start_month, -1), end_month), threshold
    )
    previous_total = F.lag("total").over(
        Window.partitionBy("customer_id").orderBy("year_month")
    )
    scores = labels.withColumn("probability", clipped_ratio(previous_total, threshold))
    return _evaluate_scores(scores.filter(F.col("year_month") >= start_month))


def backtest_learner(
    lines: DataFrame,
    months: Sequence[str],
    learner: Learner,
    threshold: float = SPEND_THRESHOLD,
) -> BacktestResult:
    """Score each month with a model trained only on the previous month's snapshot."""
    required_months = sorted({*months, *(shift_month(month, -1) for month in months)})
    snapshots = dict(
        zip(
            required_months,
            materialize_snapshots(lines, required_months, threshold),
            strict=True,
        )
    )

    def backtest_month(month: str) -> DataFrame:
        return learner.fit(snapshots[shift_month(month, -1)]).score(snapshots[month])

    return _evaluate_scores(
        reduce(
            DataFrame.unionByName,
            run_concurrently(lines.sparkSession, backtest_month, months),
        )
    )


def _evaluate_scores(scores: DataFrame) -> BacktestResult:
    materialized = materialize(
        scores.select("year_month", "customer_id", "label", "probability"), "backtest"
    )
    return BacktestResult(materialized, roc_auc(materialized, ["year_month"]))
