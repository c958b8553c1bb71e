"""Tune boosted tree hyperparameters on the last completed month and forecast with the best candidate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.calendar import month_range, shift_month
from spendcast.models.base import run_concurrently
from spendcast.models.boosting import BoostedTrees
from spendcast.operators.lookups import prepare_lookup
from spendcast.operators.metrics import roc_auc
from spendcast.operators.scores import fill_template
from spendcast.plans.forecast import ForecastSettings
from spendcast.plans.training_data import materialize_snapshots
from spendcast.sources.csv_files import write_csv
from spendcast.sources.run_table import RUN_TABLE, append_runs
from spendcast.sources.tables import to_ddl, create_small_table
from spendcast.sources.workspace import materialize

_TRIAL_SCHEMA = (
    "candidate_no int, max_depth int, learning_rate double, auc double, is_best boolean"
)


def tune_and_forecast(
    lines: DataFrame,
    template: DataFrame,
    candidates: Sequence[BoostedTrees],
    settings: ForecastSettings,
    output_dir: str,
) -> DataFrame:
    """Forecast with the best candidate and return every candidate's validation scores, `auc` and `is_best` flag.

    Candidates are validated on the month before the forecast and trained on the month before that. They are numbered
    from 1 and appended to the run table `<output_dir>/runs` with run ID `settings.run_id + candidate_no`.
    The first candidate with the highest AUC is refitted on the validation month, and the template is filled with
    its forecast and written to `<output_dir>/submission`.
    """
    if not candidates:
        raise ValueError("give at least one candidate")
    spark = lines.sparkSession
    candidates_by_no = dict(enumerate(candidates, 1))
    months = month_range(shift_month(settings.month, -2), settings.month)
    train, validation, test = materialize_snapshots(
        lines, months, settings.threshold, settings.features
    )
    trees_by_bin_config = {(trees.bins, trees.seed): trees for trees in candidates}
    binned = {
        bin_config: trees.shared_bins(train)
        for bin_config, trees in trees_by_bin_config.items()
    }

    def run_trial(candidate_no: int) -> DataFrame:
        trees = candidates_by_no[candidate_no]
        scored = trees.fit(train, binned=binned[trees.bins, trees.seed]).score(
            validation
        )
        return scored.select(
            F.lit(candidate_no).alias("candidate_no"),
            "customer_id",
            "label",
            "probability",
        )

    scores = materialize(
        reduce(DataFrame.union, run_concurrently(spark, run_trial, candidates_by_no)),
        "trial-scores",
    )
    aucs = dict(
        roc_auc(scores, ["candidate_no"]).select("candidate_no", "auc").collect()
    )
    best_no = max(
        candidates_by_no, key=lambda candidate_no: aucs.get(candidate_no) or 0.0
    )

    run_records = []
    for candidate_no, trees in candidates_by_no.items():
        params = {"month": months[1], "threshold": settings.threshold, **asdict(trees)}
        run_records += [
            (settings.run_id + candidate_no, "param", name, str(value), None)
            for name, value in params.items()
        ]
        run_records.append(
            (
                settings.run_id + candidate_no,
                "metric",
                "AUC",
                None,
                aucs.get(candidate_no),
            )
        )
    append_runs(
        create_small_table(spark, run_records, to_ddl(RUN_TABLE)), f"{output_dir}/runs"
    )

    forecast = (
        candidates_by_no[best_no]
        .fit(validation)
        .score(test.drop("total", "label"))
        .select("customer_id", "probability")
    )
    write_csv(fill_template(template, forecast), output_dir, "submission", ["row_no"])

    trials = [
        (n, trees.max_depth, trees.learning_rate, aucs.get(n), n == best_no)
        for n, trees in candidates_by_no.items()
    ]
    results = prepare_lookup(
        create_small_table(spark, trials, _TRIAL_SCHEMA), "trials"
    ).join_to(scores, ["candidate_no"])
    return results.select(
        "candidate_no",
        "max_depth",
        "learning_rate",
        *scores.columns[1:],
        "auc",
        "is_best",
    )
