"""Queries that ensemble, validate, evaluate and log model runs using their stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.defaults import DECISION_THRESHOLD, FORECAST_MONTH, TRAINING_MONTH
from spendcast.features.snapshots import filter_snapshot
from spendcast.operators import ensembles, metrics, scores, sketches
from spendcast.operators.labels import known_customers, build_label_table
from spendcast.plans.ensemble import write_ensemble
from spendcast.sources.run_table import append_runs, read_runs, run_entries
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import materialize, new_folder

_FOLD_KEYS = ("run_id", "fold", "customer_id")


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fold models' valid probabilities per run and customer."""
    return _combine_fold_forecasts(spark, data_dir).select(
        "run_id", "customer_id", "folds_used", "probability"
    )


def fold_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fold models that predict high spend, per run and customer."""
    return _combine_fold_forecasts(spark, data_dir).select(
        "run_id", "customer_id", "folds_used", "votes", "vote_share"
    )


def soft_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill the score template with the weighted mean of the runs' probabilities, write it as CSV and read it back."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("submissions", "model_runs", "score_template")
    )
    return write_ensemble(
        *tables, output_dir or new_folder(spark, "ensemble"), count_members=True
    )


def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit run weights that minimize the error between the blended probabilities and the true labels."""
    return ensembles.fit_blend_weights(_read_labelled_scores(spark, data_dir))


def ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of runs, compare the AUC of their equal-weight blend with their individual AUCs."""
    run_ids = scores.run_ids(read_table(spark, data_dir, "submissions"))
    return ensembles.compare_blends(_read_labelled_scores(spark, data_dir), run_ids)


def submission_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run against the template, reporting missing customers, unexpected customers and invalid scores."""
    template_df = read_table(spark, data_dir, "score_template")
    return scores.template_mismatches(
        read_table(spark, data_dir, "submissions"), template_df
    )


def positional_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where joining to the template by row position instead of by ID would score the wrong customer."""
    customers_df = known_customers(
        read_table(spark, data_dir, "order_lines"), FORECAST_MONTH
    )
    return scores.positional_alignment(
        customers_df, read_table(spark, data_dir, "score_template")
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1 at the threshold, plus its AUC."""
    labelled_df = materialize(
        _read_labelled_scores(spark, data_dir).drop("customer_id"), "labelled-scores"
    )
    return metrics.classification_report(labelled_df, ["run_id"], threshold)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC and precision-recall points at all thresholds and flag the best F1."""
    return metrics.threshold_curve(_read_labelled_scores(spark, data_dir), ["run_id"])


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per run and customer segment; customers without a segment are grouped under null."""
    traits_df = filter_snapshot(
        read_table(spark, data_dir, "customer_traits"), FORECAST_MONTH
    )
    segments_df = traits_df.select("customer_id", "segment").distinct()
    joined_df = _read_labelled_scores(spark, data_dir).join(
        segments_df, "customer_id", "left"
    )
    return metrics.roc_auc(
        materialize(joined_df.drop("customer_id"), "labelled-scores"),
        ["run_id", "segment"],
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC from quantile sketches, with lower and upper bounds on the exact value."""
    return sketches.approx_auc(_read_labelled_scores(spark, data_dir), ["run_id"])


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC per held-out fold, mean fold AUC and pooled out-of-fold AUC."""
    held_out_df = filter_snapshot(
        read_table(spark, data_dir, "fold_scores"), TRAINING_MONTH
    )
    labels_df = build_label_table(
        read_table(spark, data_dir, "order_lines"), [TRAINING_MONTH]
    )
    labelled_df = scores.labelled_scores(held_out_df, labels_df, _FOLD_KEYS).drop(
        "customer_id"
    )
    return metrics.cv_report(materialize(labelled_df, "labelled-scores"), ["run_id"])


def log_runs(
    spark: SparkSession, data_dir: str, run_table: str | None = None
) -> DataFrame:
    """Append each run's parameters and cross-validation metrics to the run table and return the updated table."""
    path = run_table or new_folder(spark, "runs")
    append_runs(
        run_entries(
            read_table(spark, data_dir, "model_runs"), cv_report(spark, data_dir)
        ),
        path,
    )
    return read_runs(spark, path)


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes_df = read_table(spark, data_dir, "spend_outcomes")
    return scores.labelled_scores(
        read_table(spark, data_dir, "submissions"), outcomes_df
    )


def _combine_fold_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = filter_snapshot(
        read_table(spark, data_dir, "fold_scores"), FORECAST_MONTH
    )
    return ensembles.combine_folds(
        scores.deduplicate_scores(forecasts_df, _FOLD_KEYS), ["run_id", "customer_id"]
    )
