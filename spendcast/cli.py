"""Command-line interface to forecast, train, score, blend, evaluate, ingest, or run a named query."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendcast.defaults import FOLDS, FORECAST_MONTH, SPEND_THRESHOLD, TRAINING_MONTH
from spendcast.models.boosting import ROUND_LIMIT, BoostedTrees, early_stopped_trees
from spendcast.models.neural import NeuralNet
from spendcast.plans.ensemble import blend_files
from spendcast.plans.evaluation import evaluate_folders
from spendcast.plans.forecast import METHODS, ForecastSettings, run_forecast
from spendcast.plans.ingest import ingest_exports
from spendcast.plans.model_folder import score_month, train_and_save
from spendcast.queries.catalog import all_queries
from spendcast.session import build_session
from spendcast.sources.inputs import read_order_log
from spendcast.sources.order_exports import read_export_lines


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spendcast").setLevel(logging.INFO)
    args.job(build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spendcast", description="Customer spend forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    forecast = subparsers.add_parser(
        "forecast", help="score a month and fill in the score template"
    )
    forecast.add_argument(
        "--log", required=True, help="the order log, as Parquet or as *.csv"
    )
    forecast.add_argument(
        "--template", required=True, help="the score template, as Parquet or as *.csv"
    )
    forecast.add_argument(
        "--output", required=True, help="the folder for the submission and the reports"
    )
    forecast.add_argument("--method", choices=METHODS, default="baseline")
    forecast.add_argument(
        "--month", default=FORECAST_MONTH, help="the month to forecast, as yyyy-MM"
    )
    forecast.add_argument(
        "--threshold",
        type=float,
        default=SPEND_THRESHOLD,
        help="high spend lies above this",
    )
    forecast.add_argument("--folds", type=int, default=FOLDS)
    forecast.add_argument(
        "--round-limit", type=int, default=ROUND_LIMIT, help="the most trees per fold"
    )
    forecast.set_defaults(job=_run_forecast)

    train = subparsers.add_parser(
        "train", help="fit boosted trees and a network on a closed month, and save them"
    )
    train.add_argument(
        "--log", required=True, help="the order log, as Parquet or as *.csv"
    )
    train.add_argument("--models", required=True, help="a new folder for the models")
    train.add_argument(
        "--month", default=TRAINING_MONTH, help="the month to learn from, as yyyy-MM"
    )
    train.add_argument(
        "--threshold",
        type=float,
        default=SPEND_THRESHOLD,
        help="high spend lies above this",
    )
    train.set_defaults(job=_run_train)

    score = subparsers.add_parser("score", help="score a month with saved models")
    score.add_argument(
        "--log", required=True, help="the order log, as Parquet or as *.csv"
    )
    score.add_argument("--models", required=True, help="the folder that `train` wrote")
    score.add_argument(
        "--month", default=FORECAST_MONTH, help="the month to score, as yyyy-MM"
    )
    score.add_argument(
        "--output", required=True, help="a new folder for the scores as Parquet"
    )
    score.set_defaults(job=_run_score)

    blend = subparsers.add_parser(
        "blend",
        help="fill in the score template with a weighted mean of stored predictions",
    )
    blend.add_argument(
        "--run",
        required=True,
        nargs=2,
        action="append",
        metavar=("CSV", "WEIGHT"),
        help="repeatable",
    )
    blend.add_argument(
        "--template", required=True, help="the score template, as Parquet or as *.csv"
    )
    blend.add_argument("--output", required=True, help="the folder for the submission")
    blend.set_defaults(job=_run_blend)

    evaluate = subparsers.add_parser(
        "evaluate", help="print the exact ROC AUC of stored predictions"
    )
    evaluate.add_argument(
        "--labels", required=True, help="a CSV file or folder with a label column"
    )
    evaluate.add_argument(
        "--predictions",
        required=True,
        help="a CSV file or folder with a probability column",
    )
    evaluate.set_defaults(job=_run_evaluate)

    ingest = subparsers.add_parser(
        "ingest", help="load raw CSV order exports into a typed table and a quarantine"
    )
    ingest.add_argument("--exports", required=True, help="the folder of exports")
    ingest.add_argument("--output", required=True)
    ingest.set_defaults(job=_run_ingest)

    query = subparsers.add_parser(
        "query",
        help="run a ready-made query over a folder of tables",
        epilog="\n".join(
            f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
            for name, query_fn in all_queries().items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--data", required=True, help="the folder that holds the Parquet tables"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is printed",
    )
    query.set_defaults(job=_run_query)
    return parser


def _run_forecast(spark: SparkSession, args: Namespace) -> None:
    fold_trees = early_stopped_trees(args.round_limit)
    settings = ForecastSettings(
        args.month, args.threshold, fold_trees=fold_trees, folds=args.folds
    )
    submission = run_forecast(
        spark, args.log, args.template, args.output, args.method, settings
    )
    print(f"wrote {submission.count()} rows to {args.output}/submission")


def _run_train(spark: SparkSession, args: Namespace) -> None:
    learners = {"boosted": BoostedTrees(), "neural": NeuralNet()}
    train_and_save(
        read_order_log(spark, args.log),
        learners,
        args.models,
        args.month,
        args.threshold,
    )


def _run_score(spark: SparkSession, args: Namespace) -> None:
    score_month(read_order_log(spark, args.log), args.models, args.month).write.parquet(
        args.output
    )


def _run_blend(spark: SparkSession, args: Namespace) -> None:
    submission = blend_files(
        spark,
        {path: float(weight) for path, weight in args.run},
        args.template,
        args.output,
    )
    print(f"wrote {submission.count()} rows to {args.output}/submission")


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    for run in (
        evaluate_folders(spark, args.labels, args.predictions)
        .orderBy("run_id")
        .toLocalIterator()
    ):
        print(
            f"run {run.run_id}: AUC {run.auc} over {run.scored} customers, {run.left_out} left out"
        )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    orders, quarantine = ingest_exports(
        read_export_lines(spark, args.exports), args.output
    )
    print(
        f"loaded {orders.count()} records and quarantined {quarantine.count()} in {args.output}/records"
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
