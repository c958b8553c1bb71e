"""Next-month forecast queries for each forecasting method."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import FOLDS, FORECAST_MONTH, SPEND_THRESHOLD, TRAINING_MONTH
from spendcast.features.catalog import DEFAULT_SPEC
from spendcast.features.snapshots import FeatureSet
from spendcast.functions.calendar import month_range
from spendcast.models.boosting import ROUND_LIMIT, BoostedTrees, early_stopped_trees
from spendcast.models.neural import NeuralNet
from spendcast.operators.profiles import Spec
from spendcast.plans import forecast, model_folder
from spendcast.plans.account_forecast import forecast_with_categories
from spendcast.plans.forecast import ForecastSettings
from spendcast.plans.stacked_forecast import forecast_from_months
from spendcast.plans.tuning import tune_and_forecast
from spendcast.sources.inputs import read_template
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import new_folder

FORECAST_TREES = BoostedTrees()
NETWORK = NeuralNet()

SPEC_WITH_LAST_PRODUCT: Spec = {
    **DEFAULT_SPEC,
    "product_id": (*DEFAULT_SPEC["product_id"], "last"),
}
PAST_MONTHS = tuple(month_range("2010-01", TRAINING_MONTH))
CANDIDATE_TREES = tuple(
    BoostedTrees(max_depth=depth, learning_rate=rate)
    for depth in (3, 5, 7)
    for rate in (0.05, 0.1)
)


def baseline_submission(
    spark: SparkSession,
    data_dir: str,
    month: str = FORECAST_MONTH,
    threshold: float = SPEND_THRESHOLD,
) -> DataFrame:
    """Build a submission from the baseline scores."""
    return _build_submission(
        spark, data_dir, "baseline", ForecastSettings(month, threshold)
    )


def boosted_submission(
    spark: SparkSession, data_dir: str, trees: BoostedTrees = FORECAST_TREES
) -> DataFrame:
    """Build a submission from a single boosted model (100 trees by default)."""
    return _build_submission(spark, data_dir, "boosted", ForecastSettings(trees=trees))


def oof_boosted_submission(
    spark: SparkSession, data_dir: str, round_limit: int = ROUND_LIMIT
) -> DataFrame:
    """Build a submission by averaging ten boosted models, one per fold, trained with early stopping."""
    return _build_submission(
        spark,
        data_dir,
        "oof_boosted",
        ForecastSettings(fold_trees=early_stopped_trees(round_limit)),
    )


def oof_neural_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission with the vote share and mean probability of ten pretrained networks, one per fold."""
    return _build_submission(spark, data_dir, "oof_neural", ForecastSettings())


def neural_scores(
    spark: SparkSession, data_dir: str, network: NeuralNet = NETWORK
) -> DataFrame:
    """Return each known customer's high-spend probability and predicted class from a single neural network."""
    return forecast.neural_forecast(
        read_table(spark, data_dir, "order_lines"), ForecastSettings(network=network)
    )


def blended_forecast(
    spark: SparkSession,
    data_dir: str,
    trees: BoostedTrees = FORECAST_TREES,
    network: NeuralNet = NETWORK,
) -> DataFrame:
    """Return each known customer's boosted tree and neural network probabilities, and their mean."""
    settings = ForecastSettings(trees=trees, network=network)
    return forecast.blended_forecast(
        read_table(spark, data_dir, "order_lines"), settings
    )


def text_feature_submission(
    spark: SparkSession,
    data_dir: str,
    spec: Spec = SPEC_WITH_LAST_PRODUCT,
    trees: BoostedTrees = FORECAST_TREES,
) -> DataFrame:
    """Build a submission from a boosted model with text features (by default, each customer's last product)."""
    submission = _build_submission(
        spark,
        data_dir,
        "boosted",
        ForecastSettings(features=FeatureSet(spec), trees=trees),
    )
    reordered = submission.select(
        *(name for name in submission.columns if name != "probability"), "probability"
    )
    return reordered.withColumnRenamed("product_id_last_code", "product_code")


def oof_categorical_forecast(
    spark: SparkSession,
    data_dir: str,
    categorical: Sequence[str] = ("segment", "postcode"),
    folds: int = FOLDS,
    trees: BoostedTrees = FORECAST_TREES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return out-of-fold scores and next month's mean score, using order history and categorical account features."""
    lines = read_table(spark, data_dir, "order_lines")
    accounts = read_table(spark, data_dir, "customer_traits")
    settings = ForecastSettings(trees=trees, folds=folds)
    return forecast_with_categories(
        lines,
        accounts,
        categorical,
        settings,
        output_dir or new_folder(spark, "forecast"),
    )


def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    trees: BoostedTrees = FORECAST_TREES,
    network: NeuralNet = NETWORK,
) -> DataFrame:
    """Return next month's boosted tree and neural network scores, before and after a save/load round trip."""
    lines = read_table(spark, data_dir, "order_lines")
    path = model_dir or new_folder(spark, "models")
    fitted = model_folder.train_and_save(
        lines, {"boosted": trees, "neural": network}, path, TRAINING_MONTH
    )
    loaded = model_folder.load(spark, path)
    features_df = loaded.rows_of(lines, FORECAST_MONTH)

    def score_fitted_and_loaded(model_name: str) -> DataFrame:
        fitted_scores = (
            fitted.models[model_name]
            .score(features_df)
            .withColumnRenamed("probability", "fitted_probability")
        )
        return loaded.score_with(model_name, fitted_scores).select(
            *model_folder.SCORE_COLUMNS, "fitted_probability"
        )

    return reduce(DataFrame.union, map(score_fitted_and_loaded, loaded.models))


def stacked_months_forecast(
    spark: SparkSession,
    data_dir: str,
    training_months: Sequence[str] = PAST_MONTHS,
    month: str = FORECAST_MONTH,
    trees: BoostedTrees = FORECAST_TREES,
    table_path: str | None = None,
) -> DataFrame:
    """Score customers with one model trained on all `training_months`, and add per-customer training data counts."""
    lines = read_table(spark, data_dir, "order_lines")
    path = table_path or new_folder(spark, "training-table")
    train, scores = forecast_from_months(
        lines, training_months, ForecastSettings(month, trees=trees), path
    )
    agg_exprs = {
        "training_rows": F.count("*"),
        "positive_rows": F.sum("label"),
        "training_lines": F.sum("total_count"),
    }
    train_counts = train.groupBy("customer_id").agg(
        *(expr.cast("bigint").alias(name) for name, expr in agg_exprs.items())
    )
    return (
        scores.join(train_counts, "customer_id", "left")
        .fillna(0, list(agg_exprs))
        .select("customer_id", *agg_exprs, "probability")
    )


def boosted_settings_search(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[BoostedTrees] = CANDIDATE_TREES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each candidate's scores and AUC on the last completed month, and refit the best to write a forecast."""
    lines = read_table(spark, data_dir, "order_lines")
    template = read_template(spark, _template_path(data_dir))
    return tune_and_forecast(
        lines,
        template,
        candidates,
        ForecastSettings(),
        output_dir or new_folder(spark, "tuning"),
    )


def _template_path(data_dir: str) -> str:
    return f"{data_dir}/score_template.parquet"


def _build_submission(
    spark: SparkSession, data_dir: str, method: str, settings: ForecastSettings
) -> DataFrame:
    log_path = f"{data_dir}/order_lines.parquet"
    template_path = _template_path(data_dir)
    return forecast.run_forecast(
        spark, log_path, template_path, new_folder(spark, "forecast"), method, settings
    )
