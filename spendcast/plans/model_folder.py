"""Persist fitted models, with the artifacts needed to rebuild their features, for later batch scoring.

The manifest is written last as a commit marker, so a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.features.snapshots import (
    DEFAULT_FEATURES,
    FeatureSet,
    customer_features,
    labelled_snapshots,
)
from spendcast.functions.names import require_columns
from spendcast.models.base import run_concurrently
from spendcast.models.boosting import BoostedModel, BoostedTrees
from spendcast.models.neural import NeuralModel, NeuralNet
from spendcast.operators.preprocessing import text_columns, vocabulary
from spendcast.operators.sequences import Step
from spendcast.plans.training_data import assemble_features
from spendcast.sources.folders import glob_paths
from spendcast.sources.tables import ORDER_LOG_SCHEMA, create_small_table

SCORE_COLUMNS = (
    "model_name",
    "customer_id",
    "trained_month",
    "feature_count",
    "probability",
)

_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (BoostedModel, NeuralModel)
}


@dataclass(frozen=True)
class TrainedModels:
    """Models trained on one month, keyed by name. `codes` is the vocabulary of their text features, if any."""

    models: Mapping[str, BoostedModel | NeuralModel]
    features: FeatureSet
    codes: DataFrame | None
    month: str
    threshold: float

    def rows_of(self, lines: DataFrame, month: str) -> DataFrame:
        """Build features as in training for customers known at the start of `month`, without reading labels."""
        require_columns(lines.columns, ORDER_LOG_SCHEMA, "the order log")
        return assemble_features(
            customer_features(lines, [month], self.features),
            self.features.names,
            self.codes,
        )

    def score_with(self, model_name: str, features_df: DataFrame) -> DataFrame:
        """Add the named model's `probability` and metadata columns to the assembled features."""
        metadata = {
            "model_name": model_name,
            "trained_month": self.month,
            "feature_count": len(self.features.names),
        }
        return (
            self.models[model_name]
            .score(features_df)
            .withColumns({key: F.lit(value) for key, value in metadata.items()})
        )


def train_and_save(
    lines: DataFrame,
    learners: Mapping[str, BoostedTrees | NeuralNet],
    model_dir: str,
    month: str,
    threshold: float = SPEND_THRESHOLD,
    features: FeatureSet = DEFAULT_FEATURES,
) -> TrainedModels:
    """Fit the learners on a completed month's snapshot and save them. `model_dir` must not already contain models."""
    if not all(
        isinstance(statistic, str)
        for statistics in features.spec.values()
        for statistic in statistics
    ):
        raise ValueError("only a spec of named statistics can be saved")
    spark, vocab = lines.sparkSession, None
    snapshot = labelled_snapshots(lines, [month], threshold, features)
    if text_cols := text_columns(snapshot, features.names):
        vocabulary(snapshot, text_cols).write.parquet(f"{model_dir}/vocabulary")
        vocab = spark.read.parquet(f"{model_dir}/vocabulary")
    train = assemble_features(snapshot, features.names, vocab)
    models = dict(
        zip(
            learners,
            run_concurrently(
                spark, lambda learner: learner.fit(train), learners.values()
            ),
            strict=True,
        )
    )

    for name, model in models.items():
        model.save(f"{model_dir}/models/{name}")
    manifest = {
        "models": {
            name: class_name
            for name, model in models.items()
            for class_name in _MODEL_CLASSES
            if isinstance(model, _MODEL_CLASSES[class_name])
        },
        "features": asdict(features),
        "text_features": text_cols,
        "month": month,
        "threshold": threshold,
    }
    create_small_table(spark, [(json.dumps(manifest),)], "value string").coalesce(
        1
    ).write.text(f"{model_dir}/manifest")
    return TrainedModels(models, features, vocab, month, threshold)


def load(spark: SparkSession, model_dir: str) -> TrainedModels:
    """Load models saved by `train_and_save` in any session. Raise `FileNotFoundError` if an artifact is missing."""

    def require_artifact(name: str) -> str:
        if not glob_paths(spark, f"{model_dir}/{name}/[a-z]*"):
            raise FileNotFoundError(
                f"the model folder {model_dir} is incomplete: it lacks {name}"
            )
        return f"{model_dir}/{name}"

    manifest = json.loads(spark.read.text(require_artifact("manifest")).first().value)
    feature_config = manifest["features"]
    return TrainedModels(
        models={
            name: _MODEL_CLASSES[class_name].load(require_artifact(f"models/{name}"))
            for name, class_name in manifest["models"].items()
        },
        features=FeatureSet(
            feature_config["spec"],
            [Step(**step) for step in feature_config["steps"]],
            feature_config["order_by"],
        ),
        codes=(
            spark.read.parquet(require_artifact("vocabulary"))
            if manifest["text_features"]
            else None
        ),
        month=manifest["month"],
        threshold=manifest["threshold"],
    )


def score_month(lines: DataFrame, model_dir: str, month: str) -> DataFrame:
    """Score the customers known at the start of `month` with every saved model, without retraining."""
    trained = load(lines.sparkSession, model_dir)
    features_df = trained.rows_of(lines, month)
    return reduce(
        DataFrame.union,
        (
            trained.score_with(name, features_df).select(*SCORE_COLUMNS)
            for name in trained.models
        ),
    )
