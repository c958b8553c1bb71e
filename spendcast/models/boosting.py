"""Gradient-boosted trees, with early stopping on validation AUC."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import SEED
from spendcast.models.base import (
    TREE_LAYOUT,
    VECTOR_COL,
    cores_per_fit,
    partition_for_training,
    with_probability,
    with_vector,
)
from spendcast.models.histograms import MAX_DEPTH, BinnedRows, bin_rows, grow_trees
from spendcast.models.trees import Tree, to_mllib_model, leaves, add_tree_margins
from spendcast.operators.score_arrays import auc_by_slot
from spendcast.sources.workspace import enable_checkpoints

ROUND_LIMIT = 10_000
EARLY_STOPPING_ROUNDS = 100

# Training a few extra trees is cheaper than another AUC evaluation on the validation set.
SPARE_ROUNDS = 12

# MLlib exposes tree nodes to Python only through the model's debug string.
_SPLIT_LINE = re.compile(r"If \(feature (\d+) ")
_LEAF_LINE = re.compile(r"Predict: (\S+)")
_TREE_HEADING = re.compile(r"Tree \d+ \(weight \S+\):")


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model with one tree per boosting round. `ensemble` is a plain MLlib model."""

    ensemble: GBTClassificationModel

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        """Load a model written by `save`."""
        return cls(GBTClassificationModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory in MLlib format."""
        self.ensemble.save(path)

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.ensemble.getNumTrees

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column with the predicted probability of label 1."""
        return with_probability(self.ensemble, with_vector(df), df.columns)

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index across all trees."""
        return Counter(map(int, _SPLIT_LINE.findall(self.ensemble.toDebugString)))

    def gain_shares(self) -> dict[int, float]:
        """Return each feature's fraction of the total split gain (squared error reduction), keyed by index."""
        return (
            dict(enumerate(self.ensemble.featureImportances.toArray().tolist()))
            if self.split_counts()
            else {}
        )

    def auc_by_round(self, df: DataFrame, skipped: int = 0) -> list[float | None]:
        """Return the exact AUC for each round after the first `skipped`. All rounds share the same passes over `df`."""
        aucs = dict(
            auc_by_slot(*self._running_margins(df, skipped))
            .select("slot", "auc")
            .collect()
        )
        return [aucs.get(slot) for slot in range(self.rounds - skipped)]

    def _running_margins(self, df: DataFrame, skipped: int) -> tuple[DataFrame, Column]:
        """Return the prepared DataFrame and an array of cumulative margins for rounds after the first `skipped`."""
        trees = _TREE_HEADING.split(self.ensemble.toDebugString)[1:]
        leaf_values = [
            weight * np.array(_LEAF_LINE.findall(tree), dtype=float)
            for tree, weight in zip(trees, self.ensemble.treeWeights, strict=True)
        ]

        def compute_running_margins(leaf_ids: pd.Series) -> pd.Series:
            ids_by_tree = np.stack(leaf_ids.to_numpy()).astype(int).T
            tree_outputs = np.column_stack(
                [
                    values[ids]
                    for values, ids in zip(leaf_values, ids_by_tree, strict=True)
                ]
            )
            return pd.Series(list(tree_outputs.cumsum(axis=1)[:, skipped:]))

        leaves_df = self.ensemble.transform(
            with_vector(df), {self.ensemble.leafCol: "leaves"}
        )
        return leaves_df, F.pandas_udf(compute_running_margins, "array<double>")(
            vector_to_array("leaves")
        )

    def up_to(self, last_round: int) -> BoostedModel:
        """Return the model truncated to `last_round` trees. The required MLlib constructor is public only on the JVM."""
        ml = SparkContext.getOrCreate()._jvm.org.apache.spark.ml
        java_model = self.ensemble._java_obj
        trees = java_model.trees()[:last_round]
        weights = java_model.treeWeights()[:last_round]
        truncated = GBTClassificationModel(
            ml.classification.GBTClassificationModel(java_model.uid(), trees, weights)
        )
        return BoostedModel(truncated.setFeaturesCol(VECTOR_COL))


class HistogramBoostedModel(BoostedModel):
    """A model trained by `histograms`. Conversion to an MLlib model takes seconds, so it is done lazily."""

    def __init__(
        self, spark: SparkSession, trees: Sequence[Tree], features: int
    ) -> None:
        self._spark = spark
        self._trees = tuple(trees)
        self._features = features

    @cached_property
    def ensemble(self) -> GBTClassificationModel:
        return to_mllib_model(self._spark, self._trees, self._features)

    @property
    def rounds(self) -> int:
        return len(self._trees)

    def score(self, df: DataFrame) -> DataFrame:
        trees = [tree.rules(binned=False) for tree in self._trees]

        def predict_proba(features: pd.Series) -> pd.Series:
            feature_matrix = np.stack(features.to_numpy()).T.astype(float, order="C")
            # As in MLlib, treat NaN as greater than every threshold.
            feature_matrix[np.isnan(feature_matrix)] = np.inf
            return pd.Series(
                1
                / (
                    1
                    + np.exp(
                        -2
                        * add_tree_margins(
                            trees, feature_matrix, np.zeros(len(features))
                        )
                    )
                )
            )

        return df.select(
            "*", F.pandas_udf(predict_proba, "double")("features").alias("probability")
        )

    def split_counts(self) -> Counter[int]:
        return Counter(
            node.feature for tree in self._trees for node in tree.nodes if node.left
        )

    def gain_shares(self) -> dict[int, float]:
        gains = np.zeros(self._features)
        for node in (node for tree in self._trees for node in tree.nodes if node.left):
            gains[node.feature] += node.gain * node.rows
        return dict(enumerate((gains / gains.sum()).tolist())) if gains.any() else {}

    def up_to(self, last_round: int) -> BoostedModel:
        return HistogramBoostedModel(
            self._spark, self._trees[:last_round], self._features
        )

    def _running_margins(self, df: DataFrame, skipped: int) -> tuple[DataFrame, Column]:
        trees = [tree.rules(binned=False) for tree in self._trees]

        def compute_running_margins(features: pd.Series) -> pd.Series:
            feature_matrix = np.stack(features.to_numpy(), axis=1).astype(float)
            tree_outputs = np.array(
                [
                    values.take(leaves((splits, values), feature_matrix))
                    for splits, values in trees
                ]
            )
            return pd.Series(list(tree_outputs.cumsum(axis=0)[skipped:].T.copy()))

        return df, F.pandas_udf(compute_running_margins, "array<double>")("features")


class EarlyStoppingResult(NamedTuple):
    """The model at the stopping round, the validation AUC per round, and the first round with the highest AUC."""

    grown: BoostedModel
    valid_auc: list[float | None]
    best_round: int

    @property
    def model(self) -> BoostedModel:
        """The model truncated to the best round."""
        return self.grown.up_to(self.best_round)


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for gradient-boosted trees. Each tree level costs one pass over the training data.

    MLlib trains on tables that fit in one small partition. `histograms` implements the same algorithm for larger
    tables and for early stopping.

    With `patience` set, `rounds` is an upper bound: training stops once validation AUC has not improved for
    `patience` rounds.
    """

    rounds: int = 100
    patience: int | None = None
    max_depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = SEED

    def fit(
        self,
        train_df: DataFrame,
        valid_df: DataFrame | None = None,
        binned: BinnedRows | None = None,
    ) -> BoostedModel:
        """Train a model. `valid_df` is required with `patience`, otherwise ignored. Pass `binned` to avoid rebinning."""
        if self.patience is None:
            with self._growth(train_df, binned) as train_up_to:
                return train_up_to(self.rounds)
        if valid_df is None:
            raise ValueError("early stopping needs validation rows")
        return self.fit_until_stalled(train_df, valid_df, binned).model

    def shared_bins(self, train_df: DataFrame) -> BinnedRows | None:
        """Bin the data for reuse across fits with the same `bins` and `seed`. Return None for a small table."""
        row_count = train_df.count()
        return (
            bin_rows(train_df, row_count, self.bins, self.seed)
            if row_count > TREE_LAYOUT.min_rows
            else None
        )

    def fit_until_stalled(
        self, train_df: DataFrame, valid_df: DataFrame, binned: BinnedRows | None = None
    ) -> EarlyStoppingResult:
        """Train until validation AUC has not improved for `patience` rounds.

        Each stage overshoots the earliest possible stopping round by a third, and more stages follow if needed. When
        training is resumable, the overshoot is capped at `SPARE_ROUNDS`.
        Each round is evaluated once, and the result is the same as checking after every tree.
        """
        patience = self.patience or self.rounds
        stop_round, auc_history = 1 + patience, []
        max_overshoot = (
            SPARE_ROUNDS if 1 <= self.max_depth <= MAX_DEPTH else self.rounds
        )
        with self._growth(train_df, binned, in_stretches=True) as train_up_to:
            while True:
                model = train_up_to(
                    min(stop_round + min(stop_round // 3, max_overshoot), self.rounds)
                )
                auc_history += model.auc_by_round(valid_df, skipped=len(auc_history))
                best = best_round(auc_history, patience)
                stop_round = min(best + patience, self.rounds)
                if stop_round <= model.rounds:
                    return EarlyStoppingResult(
                        model.up_to(stop_round), auc_history[:stop_round], best
                    )

    @contextmanager
    def _growth(
        self, train_df: DataFrame, binned: BinnedRows | None, in_stretches: bool = False
    ) -> Iterator[Callable[[int], BoostedModel]]:
        """Yield a function that trains a model up to a given number of rounds. Call it with increasing values.

        MLlib cannot resume training, so incremental training (`in_stretches`) uses it only for trees too deep for
        `histograms`. It refits from scratch on each call; a seeded fit always starts with the same trees.
        """
        row_count = binned.rows if binned else train_df.count()
        if (
            row_count <= (0 if in_stretches else TREE_LAYOUT.min_rows)
            or not 1 <= self.max_depth <= MAX_DEPTH
        ):
            yield partial(self._grow, partition_for_training(train_df, TREE_LAYOUT))
            return
        enable_checkpoints(train_df.sparkSession)
        binned = binned or bin_rows(
            train_df,
            row_count,
            self.bins,
            self.seed,
            cores_per_fit(train_df.sparkSession),
        )
        trees, num_features = [], len(binned.thresholds)
        with closing(grow_trees(binned, self)) as tree_iter:

            def train_up_to(rounds: int) -> BoostedModel:
                trees.extend(islice(tree_iter, rounds - len(trees)))
                return HistogramBoostedModel(train_df.sparkSession, trees, num_features)

            yield train_up_to

    def _grow(self, df: DataFrame, rounds: int) -> BoostedModel:
        enable_checkpoints(df.sparkSession)
        estimator = GBTClassifier(
            featuresCol=VECTOR_COL,
            maxIter=rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )
        return BoostedModel(estimator.fit(with_vector(df)))


def early_stopped_trees(max_rounds: int = ROUND_LIMIT) -> BoostedTrees:
    """Return the default settings for early stopping."""
    return BoostedTrees(rounds=max_rounds, patience=EARLY_STOPPING_ROUNDS)


def best_round(auc_history: Sequence[float | None], patience: int) -> int:
    """Return the first round with the highest AUC, stopping the search after `patience` rounds without improvement."""
    best = 1
    for round_no, auc in enumerate(auc_history, start=1):
        if round_no > best + patience:
            break
        if auc is not None and auc > auc_history[best - 1]:
            best = round_no
    return best
