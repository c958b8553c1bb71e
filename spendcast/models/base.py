"""Shared learner interfaces and helpers for preparing input data and running fits concurrently.

Learner input has a `customer_id`, a `features` array and, for training, a `label`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple, Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.names import quoted
from spendcast.operators.folds import stratified_folds
from spendcast.operators.metrics import roc_auc
from spendcast.sources.workspace import cached, temporary_table

VECTOR_COL = "_vector"

# Marker column for data that is already partitioned for training. Any step that shuffles the data must drop it.
PARTITIONED_MARKER = "_laid_out"

CONCURRENCY_SETTING = "spark.spendcast.concurrentFits"
DEFAULT_CONCURRENT_FITS = 10

_ACTIVE_FITS = ContextVar("fits_at_once", default=1)

Item = TypeVar("Item")
Result = TypeVar("Result")


class PartitionLayout(NamedTuple):
    """Partition sizing for training data.

    Uses one partition per `min_rows` rows, capped at `tasks` partitions unless they would exceed `max_rows` each.
    """

    min_rows: int = 8_192
    max_rows: int = 262_144
    tasks: int = 64

    def partitions(self, num_rows: int) -> int:
        """Return the number of partitions for `num_rows` rows."""
        return max(
            1,
            min(-(-num_rows // self.min_rows), self.tasks),
            -(-num_rows // self.max_rows),
        )


FINE_LAYOUT = PartitionLayout()

# For every node of an MLlib tree, each partition shuffles a histogram of all features and bins. That is about 1 MB
# regardless of its row count, so tree models use fewer, larger partitions.
TREE_LAYOUT = PartitionLayout(max_rows=786_432, tasks=12)


class Model(Protocol):
    """A fitted classifier."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column with the predicted probability of label 1."""


class Learner(Protocol):
    """An unfitted classifier. Its `repr` should include every hyperparameter, as a dataclass's does."""

    def fit(self, train: DataFrame, valid: DataFrame | None = None) -> Model:
        """Fit a model on `train`. `valid` may only be used for early stopping."""


def with_feature_array(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single `features` array in the given order, filling nulls with 0."""
    features_sql = ", ".join(
        f"coalesce(cast({quoted(name)} AS double), 0D)" for name in feature_cols
    )
    passthrough_cols = (quoted(name) for name in df.columns if name not in feature_cols)
    return df.selectExpr(*passthrough_cols, f"array({features_sql}) AS features")


def select_features(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Subset the `features` array to the given 0-based indices."""
    return df.withColumn(
        "features",
        F.expr(f"transform(array({', '.join(map(str, indices))}), i -> features[i])"),
    )


def partition_for_training(
    df: DataFrame, layout: PartitionLayout = FINE_LAYOUT
) -> DataFrame:
    """Repartition the data for an iterative learner that makes hundreds of passes.

    Small inputs get few partitions, since every pass incurs per-task overhead. The partitioning depends only on the
    data, so seeded sampling is reproducible across sessions and after executor loss.
    """
    count = df.count()
    if count == 0:
        raise ValueError("there are no training rows")
    return (
        df
        if PARTITIONED_MARKER in df.columns
        else _sort_partitions_by_keys(
            df.repartition(layout.partitions(count), "customer_id")
        )
    )


def partition_for_scan(df: DataFrame) -> DataFrame:
    """Repartition only small inputs, for learners whose few aggregation passes don't justify a large shuffle."""
    return df if df.count() > FINE_LAYOUT.min_rows else partition_for_training(df)


@contextmanager
def dealt_rows(train: DataFrame, folds: int, seed: int) -> Iterator[DataFrame]:
    """Yield the training data with a stratified `fold` column, partitioned and cached once for all fits.

    Folds are assigned using only ids and labels, then matched to the features in the same shuffle that partitions
    them. Rows with the same id and label each receive one of that key's fold assignments.
    """
    key_window = Window.partitionBy("customer_id", "label").orderBy(
        F.asc_nulls_first("fold")
    )
    fold_ids = F.collect_list("fold").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    fold_cols = {
        "fold": F.get(fold_ids, F.row_number().over(key_window) - 1),
        PARTITIONED_MARKER: F.col("fold").isNull(),
    }
    with temporary_table(
        stratified_folds(train.select("customer_id", "label"), folds, seed), "folds"
    ) as folds_df:
        union_df = train.unionByName(folds_df, allowMissingColumns=True)
        assigned_df = union_df.repartition(
            FINE_LAYOUT.partitions(folds_df.count()), "customer_id"
        ).withColumns(fold_cols)
        with cached(
            _sort_partitions_by_keys(assigned_df.filter(F.col(PARTITIONED_MARKER)))
        ) as cached_df:
            yield cached_df


def _sort_partitions_by_keys(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(
        *(name for name in ("customer_id", "year_month") if name in df.columns)
    )


def with_vector(df: DataFrame, array_col: Column | str = "features") -> DataFrame:
    """Add an MLlib vector column converted from an array column."""
    return df.withColumn(
        VECTOR_COL,
        array_to_vector(F.col(array_col) if isinstance(array_col, str) else array_col),
    )


def with_probability(
    classifier: Transformer, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Apply an MLlib classifier and return `passthrough_cols` plus the predicted `probability` of label 1."""
    return classifier.transform(df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )


def model_auc(model: Model, df: DataFrame) -> float | None:
    """Compute a model's exact ROC AUC on labelled data, scoring it only once."""
    return scores_auc(model.score(df))


def scores_auc(predictions: DataFrame) -> float | None:
    """Compute the exact ROC AUC from `label` and `probability`, caching them to avoid recomputation."""
    with cached(predictions.select("label", "probability")) as scores:
        return roc_auc(scores).first().auc


def max_concurrent_fits(spark: SparkSession) -> int:
    """Return the maximum number of concurrent fits. MLlib caches a binned copy of the training data for each."""
    return int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENT_FITS)))


def cores_per_fit(spark: SparkSession) -> int:
    """Return this fit's share of the cluster's cores, split evenly among the fits active in `run_concurrently`."""
    return max(1, spark.sparkContext.defaultParallelism // _ACTIVE_FITS.get())


def run_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool, so that one fit's short stages don't leave the cluster idle."""
    items, max_workers = list(items), max_concurrent_fits(spark)
    active_fits = _ACTIVE_FITS.get() * min(len(items), max_workers)
    with ThreadPoolExecutor(
        max_workers, initializer=_ACTIVE_FITS.set, initargs=(active_fits,)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
