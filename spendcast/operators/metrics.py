"""Exact classification metrics over rows with a 0/1 `label` and a score.

Rows are first aggregated to label counts per distinct score, so heavy ties add no cost. Scores are then ranked
block by block, so no single task has to sort an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.defaults import DECISION_THRESHOLD
from spendcast.functions.numbers import ratio_or_zero
from spendcast.operators.blocks import BLOCK, Blocks, sample_blocks
from spendcast.operators.lookups import prepare_lookup
from spendcast.operators.sequences import Step, with_sequences
from spendcast.sources.workspace import materialize


def roc_auc(
    df: DataFrame, by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute the `auc` per group, along with the number of `scored` rows and the `positives` among them.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half. It is null unless both classes are present. Rows without a score or a 0/1 label are excluded; null
    is a valid grouping key.
    """
    blocks = sample_blocks(df, [*by, score_col])
    return auc_from_counts(
        _count_labels_by_score(_filter_valid_rows(df, score_col), by, score_col),
        by,
        score_col,
        blocks,
    )


def auc_from_counts(
    counts: DataFrame, by: Sequence[str], score_col: str, blocks: Blocks | None = None
) -> DataFrame:
    """Compute `roc_auc` from the `positives` and `negatives` counts per distinct score.

    Without `blocks`, each group is processed by a single task.
    """
    ranges_df = counts.withColumn("wins", F.col("positives") * (F.col("negatives") / 2))
    order_col = score_col
    if blocks is not None and blocks.count > 1:
        ranges_df = _merge_score_ranges(
            blocks.numbered(ranges_df), [*by, BLOCK], score_col
        )
        order_col = BLOCK
    return auc_from_score_ranges(ranges_df, by, order_col)


def auc_from_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Compute `roc_auc` from the `positives`, `negatives` and `wins` (Mann-Whitney U) within each score range.

    The score ranges must increase with `order_col`.
    """
    positives, negatives = (
        F.coalesce(name, F.lit(0)) for name in ("positives", "negatives")
    )
    return _merge_score_ranges(ranges_df, by, order_col).select(
        *by,
        (positives + negatives).alias("scored"),
        positives.alias("positives"),
        F.try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )


def _filter_valid_rows(df: DataFrame, score_col: str) -> DataFrame:
    return df.filter(
        F.col("label").isin(0, 1) & F.col(score_col).isNotNull() & ~F.isnan(score_col)
    )


def _count_labels_by_score(
    df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    return df.groupBy(*by, score_col).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge adjacent score ranges. Each positive also forms a concordant pair with every negative in a lower range."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum("negatives").over(preceding_window), F.lit(0)
    ).cast("double")
    return (
        ranges_df.withColumn(
            "wins", F.col("wins") + F.col("positives") * negatives_below
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def confusion_counts(
    threshold: float = DECISION_THRESHOLD, score_col: str = "probability"
) -> list[Column]:
    """Build the `tp`, `fp`, `fn` and `tn` aggregates. A score strictly above the threshold predicts label 1."""
    predicted = F.col(score_col) > threshold
    label = F.col("label")
    conditions = {
        "tp": predicted & (label == 1),
        "fp": predicted & (label == 0),
        "fn": ~predicted & (label == 1),
        "tn": ~predicted & (label == 0),
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add `precision`, `recall` and `f1` to confusion counts; each is 0 when its denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_report(
    df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    score_col: str = "probability",
) -> DataFrame:
    """Compute each group's confusion counts, precision, recall and F1 at the threshold, along with its AUC."""
    counts = (
        _filter_valid_rows(df, score_col)
        .groupBy(*by)
        .agg(*confusion_counts(threshold, score_col))
    )
    unioned_df = counts.unionByName(
        roc_auc(df, by, score_col).select(*by, "auc"), allowMissingColumns=True
    )
    merged_df = unioned_df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ("tp", "fp", "fn", "tn", "auc"))
    )
    return with_rates(merged_df).select(
        *by, "tp", "fp", "fn", "tn", "precision", "recall", "f1", "auc"
    )


def threshold_curve(
    df: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute ROC and precision-recall curves per non-null group, using each distinct score as a threshold.

    Scores strictly above the threshold predict label 1. `is_best` flags each group's highest F1, with ties
    broken by the lowest threshold.
    """
    counts = materialize(
        _count_labels_by_score(
            _filter_valid_rows(df, score_col).dropna(subset=list(by)), by, score_col
        ),
        "score-counts",
    )
    counts = counts.withColumnRenamed(score_col, "threshold").withColumn(
        "_downward", -F.col("threshold")
    )
    totals_df = counts.groupBy(*by).agg(
        F.sum("positives").alias("_positives"), F.sum("negatives").alias("_negatives")
    )
    steps = [
        Step(f"{name}_from_top", tuple(by), name, "sum")
        for name in ("positives", "negatives")
    ]
    curve_df = (
        prepare_lookup(totals_df, "label-totals")
        .join_to(with_sequences(counts, steps, ["_downward"]), by)
        .withColumn("tp", F.col("positives_from_top") - F.col("positives"))
        .withColumn("fp", F.col("negatives_from_top") - F.col("negatives"))
        .withColumn("fn", F.col("_positives") - F.col("tp"))
        .withColumn(
            "false_positive_rate", ratio_or_zero(F.col("fp"), F.col("_negatives"))
        )
        .transform(with_rates)
    )
    curve_df = materialize(curve_df, "curve-points")
    best_thresholds_df = curve_df.groupBy(*by).agg(
        F.max_by("threshold", F.struct("f1", "_downward")).alias("_best")
    )
    joined_df = prepare_lookup(best_thresholds_df, "best-thresholds").join_to(
        curve_df, by
    )
    return joined_df.select(
        *by,
        "threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        "false_positive_rate",
        "f1",
        (F.col("threshold") == F.col("_best")).alias("is_best"),
    )


def cv_report(
    oof_df: DataFrame, by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute `fold_auc` per group and `fold` from out-of-fold scores, plus `mean_auc` and the pooled `oof_auc`.

    Each row is ranked twice in a single pass: within its own fold, and within a null fold that pools all folds.
    """
    exploded_df = oof_df.withColumn("fold", F.explode(F.array("fold", F.lit(None))))
    group_window = Window.partitionBy(*by)
    is_pooled = F.col("fold").isNull()
    return (
        roc_auc(exploded_df, [*by, "fold"], score_col)
        .withColumn(
            "mean_auc", F.avg(F.when(~is_pooled, F.col("auc"))).over(group_window)
        )
        .withColumn(
            "oof_auc", F.max(F.when(is_pooled, F.col("auc"))).over(group_window)
        )
        .filter(~is_pooled)
        .withColumnRenamed("auc", "fold_auc")
    )
