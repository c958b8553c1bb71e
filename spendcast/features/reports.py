"""Feature diagnostics to run before training: drift between snapshots and univariate predictive power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.names import quoted
from spendcast.operators.blocks import group_row_limit
from spendcast.operators.profiles import profile
from spendcast.operators.score_arrays import auc_by_slot
from spendcast.sources.tables import create_small_table

AUC_ROUNDING_DECIMALS = 6


def summarize_features(
    snapshots: DataFrame, months: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the customer count, missing count, min, max, mean and exact median per month and feature."""
    statistics = ("size", "count", "min", "max", "mean", "median")
    # Each group has as many rows as its month, so using the monthly counts saves two passes over the unpivoted data.
    row_limit = group_row_limit(snapshots.sparkSession)
    month_counts = snapshots.groupBy("year_month").count()
    modes = {
        "large" if row_count > row_limit else "small"
        for _, row_count in month_counts.collect()
    }
    mode = modes.pop() if len(modes) == 1 else "any"
    unpivoted = _unpivot_features(snapshots, "year_month", features)
    summary = profile(
        unpivoted, ["year_month", "slot"], {"value": statistics}, groups=mode
    )
    month_features = [
        (month, index, name) for month in months for index, name in enumerate(features)
    ]
    return (
        create_small_table(
            snapshots.sparkSession,
            month_features,
            "year_month string, slot int, feature string",
        )
        .join(summary, ["year_month", "slot"], "left")
        .fillna(0, ["value_size", "value_count"])
        .select(
            "year_month",
            "feature",
            F.col("value_size").cast("bigint").alias("customers"),
            (F.col("value_size") - F.col("value_count"))
            .cast("bigint")
            .alias("missing"),
            *(
                F.col(f"value_{name}").alias(f"{name}_value")
                for name in ("min", "max", "mean", "median")
            ),
        )
    )


def feature_auc(snapshot: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate AUC, with nulls as 0. Values are rounded so float noise cannot break ties."""
    scale = float(10**AUC_ROUNDING_DECIMALS)
    values = F.expr(f"array({', '.join(map(quoted, features))})")
    scores = F.transform(
        values, lambda value: F.rint(F.coalesce(value, F.lit(0.0)) * scale)
    )
    feature_lookup = create_small_table(
        snapshot.sparkSession, enumerate(features), "slot int, feature string"
    )
    return feature_lookup.join(auc_by_slot(snapshot, scores), "slot", "left").select(
        "feature", "auc"
    )


def _unpivot_features(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Unpivot to long format so all features are processed in one pass. `slot` is the index into `features`."""
    return df.selectExpr(
        id_col,
        f"posexplode(array({', '.join(map(quoted, features))})) AS (slot, value)",
    )
