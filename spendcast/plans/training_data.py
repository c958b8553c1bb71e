"""Build out-of-time splits: train on one month's snapshot and score the next month's."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.features.snapshots import (
    DEFAULT_FEATURES,
    FeatureSet,
    join_by_customer,
    labelled_snapshots,
    filter_snapshot,
)
from spendcast.functions.calendar import shift_month
from spendcast.functions.names import quoted
from spendcast.models.base import with_feature_array
from spendcast.operators.preprocessing import label_encode, text_columns
from spendcast.sources.workspace import materialize

log = logging.getLogger(__name__)


def feature_vectors(
    lines: DataFrame,
    months: Sequence[str],
    threshold: float = SPEND_THRESHOLD,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Return monthly snapshots as model input: keys, the month's `total` and `label`, and the `features` array."""
    return assemble_features(
        labelled_snapshots(lines, months, threshold, features), features.names
    )


def assemble_features(
    snapshots: DataFrame, feature_names: Sequence[str], vocab: DataFrame | None = None
) -> DataFrame:
    """Assemble the named features into the `features` array, filling missing values with 0.

    Text features are label-encoded using `vocab`, or a vocabulary built from all rows if none is given. Each is also
    retained outside the array, both as the original text and as `<name>_code`.
    """
    text_cols = text_columns(snapshots, feature_names)
    if not text_cols:
        return with_feature_array(snapshots, feature_names)
    log.info("text features: %s", text_cols)
    raw_text_cols = (F.col(name).alias(f"_text_{name}") for name in text_cols)
    encoded_text = label_encode(
        snapshots.select("customer_id", "year_month", *text_cols, *raw_text_cols),
        text_cols,
        vocab,
    )
    encoded = join_by_customer(encoded_text, snapshots.drop(*text_cols))
    encoded = encoded.select(
        *map(quoted, snapshots.columns),
        *(quoted(f"_text_{name}") for name in text_cols),
    )
    assembled = with_feature_array(
        encoded.withColumns({f"{name}_code": F.col(name) for name in text_cols}),
        feature_names,
    )
    return assembled.withColumnsRenamed({f"_text_{name}": name for name in text_cols})


def build_lazy_snapshots(
    lines: DataFrame,
    months: Sequence[str],
    threshold: float = SPEND_THRESHOLD,
    features: FeatureSet = DEFAULT_FEATURES,
) -> list[DataFrame]:
    """Return each month's `feature_vectors` without materializing them.

    Suitable for only a few passes, since every action recomputes the join of the stored labels and features.
    """
    vectors = feature_vectors(lines, months, threshold, features)
    return [filter_snapshot(vectors, month) for month in months]


def materialize_snapshots(
    lines: DataFrame,
    months: Sequence[str],
    threshold: float = SPEND_THRESHOLD,
    features: FeatureSet = DEFAULT_FEATURES,
) -> list[DataFrame]:
    """Return each month's `feature_vectors`, materialized together so that training never rescans the order log."""
    vectors = materialize(
        feature_vectors(lines, months, threshold, features), "snapshots"
    )
    return [filter_snapshot(vectors, month) for month in months]


def build_train_test_sets(
    lines: DataFrame,
    month: str,
    threshold: float = SPEND_THRESHOLD,
    features: FeatureSet = DEFAULT_FEATURES,
) -> tuple[DataFrame, DataFrame]:
    """Return a labelled training set for the previous month and an unlabelled test set for `month`."""
    train, test = materialize_snapshots(
        lines, [shift_month(month, -1), month], threshold, features
    )
    return train, test.drop("total", "label")
