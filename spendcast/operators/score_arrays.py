"""Exact AUCs for an array of scores per row, without shuffling one row per score.

Each task counts labels per distinct value of each score and emits the counts as serialized Arrow tables, one per
value range. Range boundaries come from a bounded sample and only affect load balancing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.blocks import BLOCK, MAX_BLOCKS, SAMPLES_PER_BLOCK, TASK_ROWS
from spendcast.operators.metrics import auc_from_score_ranges
from spendcast.operators.parcels import (
    buffer_batches,
    serialize_table,
    deserialize_table,
)


def auc_by_slot(df: DataFrame, scores: Column) -> DataFrame:
    """Compute `roc_auc` for each zero-based index (`slot`) of `scores`, a fixed-length array of doubles."""
    labelled_df = df.filter(F.col("label").isin(0, 1))
    boundaries = _compute_range_boundaries(labelled_df, scores)

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffer_batches(batches):
            flat_scores = (
                table["scores"]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
            )
            is_positive = table["positive"].to_numpy()
            for slot, column in enumerate(flat_scores.reshape(len(table), -1).T):
                values, value_counts = np.unique(
                    column[~np.isnan(column)], return_counts=True
                )
                positives = np.diff(
                    np.sort(column[is_positive]).searchsorted(values, "right"),
                    prepend=0,
                )
                counts = pa.table(
                    {
                        "score": values,
                        "positives": positives,
                        "negatives": value_counts - positives,
                    }
                )
                split_indices = (
                    []
                    if boundaries is None
                    else values.searchsorted(boundaries[:, slot])
                )
                records = [
                    {
                        "slot": slot,
                        BLOCK: block,
                        "parcel": serialize_table(counts[start:end]),
                    }
                    for block, (start, end) in enumerate(
                        pairwise([0, *split_indices, len(values)])
                    )
                    if start < end
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    def aggregate_range(partials: pa.Table) -> pa.Table:
        counts = deserialize_table(partials["parcel"].to_pylist())
        ranks = np.unique(counts["score"].to_numpy(), return_inverse=True)[1]
        positives, negatives = (
            np.bincount(ranks, counts[name].to_numpy())
            for name in ("positives", "negatives")
        )
        u_statistic = (positives * (negatives.cumsum() - negatives / 2)).sum()
        totals = {
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "wins": [u_statistic],
        }
        return pa.table(
            {
                "slot": partials["slot"][:1].cast(pa.int32()),
                BLOCK: partials[BLOCK][:1],
                **totals,
            }
        )

    range_totals = (
        labelled_df.select(
            (F.col("label") == 1).alias("positive"), scores.alias("scores")
        )
        .mapInArrow(count_labels, f"slot bigint, {BLOCK} bigint, parcel binary")
        .groupBy("slot", BLOCK)
        .applyInArrow(
            aggregate_range,
            f"slot int, {BLOCK} bigint, positives bigint, negatives bigint, wins double",
        )
    )
    return auc_from_score_ranges(range_totals, ["slot"], BLOCK)


def _compute_range_boundaries(rows: DataFrame, scores: Column) -> np.ndarray | None:
    """Return the lower bound of every range but the first, indexed by range and slot, or None for a single range."""
    num_rows = rows.count()
    num_ranges = min(-(-num_rows // TASK_ROWS), MAX_BLOCKS // SAMPLES_PER_BLOCK)
    if num_ranges < 2:
        return None
    sample = (
        rows.sample(min(1.0, SAMPLES_PER_BLOCK * num_ranges / num_rows), seed=0)
        .select(scores)
        .collect()
    )
    sorted_sample = np.sort(np.array([row[0] for row in sample], float), axis=0)
    return (
        sorted_sample[np.arange(1, num_ranges) * len(sample) // num_ranges]
        if sample
        else None
    )
