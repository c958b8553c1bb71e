"""Incremental queries that return the final table state after a streaming replay or two batch loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import FORECAST_MONTH
from spendcast.features import catalog
from spendcast.operators.labels import history_before
from spendcast.plans.refresh import EnrichedLog, LabelStore, ProfileStore
from spendcast.sources.load_tables import LOAD_COLUMN
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import new_folder
from spendcast.streaming.base import StreamJob, replay
from spendcast.streaming.ingest import ExportIngest
from spendcast.streaming.monitor import ScoreMonitor
from spendcast.streaming.sequences import (
    CUSTOMER_STEPS,
    CustomerSequences,
    ThresholdCrossings,
)
from spendcast.streaming.spend import BaselineScores, CustomerProfiles, MonthClose

SECOND_LOAD_FROM = "2011-11-15"
LABEL_MONTHS = ("2011-09", "2011-10", "2011-11")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and return row counts and totals per file."""
    return replay(
        read_table(spark, data_dir, "order_csv"),
        "line_id",
        ExportIngest(spark, new_folder(spark, "stream")),
    )


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend at month close, late-arriving spend, and labels before and after late data."""
    return _replay_log(spark, data_dir, MonthClose)


def stream_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each known customer's label and baseline score from streamed order lines."""
    return _replay_log(spark, data_dir, BaselineScores)


def stream_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's spend statistics from streamed order lines."""
    return _replay_log(spark, data_dir, CustomerProfiles)


def stream_customer_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-customer running total, min, max and lag differences for each streamed order line."""
    enriched_df = _replay_log(spark, data_dir, CustomerSequences)
    return enriched_df.select(
        "row_seq", "customer_id", *catalog.step_names(CUSTOMER_STEPS)
    )


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per customer and month when running net spend first exceeds the threshold."""
    return _replay_log(spark, data_dir, ThresholdCrossings)


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each run's precision, recall and F1 from streamed predictions."""
    monitor = ScoreMonitor(
        spark,
        new_folder(spark, "stream"),
        read_table(spark, data_dir, "spend_outcomes"),
    )
    return replay(read_table(spark, data_dir, "submissions"), "customer_id", monitor)


def refresh_label_table(
    spark: SparkSession, data_dir: str, months: Sequence[str] = LABEL_MONTHS
) -> DataFrame:
    """Return the label table after upserting a second load that includes late-arriving order lines."""
    store = LabelStore(spark, new_folder(spark, "label-store"), months)
    return _apply_both_loads(store, read_table(spark, data_dir, "order_lines"))


def refresh_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer statistics after refreshing only the customers present in the second load."""
    agg_spec = {
        **catalog.build_standard_stats_spec(*catalog.LINE_MEASURES),
        **catalog.DISTINCT_PURCHASES,
    }
    store = ProfileStore(spark, new_folder(spark, "profile-store"), agg_spec)
    return _apply_both_loads(
        store,
        history_before(read_table(spark, data_dir, "order_lines"), FORECAST_MONTH),
    )


def refresh_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second load's order lines with running totals carried forward from the first load."""
    cumsum_steps = (*catalog.CUSTOMER_SUMS, *catalog.PRODUCT_SUMS, *catalog.ORDER_SUMS)
    steps = [step for step in cumsum_steps if step.column == "total"]
    lines_df = read_table(spark, data_dir, "order_lines").drop("quantity", "price")
    enriched_df = _apply_both_loads(
        EnrichedLog(spark, new_folder(spark, "enriched-log"), steps), lines_df
    )
    return enriched_df.filter(F.col(LOAD_COLUMN) == 2).select(
        "row_seq", *catalog.step_names(steps)
    )


def _replay_log(spark: SparkSession, data_dir: str, job: type[StreamJob]) -> DataFrame:
    return replay(
        read_table(spark, data_dir, "order_lines"),
        "row_seq",
        job(spark, new_folder(spark, "stream")),
    )


def _apply_both_loads(
    store: LabelStore | ProfileStore | EnrichedLog, lines: DataFrame
) -> DataFrame:
    is_first_load = F.col("loaded_at") < F.lit(SECOND_LOAD_FROM).cast("timestamp_ntz")
    store.apply(1, lines.filter(is_first_load))
    store.apply(2, lines.filter(~is_first_load))
    return store.read()
