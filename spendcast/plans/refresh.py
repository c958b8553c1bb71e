"""Incrementally refresh tables derived from the order log, recomputing only the customers or keys in each load.

Loads are numbered and applied in ascending order. Each store writes its result table last, which commits the load.
If a load is interrupted, the previous result stays intact and retrying the load completes it.
A store's settings must not change for the lifetime of its directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.features.catalog import LOG_ORDER
from spendcast.operators.labels import build_label_table, aggregate_monthly_lines
from spendcast.operators.lookups import prepare_lookup
from spendcast.operators.profiles import Spec, profile
from spendcast.operators.sequences import (
    Step,
    compute_sequence_state,
    group_steps_by_keys,
    with_sequences,
)
from spendcast.sources.load_tables import LOAD_COLUMN, LoadTable
from spendcast.sources.workspace import materialize


@dataclass(frozen=True)
class LabelStore:
    """Incremental label table for the given months.

    Late-arriving lines may change a past label or move a customer's first known month earlier.
    """

    spark: SparkSession
    folder: str
    months: Sequence[str]
    threshold: float = SPEND_THRESHOLD

    @property
    def _labels(self) -> LoadTable:
        return LoadTable(
            self.spark,
            f"{self.folder}/labels",
            ("customer_id", "year_month"),
            bucket_by=("customer_id",),
        )

    def apply(self, load_no: int, lines: DataFrame) -> None:
        """Upsert the labels that the load adds or changes, reading only monthly aggregates from earlier loads."""
        spend_table = LoadTable(
            self.spark, f"{self.folder}/monthly_spend", bucket_by=("customer_id",)
        )
        if not _should_apply_load(
            load_no, first_written=spend_table, last_written=self._labels
        ):
            return
        spend_table.write(load_no, aggregate_monthly_lines(lines))
        customers = _get_load_customers(spend_table, load_no)
        labels = build_label_table(
            spend_table.read(customers), self.months, self.threshold
        )

        existing_labels = self._labels.read_before(load_no, customers)
        if existing_labels is None:
            self._labels.write(
                load_no, labels.withColumn("merge_action", F.lit("inserted"))
            )
            return
        join_keys = list(self._labels.keys)
        upserts = (
            labels.join(
                existing_labels.select(
                    *join_keys, F.col("total").alias("stored_total")
                ),
                join_keys,
                "left",
            )
            .filter(~F.col("total").eqNullSafe(F.col("stored_total")))
            .select(
                *labels.columns,
                _merge_action(was_stored=F.col("stored_total").isNotNull()),
            )
        )
        self._labels.write(load_no, upserts)

    def read(self) -> DataFrame:
        """Return the current labels, with each row's `merge_action` for the latest load."""
        return _with_latest_action(self._labels)


@dataclass(frozen=True)
class ProfileStore:
    """Incremental customer profile table.

    Medians and distinct counts cannot be merged across loads, so the source columns are stored too.
    """

    spark: SparkSession
    folder: str
    spec: Spec
    order_by: Sequence[str] = ()

    @property
    def _profiles(self) -> LoadTable:
        return LoadTable(self.spark, f"{self.folder}/profiles", ("customer_id",))

    def apply(self, load_no: int, lines: DataFrame) -> None:
        """Recompute profiles for the load's customers from their full history and upsert them."""
        history = LoadTable(
            self.spark, f"{self.folder}/lines", bucket_by=("customer_id",)
        )
        if not _should_apply_load(
            load_no, first_written=history, last_written=self._profiles
        ):
            return
        columns = dict.fromkeys(["customer_id", *self.spec, *self.order_by])
        history.write(
            load_no, lines.filter(F.col("customer_id").isNotNull()).select(*columns)
        )
        history_df = history.read()
        customers = _get_load_customers(history, load_no)
        if customers is not None:
            affected_lines = prepare_lookup(customers, "load-customers").join_to(
                history_df, ["customer_id"], "left_semi"
            )
            history_df = materialize(affected_lines, "affected-lines")

        profiles = profile(
            history_df,
            ["customer_id"],
            {**self.spec, LOAD_COLUMN: ("min",)},
            self.order_by,
        )
        first_load_col = f"{LOAD_COLUMN}_min"
        self._profiles.write(
            load_no,
            profiles.select("*", _merge_action(F.col(first_load_col) < load_no)).drop(
                first_load_col
            ),
        )

    def read(self) -> DataFrame:
        """Return the current profiles, with each row's `merge_action` for the latest load."""
        return _with_latest_action(self._profiles)


@dataclass(frozen=True)
class SequenceState:
    """Persisted per-key state used to continue sequence features across loads."""

    spark: SparkSession
    folder: str
    steps: Sequence[Step]
    order_by: Sequence[str] = LOG_ORDER

    def advance(self, load_no: int, lines: DataFrame) -> DataFrame:
        """Persist the updated state and return the load's lines with the sequence columns added."""
        previous_state = {}
        for keys, steps in group_steps_by_keys(self.steps).items():
            state_table = self._tails(keys)
            previous_state[keys] = state_table.read_before(
                load_no, lines.select(*keys).distinct()
            )
            state_table.write(
                load_no,
                compute_sequence_state(
                    lines, steps, self.order_by, previous_state[keys]
                ),
            )
        return with_sequences(lines, self.steps, self.order_by, previous_state)

    def _tails(self, keys: tuple[str, ...]) -> LoadTable:
        return LoadTable(self.spark, f"{self.folder}/tails_by_{'_'.join(keys)}", keys)


@dataclass(frozen=True)
class EnrichedLog(SequenceState):
    """Append-only table of order lines with sequence columns. New loads never reread or rewrite stored lines."""

    @property
    def _lines(self) -> LoadTable:
        return LoadTable(self.spark, f"{self.folder}/lines")

    def apply(self, load_no: int, lines: DataFrame) -> None:
        """Append the load's lines, continuing their sequence features from the stored state."""
        if _should_apply_load(
            load_no,
            first_written=self._tails(self.steps[0].keys),
            last_written=self._lines,
        ):
            self._lines.write(load_no, self.advance(load_no, lines))

    def read(self) -> DataFrame:
        """Return all enriched lines, each with its source `load_no`."""
        return self._lines.read()


def _should_apply_load(
    load_no: int, first_written: LoadTable, last_written: LoadTable
) -> bool:
    """Return False if the load is already committed. Raise if it is out of order or another load is incomplete."""
    if last_written.has(load_no):
        return False
    last_committed = last_written.latest()
    last_started = first_written.latest()
    if last_committed is not None and load_no < last_committed:
        raise ValueError(
            f"load {load_no} comes too late: load {last_committed} has been applied"
        )
    if last_started not in (last_committed, load_no):
        raise ValueError(
            f"load {last_started} was stopped halfway and must be applied again first"
        )
    return True


def _get_load_customers(table: LoadTable, load_no: int) -> DataFrame | None:
    """Return the distinct customer IDs in a load, or None if it is the table's initial load."""
    if table.read_before(load_no) is None:
        return None
    return table.read_load(load_no).select("customer_id").distinct()


def _merge_action(was_stored: Column) -> Column:
    return F.when(was_stored, "updated").otherwise("inserted").alias("merge_action")


def _with_latest_action(table: LoadTable) -> DataFrame:
    df = table.read()
    action = F.when(
        F.col(LOAD_COLUMN) == table.latest(), F.col("merge_action")
    ).otherwise("unchanged")
    return df.withColumn("merge_action", action).drop(LOAD_COLUMN)
