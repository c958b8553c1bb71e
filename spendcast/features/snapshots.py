"""Feature snapshots: what was known about each customer at the start of a month, and what they did in it."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.defaults import SPEND_THRESHOLD
from spendcast.features.catalog import (
    DEFAULT_SPEC,
    EXPERIMENTAL_STEPS,
    LINE_STEPS,
    LOG_ORDER,
)
from spendcast.functions.calendar import (
    before_month,
    epoch_seconds,
    month_starts_array,
    scaled_bucket,
    time_bucket,
)
from spendcast.functions.names import quoted
from spendcast.operators.blocks import (
    BLOCK,
    Blocks,
    repartition_by_key,
    group_row_limit,
    task_count,
)
from spendcast.operators.histories import (
    MARKER_COLUMNS,
    customer_bucket,
    history_marker_columns,
    history_profiles,
    build_history_task,
    supports_single_pass,
)
from spendcast.operators.labels import history_before, build_label_table
from spendcast.operators.lookups import prepare_lookup
from spendcast.operators.parcels import ASIDE, PARCELS, map_serialized_blocks, wrapped
from spendcast.operators.profiles import Spec, output_names, profile
from spendcast.operators.sequences import (
    Step,
    map_sequences,
    plan_arrow_blocks,
    supports_vectorized_steps,
    with_sequences,
)
from spendcast.sources.workspace import (
    materialize,
    materialize_in_buckets,
    temporary_table,
)


@dataclass(frozen=True)
class FeatureSet:
    """A profile spec, with the sequence steps that its columns may name and the order that they follow."""

    spec: Spec = field(default_factory=lambda: DEFAULT_SPEC)
    steps: Sequence[Step] = (*LINE_STEPS, *EXPERIMENTAL_STEPS)
    order_by: Sequence[str] = LOG_ORDER

    @property
    def names(self) -> list[str]:
        """The feature columns, in order."""
        return output_names(self.spec)


DEFAULT_FEATURES = FeatureSet()


def with_time_columns(lines: DataFrame) -> DataFrame:
    """Add `order_ts` (epoch seconds), `bucket` (its leading digits) and the scaled bucket."""
    return (
        lines.withColumn("order_ts", epoch_seconds("order_date"))
        .withColumn("bucket", time_bucket(F.col("order_ts")))
        .withColumn("order_ts_month_only", scaled_bucket(F.col("bucket")))
    )


def enrich_lines(
    lines: DataFrame,
    steps: Sequence[Step] = LINE_STEPS,
    order_by: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Add the time columns and the steps' sequence columns to every line."""
    return with_sequences(with_time_columns(lines), steps, order_by)


def customer_features(
    lines: DataFrame, months: Sequence[str], features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """A stored table with one row per month and known customer: the profile of their lines dated before that month.

    Sequences run once over the whole log and serve every month; only the steps that the spec names are
    computed. A late line therefore continues from lines that arrived before it but are dated after the
    cutoff. `leak_free_features` rules that out.
    """
    tasks = task_count(lines.sparkSession, lines.count())
    with feature_plan(lines, months, features, tasks) as plan:
        if tasks == 1:
            return materialize(plan, "features")
        return materialize_in_buckets(plan, "features", "customer_id", tasks)


@contextmanager
def feature_plan(
    lines: DataFrame,
    months: Sequence[str],
    features: FeatureSet,
    tasks: int | None = None,
) -> Iterator[DataFrame]:
    """The rows of `customer_features`, from line tables that are removed at the end of the `with` block.

    After the sequences that span customers, the lines are set apart by whether their customer is large. Ordinary
    customers then get their own sequences and every month's profile from one shuffle. Where both halves run on arrays,
    their lines go straight into it; otherwise they are stored first. The several passes that large customers need read
    only their lines. A partition of ordinary customers lies within one of `tasks` hash buckets.
    """
    tasks = tasks or task_count(lines.sparkSession, lines.count())
    steps = [step for step in features.steps if step.name in features.spec]
    own = [step for step in steps if "customer_id" in step.keys]
    profiled = dict.fromkeys(
        ["customer_id", "order_date", *features.order_by, *features.spec]
    )
    needed = {*profiled, *(name for step in own for name in (*step.keys, step.column))}
    read = needed.union(name for step in steps for name in (*step.keys, step.column))
    narrow = _select_columns(lines, read)
    shared = [step for step in steps if step not in own]
    whole = Blocks(features.order_by)

    sizes = lines.dropna(subset=["customer_id"]).groupBy("customer_id").count()
    sizes = sizes.filter(F.col("count") > group_row_limit(lines.sparkSession))
    large = prepare_lookup(
        sizes.select("customer_id", F.lit(1).alias("is_large")), "large-customers"
    )

    def flagged(rows: DataFrame) -> DataFrame:
        if large.is_empty:
            return rows.withColumn("is_large", F.lit(0))
        return large.join_to(rows, ["customer_id"], "left").fillna(0, ["is_large"])

    def history(rows: DataFrame, blocks: Blocks | None = None) -> DataFrame:
        sequences = with_sequences(rows, own, features.order_by, blocks=blocks)
        return history_before(sequences, max(months)).select(*profiled)

    def profiles(rows: DataFrame, groups: str) -> DataFrame:
        stacked = rows.select("*", F.inline(month_starts_array(months))).filter(
            F.col("order_date") < F.col("start")
        )
        return profile(
            stacked,
            ["customer_id", "year_month"],
            features.spec,
            features.order_by,
            groups=groups,
        )

    def ordinary_profiles(rows: DataFrame) -> DataFrame:
        # A log that one task could handle isn't worth the start of Python workers.
        if tasks == 1:
            return profiles(
                history(
                    repartition_by_key(rows, "customer_id", rows.count() * len(months)),
                    whole,
                ),
                "small",
            )
        once = history(rows.repartition(tasks, "customer_id"), whole)
        if supports_single_pass(once, features.spec):
            for source, remaining in ((rows, own), (once, [])):
                if supports_vectorized_steps(source, remaining, features.order_by):
                    return history_profiles(
                        source,
                        months,
                        features.spec,
                        features.order_by,
                        remaining,
                        tasks,
                    )
        return profiles(
            history(rows.repartition(tasks * len(months), "customer_id"), whole),
            "small",
        )

    def through_table(tables: ExitStack) -> tuple[DataFrame, DataFrame]:
        enriched = _select_columns(
            enrich_lines(narrow, shared, features.order_by), needed
        ).dropna(subset=["customer_id"])
        stored = tables.enter_context(
            temporary_table(flagged(enriched), "customer-lines", ["is_large"])
        )
        return ordinary_profiles(stored.filter("is_large = 0")), stored.filter(
            "is_large = 1"
        )

    def through_parcels(tables: ExitStack) -> tuple[DataFrame, DataFrame] | None:
        timed = _select_columns(with_time_columns(narrow), read)
        order_by = features.order_by
        typed = _select_columns(
            with_sequences(timed, shared, order_by, blocks=whole), needed
        )
        on_arrays = supports_single_pass(
            history(typed, whole), features.spec
        ) and supports_vectorized_steps(typed, own, order_by)
        if not (blocks := on_arrays and plan_arrow_blocks(timed, shared, order_by)):
            return None
        target = (
            F.when(F.col("is_large") == 1, ASIDE)
            .otherwise(customer_bucket(tasks))
            .alias("_target")
        )
        addressed = flagged(timed).select(
            *map(quoted, timed.columns),
            *history_marker_columns(months, order_by),
            target,
        )
        sent = [*typed.columns, *MARKER_COLUMNS]

        def pass_on(rows: pa.Table) -> list[pa.RecordBatch]:
            known = (
                rows.select(sent)
                .append_column(BLOCK, rows["_target"])
                .filter(rows["customer_id"].is_valid())
            )
            return [wrapped(known)] if len(known) else []

        parcels = map_sequences(timed, shared, blocks, pass_on, PARCELS, addressed)
        task, schema = build_history_task(typed, months, features.spec, order_by, own)
        plan, aside = map_serialized_blocks(parcels, tasks, task, schema, typed.schema)
        return plan, (
            aside
            if large.is_empty
            else tables.enter_context(temporary_table(aside, "customer-lines"))
        )

    with ExitStack() as tables:
        plan, aside = (tasks > 1 and through_parcels(tables)) or through_table(tables)
        if not large.is_empty:
            large_lines = tables.enter_context(
                temporary_table(history(aside), "large-lines")
            )
            plan = plan.unionByName(profiles(large_lines, "large"))
        yield plan


def _select_columns(rows: DataFrame, names: Collection[str]) -> DataFrame:
    return rows.select(*(quoted(name) for name in rows.columns if name in names))


def leak_free_features(
    lines: DataFrame, month: str, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Like `customer_features`, but the log is cut first, so no line from the month on has any effect."""
    return customer_features(lines.filter(before_month(month)), [month], features)


def labelled_snapshots(
    lines: DataFrame,
    months: Sequence[str],
    threshold: float = SPEND_THRESHOLD,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """The features at the start of each month, beside that month's net spend (`total`) and `label`."""
    return join_by_customer(
        build_label_table(lines, months, threshold),
        customer_features(lines, months, features),
    )


def join_by_customer(narrow: DataFrame, wide: DataFrame) -> DataFrame:
    """The inner join on customer and month. Where `wide` is stored in buckets, only `narrow` is shuffled."""
    stored = materialize(narrow, "customer-columns").hint("shuffle_hash")
    joined = stored.join(wide.withColumnRenamed("year_month", "_month"), "customer_id")
    # As an equality, the month would become a join key, and buckets by customer alone would no longer serve.
    return joined.filter(
        F.col("year_month").between(F.col("_month"), F.col("_month"))
    ).select(
        "customer_id",
        F.col("_month").alias("year_month"),
        *(
            quoted(name)
            for name in joined.columns
            if name not in ("customer_id", "year_month", "_month")
        ),
    )


def filter_snapshot(snapshots: DataFrame, month: str) -> DataFrame:
    """One month's rows of a table that stacks several snapshots."""
    return snapshots.filter(F.col("year_month") == month)
