"""Clean stored predictions and join them to labels and the score template.

Predictions are always joined on customer id, never by row position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.names import quoted
from spendcast.functions.numbers import probability_or_null
from spendcast.operators.lookups import collect_distinct_values, salted_join
from spendcast.operators.sequences import with_row_number
from spendcast.sources.workspace import materialize

MAX_RUNS = 10_000


def run_ids(scores: DataFrame) -> list[int]:
    """Return the distinct run ids in `scores`."""
    return collect_distinct_values(scores, "run_id", MAX_RUNS)


def deduplicate_scores(
    scores: DataFrame, keys: Sequence[str] = ("run_id", "customer_id")
) -> DataFrame:
    """Return one row per key with its highest `probability` in [0, 1], or null if it has none.

    Partial aggregation removes duplicate rows before the shuffle.
    """
    return scores.groupBy(*keys).agg(
        F.max(probability_or_null(F.col("probability"))).alias("probability")
    )


def with_labels(scores: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join each customer's 0/1 `label`, treating any other value as missing."""
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "customer_id", "label"
    )
    return scores.join(valid_labels, "customer_id", how)


def labelled_scores(
    scores: DataFrame,
    labels: DataFrame,
    keys: Sequence[str] = ("run_id", "customer_id"),
) -> DataFrame:
    """Return the valid, deduplicated scores of customers who have a label."""
    valid_scores = scores.filter(F.col("probability").between(0.0, 1.0))
    return with_labels(deduplicate_scores(valid_scores, keys), labels)


def fill_template(template: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join `scores` to the template on customer id, leaving score columns null for unmatched rows.

    Score columns replace template columns of the same name or are appended. Others keep their values and positions.
    """
    base_df = template.drop(*(name for name in scores.columns if name != "customer_id"))
    joined_df = salted_join(base_df, scores, ["customer_id"], "left")
    return joined_df.select(
        *map(quoted, dict.fromkeys([*template.columns, *scores.columns]))
    )


def template_mismatches(scores: DataFrame, template: DataFrame) -> DataFrame:
    """Return, per run, the customers who are 'missing', are 'unexpected', or have an 'unusable' score."""
    all_runs = F.lit(run_ids(scores)).cast("array<bigint>")
    no_runs = F.array().cast("array<bigint>")
    is_invalid = probability_or_null(F.col("probability")).isNull()
    expected_df = template.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(True).alias("expected")
    )
    per_customer = (
        scores.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            (F.count("expected") > 0).alias("expected"),
            F.collect_set("run_id").alias("present"),
            F.collect_set(F.when(is_invalid, F.col("run_id"))).alias("unusable"),
        )
    )
    runs_by_problem = {
        "missing": F.when(
            F.col("expected"), F.array_except(all_runs, "present")
        ).otherwise(no_runs),
        "unexpected": F.when(F.col("expected"), no_runs).otherwise(F.col("present")),
        "unusable": F.when(F.col("expected"), F.col("unusable")).otherwise(no_runs),
    }
    return (
        per_customer.withColumns(runs_by_problem)
        .unpivot("customer_id", list(runs_by_problem), "problem", "runs")
        .select(F.explode("runs").alias("run_id"), "customer_id", "problem")
    )


def positional_alignment(customers: DataFrame, template: DataFrame) -> DataFrame:
    """Join customers sorted by id to the template by row position, and flag the positions where the ids match."""
    ranked = with_row_number(
        materialize(customers.select("customer_id"), "customers"),
        "position_no",
        ["customer_id"],
    )
    template_ids = template.select(
        "row_no", F.col("customer_id").alias("template_customer_id")
    )
    is_aligned = F.coalesce(
        F.col("customer_id") == F.col("template_customer_id"), F.lit(False)
    )
    return ranked.join(
        with_row_number(template_ids, "position_no", ["row_no"]), "position_no", "full"
    ).withColumn("aligned", is_aligned)
