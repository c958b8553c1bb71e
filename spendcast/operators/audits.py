"""Order log audits for data quality issues that distort labels and for leakage caused by late-arriving lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.calendar import before_month, first_of_month, year_month
from spendcast.functions.numbers import MONEY_TYPE, net_sum
from spendcast.operators.labels import history_before
from spendcast.operators.sequences import Step, with_sequences

LINE_CONTENT_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "quantity",
    "price",
    "total",
)
OUT_OF_ORDER_HOURS = 24

_EXPOSURE_KEYS = {
    "exposed_by_product": "product_id",
    "exposed_by_order": "order_id",
    "exposed_by_customer": "customer_id",
}


def audit_log_quality(lines_df: DataFrame) -> DataFrame:
    """Count the order lines flagged by each data quality check per month, grouping null dates under 'undated'.

    `repeats` counts duplicates of an earlier line across all content columns. `out_of_order` counts lines that
    arrived after a line dated more than a day later.
    """
    month = first_of_month("order_date").alias("month")
    total = F.col("total")
    checks = {
        "line_count": F.lit(True),
        "no_customer": F.isnull("customer_id"),
        "no_key": F.isnull("order_id") | F.isnull("product_id"),
        "no_measure": F.isnull("quantity") | F.isnull("price") | total.isNull(),
        "refunds": total < 0,
        "total_mismatch": total
        != F.col("quantity").cast("decimal(19,0)") * F.col("price"),
    }
    copies = F.col("copies")
    counts = {
        name: F.when(check, copies).otherwise(0) for name, check in checks.items()
    } | {"repeats": copies - 1}
    check_counts_df = (
        lines_df.groupBy(*LINE_CONTENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(month)
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )
    running_max_date = Step("latest", (), "order_date", "max")
    out_of_order_df = (
        with_sequences(
            lines_df.select("row_seq", "order_date"), [running_max_date], ["row_seq"]
        )
        .filter(
            F.col("latest")
            > F.col("order_date") + F.expr(f"INTERVAL {OUT_OF_ORDER_HOURS} HOURS")
        )
        .groupBy(month)
        .agg(F.count("*").alias("out_of_order"))
    )
    return (
        check_counts_df.unionByName(out_of_order_df, allowMissingColumns=True)
        .groupBy(F.coalesce(year_month("month"), F.lit("undated")).alias("year_month"))
        .agg(*map(_sum_or_zero, [*counts, "out_of_order"]))
    )


def audit_cutoff_leakage(lines_df: DataFrame, month: str) -> DataFrame:
    """Count each customer's pre-cutoff lines that arrived after a post-cutoff line with the same key.

    The result has one row per customer with history before `month`. Running aggregates in log order leak post-cutoff
    lines into that history, and `leaked_total` is the amount leaked into the customer's own running total. Leakage
    is only possible where pre- and post-cutoff lines interleave, so the windows run over that range of the log only.
    """
    is_history = before_month(month)
    row_seq = F.col("row_seq")
    dated_df = lines_df.filter(F.col("order_date").isNotNull())
    first_post_cutoff_seq, last_history_seq = dated_df.agg(
        F.min(F.when(~is_history, row_seq)), F.max(F.when(is_history, row_seq))
    ).first()

    interleaved_df = dated_df.filter(
        row_seq.between(F.lit(first_post_cutoff_seq), F.lit(last_history_seq))
    ).withColumns(
        {
            "is_later": ~is_history,
            "later_total": F.coalesce(F.when(~is_history, F.col("total")), F.lit(0)),
        }
    )
    steps = [
        Step(name, (key,), "is_later", "max") for name, key in _EXPOSURE_KEYS.items()
    ]
    steps.append(Step("leaked_total", ("customer_id",), "later_total", "sum"))
    leakage_df = (
        history_before(with_sequences(interleaved_df, steps, ["row_seq"]), month)
        .groupBy("customer_id")
        .agg(
            *(F.count_if(name).alias(name) for name in _EXPOSURE_KEYS),
            F.max_by("leaked_total", row_seq).cast(MONEY_TYPE).alias("leaked_total"),
        )
    )
    history_df = history_before(lines_df, month).select(
        "customer_id", F.lit(1).alias("history_lines")
    )
    count_cols = (
        "history_lines",
        "exposed_by_customer",
        "exposed_by_product",
        "exposed_by_order",
    )
    return (
        history_df.unionByName(leakage_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *map(_sum_or_zero, count_cols),
            net_sum("leaked_total").alias("leaked_total"),
        )
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)
