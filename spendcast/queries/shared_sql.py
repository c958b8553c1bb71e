"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

SUMMARY_STATS = (
    "mean",
    "max",
    "min",
    "sum",
    "count",
    "std",
    "skew",
    "signed_range",
    "median",
)

HISTORY = "(SELECT * FROM order_lines WHERE customer_id IS NOT NULL AND order_date < DATE '2011-12-01')"

TIMED_LINES = """(
    SELECT *, (bucket - 12596) / 630.0::DOUBLE AS order_ts_month_only
    FROM (SELECT *, left(order_ts::VARCHAR, 5)::INT AS bucket
          FROM (SELECT *, epoch_us(date_trunc('second', order_date)) // 1000000 AS order_ts FROM order_lines))
)"""

LABELLED_SCORES = """(
    SELECT DISTINCT run_id, customer_id, probability, label
    FROM submissions JOIN spend_outcomes USING (customer_id)
    WHERE probability BETWEEN 0 AND 1 AND label IN (0, 1)
)"""

_STATISTICS = {
    "mean": "sum({x})::DOUBLE / nullif(count({x}), 0)",
    "max": "max({x})",
    "min": "min({x})",
    "sum": "coalesce(sum({x}), 0)",
    "count": "count({x})",
    "std": "stddev_samp({x}_centred)",
    "skew": "CASE WHEN count({x}) < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0 ELSE skewness({x}_centred) END",
    "signed_range": "max({x}) - abs(min({x}))",
    "median": "median({x}::DOUBLE)",
    "nunique": "count(DISTINCT {x})",
    "first": "arg_min({x}, row_seq)",
    "last": "arg_max({x}, row_seq)",
}


def money(amount: str, condition: str = "true") -> str:
    """Build SQL for the exact decimal sum of the amounts matching `condition`, or 0 if there are none."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,4)"


def running_aggregate(
    agg_func: str,
    column: str,
    partition_key: str,
    sql_type: str,
    order_by: str = "row_seq",
) -> str:
    """Build SQL for a running aggregate per partition; the result is null when the key or the value is null."""
    window_spec = (
        f"PARTITION BY {partition_key} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return f"(CASE WHEN {partition_key} IS NOT NULL AND {column} IS NOT NULL THEN {agg_func}({column}) OVER ({window_spec}) END)::{sql_type}"


def lag_diff(column: str, partition_key: str, sql_type: str) -> str:
    """Build SQL for the difference from the previous row in the partition."""
    lag_expr = f"lag({column}) OVER (PARTITION BY {partition_key} ORDER BY row_seq)"
    return f"(CASE WHEN {partition_key} IS NOT NULL THEN {column}::{sql_type} - {lag_expr} END)::{sql_type}"


def profile(source: str, group_keys: str, agg_spec: Mapping[str, Sequence[str]]) -> str:
    """Build SQL for the `agg_spec` statistics per group. Moments use mean-centred values for numerical stability."""
    centred_exprs = [
        f", {column}::DOUBLE - avg({column}::DOUBLE) OVER (PARTITION BY {group_keys}) AS {column}_centred"
        for column in agg_spec
        if "std" in agg_spec[column]
    ]
    agg_exprs = [
        f"({_STATISTICS[stat].format(x=column)})::DOUBLE AS {column}_{stat}"
        for column in agg_spec
        for stat in agg_spec[column]
    ]
    return f"SELECT {group_keys}, {', '.join(agg_exprs)} FROM (SELECT *{''.join(centred_exprs)} FROM {source}) GROUP BY {group_keys}"


def labels(first_month: str, last_month: str, source: str = "order_lines") -> str:
    """Build SQL for the label table from `first_month` to `last_month`, inclusive."""
    total_expr = money("total", "date_trunc('month', order_date) = start")
    return f"""(
        SELECT customer_id, strftime(start, '%Y-%m') AS year_month, {total_expr} AS total, ({total_expr} > 300)::INT AS label
        FROM {source}
        JOIN generate_series(DATE '{first_month}-01', DATE '{last_month}-01', INTERVAL 1 MONTH) months(start)
          ON order_date < start + INTERVAL 1 MONTH
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id, start
        HAVING min(order_date) < start
    )"""


def baseline(
    source: str = "order_lines", month: str = "2011-12", threshold: int = 300
) -> str:
    """Build SQL for each known customer's label and baseline score."""
    month_start = f"DATE '{month}-01'"
    previous_month_start = f"DATE '{month}-01' - INTERVAL 1 MONTH"
    return f"""(
        SELECT customer_id, '{month}' AS year_month, spend AS total, (spend > {threshold})::INT AS label, is_newcomer,
               previous_spend, if(is_newcomer, 0, previous_spend)::DECIMAL(28,4) AS previous_total,
               least(greatest(previous_total::DOUBLE / {threshold}, 0), 1) AS probability
        FROM (SELECT customer_id, min(order_date) >= {previous_month_start} AS is_newcomer,
                     {money("total", f"date_trunc('month', order_date) = {month_start}")} AS spend,
                     {money("total", f"date_trunc('month', order_date) = {previous_month_start}")} AS previous_spend
              FROM {source} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(order_date) < {month_start})
    )"""


def auc(source: str, group_keys: str, score_expr: str = "probability") -> str:
    """Build SQL for `scored`, `positives` and rank-based `auc` per group, using average ranks for ties."""
    return f"""(
        SELECT {group_keys}, count(*) AS scored, sum(label)::BIGINT AS positives,
               (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (SELECT {group_keys}, label,
                     rank() OVER (PARTITION BY {group_keys} ORDER BY {score_expr})
                     + (count(*) OVER (PARTITION BY {group_keys}, {score_expr}) - 1) / 2 AS mean_rank
              FROM {source})
        GROUP BY {group_keys}
    )"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CONFUSION_METRICS = f"""
    count(*) FILTER (probability > 0.5 AND label = 1) AS tp, count(*) FILTER (probability > 0.5 AND label = 0) AS fp,
    count(*) FILTER (probability <= 0.5 AND label = 1) AS fn, count(*) FILTER (probability <= 0.5 AND label = 0) AS tn,
    {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
"""
