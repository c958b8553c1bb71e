"""DuckDB reference SQL for the final results of the streaming and refresh queries, computed over the full tables."""

from spendcast.queries.exports_sql import VALIDATED_LINES
from spendcast.queries.shared_sql import (
    CONFUSION_METRICS,
    HISTORY,
    SUMMARY_STATS,
    TIMED_LINES,
    baseline,
    lag_diff,
    labels,
    money,
    profile,
    running_aggregate,
)

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (NOT is_skipped AND reason IS NULL) AS loaded, count(reason) AS rejected,
       {money("try_cast(fields[8] AS DECIMAL(18,4))", "NOT is_skipped AND reason IS NULL")} AS total
FROM {VALIDATED_LINES}
GROUP BY file_name
"""

STREAM_MONTH_CLOSE = f"""
SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month, {money("total", "NOT is_late")} AS closed_total,
       count(*) FILTER (is_late) AS late_lines, {money("total", "is_late")} AS late_total,
       (closed_total > 300)::INT AS label, (closed_total + late_total > 300)::INT AS final_label
FROM (SELECT *, loaded_at >= date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 72 HOURS AS is_late
      FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_BASELINE_SCORES = (
    f"SELECT customer_id, total, label, previous_total, probability FROM {baseline()}"
)

STREAM_CUSTOMER_PROFILE = profile(
    f"(SELECT * FROM {TIMED_LINES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)",
    "customer_id",
    {
        "total": [stat for stat in SUMMARY_STATS if stat != "median"],
        "order_ts": ["first", "last"],
    },
)

STREAM_CUSTOMER_SEQUENCES = f"""
SELECT row_seq, customer_id,
       {running_aggregate("sum", "total", "customer_id", "DECIMAL(28,4)")} AS running_total,
       {running_aggregate("max", "total", "customer_id", "DECIMAL(18,4)")} AS max_total,
       {running_aggregate("min", "total", "customer_id", "DECIMAL(18,4)")} AS min_total,
       {lag_diff("total", "customer_id", "DECIMAL(19,4)")} AS total_diff,
       {lag_diff("order_ts", "customer_id", "BIGINT")} AS order_ts_diff
FROM {TIMED_LINES}
WHERE customer_id IS NOT NULL
"""

STREAM_THRESHOLD_CROSSINGS = """
SELECT * FROM (
    SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month, row_seq, order_date,
           (sum(total) OVER (PARTITION BY customer_id, year_month ORDER BY row_seq))::DECIMAL(28,4) AS running_total
    FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total IS NOT NULL)
WHERE running_total > 300
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY customer_id, year_month)
"""

STREAM_SCORE_MONITOR = f"""
SELECT run_id, count(*) FILTER (probability IS NULL OR label IS NULL) AS left_out, {CONFUSION_METRICS}
FROM (SELECT DISTINCT run_id, customer_id, if(probability BETWEEN 0 AND 1, probability, NULL) AS probability
      FROM submissions)
LEFT JOIN (SELECT * FROM spend_outcomes WHERE label IN (0, 1)) USING (customer_id)
GROUP BY run_id
"""

_IN_SECOND_LOAD = "loaded_at >= DATE '2011-11-15'"

REFRESH_LABEL_TABLE = f"""
SELECT customer_id, year_month, merged.total, merged.label,
       CASE WHEN earlier.total IS NULL THEN 'inserted' WHEN earlier.total <> merged.total THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM {labels("2011-09", "2011-11")} merged
LEFT JOIN {labels("2011-09", "2011-11", f"(SELECT * FROM order_lines WHERE NOT {_IN_SECOND_LOAD})")} earlier
     USING (customer_id, year_month)
"""

_PROFILE_SPEC = {
    "quantity": SUMMARY_STATS,
    "price": SUMMARY_STATS,
    "total": SUMMARY_STATS,
    "order_id": ["nunique"],
    "product_id": ["nunique"],
}

REFRESH_CUSTOMER_PROFILES = f"""
SELECT * FROM ({profile(HISTORY, "customer_id", _PROFILE_SPEC)})
JOIN (SELECT customer_id, CASE WHEN bool_and({_IN_SECOND_LOAD}) THEN 'inserted'
                               WHEN bool_or({_IN_SECOND_LOAD}) THEN 'updated' ELSE 'unchanged' END AS merge_action
      FROM {HISTORY} GROUP BY customer_id) USING (customer_id)
"""

_LOAD_ORDER = f"{_IN_SECOND_LOAD}, row_seq"

REFRESH_RUNNING_TOTALS = f"""
SELECT row_seq,
       {running_aggregate("sum", "total", "customer_id", "DECIMAL(28,4)", _LOAD_ORDER)} AS cumsum_total_by_cust_id,
       {running_aggregate("sum", "total", "product_id", "DECIMAL(28,4)", _LOAD_ORDER)} AS cumsum_total_by_prod_id,
       {running_aggregate("sum", "total", "order_id", "DECIMAL(28,4)", _LOAD_ORDER)} AS cumsum_total_by_order_id
FROM order_lines
QUALIFY {_IN_SECOND_LOAD}
"""
