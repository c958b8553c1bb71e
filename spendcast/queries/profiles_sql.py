"""DuckDB reference SQL for the profile queries."""

from spendcast.queries.shared_sql import (
    HISTORY,
    SUMMARY_STATS,
    TIMED_LINES,
    money,
    profile,
)

_DATED_LINES = """(
    SELECT *, strftime(order_date, '%Y-%m') AS year_month, order_date::DATE AS order_day
    FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)"""

PRODUCT_PROFILE = profile(
    f"(SELECT * FROM {TIMED_LINES} WHERE product_id IS NOT NULL)",
    "product_id",
    {
        "quantity": SUMMARY_STATS,
        "price": SUMMARY_STATS,
        "total": SUMMARY_STATS,
        "order_id": ["nunique"],
        "customer_id": ["nunique"],
        "order_ts": ["first", "last"],
    },
)

MONTHLY_CUSTOMER_PROFILE = profile(
    _DATED_LINES,
    "customer_id, year_month",
    {"total": SUMMARY_STATS, "order_id": ["nunique"], "product_id": ["nunique"]},
)

DAILY_CUSTOMER_PROFILE = f"""
SELECT customer_id, order_day, count(*) AS line_count,
       count(DISTINCT order_id) AS order_id_nunique, count(DISTINCT product_id) AS product_id_nunique,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_sum, {money("total")} AS total_sum,
       min(total) AS total_min, max(total) AS total_max, avg(total) AS total_mean
FROM {_DATED_LINES}
GROUP BY ALL
"""


def _spend_profile(spend_column: str, period: str) -> str:
    spend_sql = f"""(SELECT customer_id, {money("total")} AS {spend_column} FROM {HISTORY}
                 GROUP BY customer_id, date_trunc('{period}', order_date))"""
    return profile(spend_sql, "customer_id", {spend_column: SUMMARY_STATS})


PERIOD_SPEND_FEATURES = f"""
SELECT * FROM ({_spend_profile("daily_spend", "day")})
JOIN ({_spend_profile("monthly_spend", "month")}) USING (customer_id)
"""

SEASON_WEIGHTED_SPEND = f"""
SELECT customer_id, {money("total")} AS total,
       coalesce(sum(total::DECIMAL(28,4) * CASE month(order_date) WHEN 10 THEN 1.5 WHEN 11 THEN 2.0 ELSE 1.0 END), 0)
       ::DECIMAL(30,5) AS weighted_total
FROM {HISTORY}
GROUP BY customer_id
"""

MAJORITY_FLAGS = f"""
SELECT customer_id, count(quantity) AS counted_lines, avg((quantity > 6)::INT) AS bulk_share,
       CASE WHEN bulk_share > 0.5 THEN 1 WHEN bulk_share < 0.5 THEN 0 END AS majority
FROM {HISTORY}
GROUP BY customer_id
"""

CUSTOM_AGGREGATE_PROFILE = f"""
SELECT customer_id,
       count(quantity) AS quantity_count, avg(quantity) AS quantity_mean,
       (max(quantity) - abs(min(quantity)))::DOUBLE AS quantity_custom,
       count(total) AS total_count, avg(total) AS total_mean, (max(total) - abs(min(total)))::DOUBLE AS total_custom
FROM {HISTORY}
GROUP BY customer_id
"""
