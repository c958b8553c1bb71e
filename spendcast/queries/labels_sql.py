"""DuckDB reference SQL for the label queries."""

from spendcast.queries.shared_sql import auc, baseline, labels, money

MONTHLY_SPEND = f"""
SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month, count(*) AS line_count, {money("total")} AS total
FROM order_lines
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
"""

SPEND_LABELS = f"SELECT * FROM {labels('2011-11', '2011-11')} ORDER BY customer_id"

LABEL_HISTORY = f"SELECT * FROM {labels('2010-01', '2011-12')}"

BASELINE_SCORES = f"SELECT customer_id, year_month, total, label, previous_total, probability FROM {baseline()}"

BASELINE_WITH_NEWCOMERS = f"""
SELECT customer_id, is_newcomer, previous_spend AS previous_total,
       least(greatest(previous_spend::DOUBLE / 300, 0), 1) AS probability, scores.probability AS default_probability
FROM {baseline()} scores
"""

_ORDER_TABLE_LINES = """(
    SELECT o_custkey AS customer_id, o_orderdate AS order_date,
           if(abs(l_extendedprice) < 1e14, l_extendedprice, NULL)::VARCHAR::DECIMAL(18,2)
           * if(l_returnflag = 'R', -1, 1) AS total
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
)"""

BASELINE_FROM_ORDER_TABLES = f"""
SELECT customer_id, year_month, total, label, previous_total, probability
FROM {baseline(_ORDER_TABLE_LINES, "2000-12", 100_000)}
"""

_MONTHLY_SCORES = f"""(
    SELECT now.year_month, now.label, least(greatest(coalesce(previous.total, 0), 0), 300) AS probability
    FROM {labels("2010-01", "2011-11")} now
    LEFT JOIN {labels("2009-12", "2011-10")} previous
      ON now.customer_id = previous.customer_id
     AND strptime(now.year_month, '%Y-%m') = strptime(previous.year_month, '%Y-%m') + INTERVAL 1 MONTH
)"""

BASELINE_BACKTEST = f"SELECT year_month, scored AS customers, positives, auc FROM {auc(_MONTHLY_SCORES, 'year_month')}"
