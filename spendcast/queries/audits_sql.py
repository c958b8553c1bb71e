"""DuckDB reference SQL for the audit queries."""

from spendcast.queries.shared_sql import money

ORDER_LOG_QUALITY = """
SELECT coalesce(strftime(order_date, '%Y-%m'), 'undated') AS year_month, count(*) AS line_count,
       count(*) FILTER (customer_id IS NULL) AS no_customer,
       count(*) FILTER (order_id IS NULL OR product_id IS NULL) AS no_key,
       count(*) FILTER (quantity IS NULL OR price IS NULL OR total IS NULL) AS no_measure,
       count(*) FILTER (total < 0) AS refunds,
       count(*) FILTER (total <> quantity * price) AS total_mismatch,
       count(*) FILTER (copy_no > 1) AS repeats,
       count(*) FILTER (latest > order_date + INTERVAL 24 HOURS) AS out_of_order
FROM (SELECT *, max(order_date) OVER (ORDER BY row_seq) AS latest,
             row_number() OVER (PARTITION BY order_id, product_id, customer_id, order_date, quantity, price, total
                                ORDER BY row_seq) AS copy_no
      FROM order_lines)
GROUP BY 1
"""


def _leakage_condition(partition_key: str) -> str:
    return f"{partition_key} IS NOT NULL AND row_seq > min(row_seq) FILTER (is_later) OVER (PARTITION BY {partition_key})"


CUTOFF_LEAK_AUDIT = f"""
SELECT customer_id, count(*) FILTER (NOT is_later) AS history_lines,
       count(*) FILTER (NOT is_later AND by_customer) AS exposed_by_customer,
       count(*) FILTER (NOT is_later AND by_product) AS exposed_by_product,
       count(*) FILTER (NOT is_later AND by_order) AS exposed_by_order,
       {money("total", "is_later AND row_seq < last_history")} AS leaked_total
FROM (SELECT *, {_leakage_condition("customer_id")} AS by_customer, {_leakage_condition("product_id")} AS by_product,
             {_leakage_condition("order_id")} AS by_order,
             max(row_seq) FILTER (NOT is_later) OVER (PARTITION BY customer_id) AS last_history
      FROM (SELECT *, order_date >= DATE '2011-11-01' AS is_later FROM order_lines WHERE order_date IS NOT NULL))
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING history_lines > 0
"""
