"""DuckDB reference SQL for the sequence queries."""

from spendcast.queries.shared_sql import TIMED_LINES, lag_diff, running_aggregate

_SUM_TYPES = {"total": "DECIMAL(28,4)", "quantity": "BIGINT", "price": "DECIMAL(28,4)"}
_DIFF_TYPES = {
    "order_ts": "BIGINT",
    "quantity": "BIGINT",
    "price": "DECIMAL(19,4)",
    "total": "DECIMAL(19,4)",
}


def _running_sums(
    partition_key: str, alias_template: str, order_by: str = "row_seq"
) -> str:
    return ", ".join(
        f"{running_aggregate('sum', column, partition_key, sql_type, order_by)} AS {alias_template.format(column)}"
        for column, sql_type in _SUM_TYPES.items()
    )


_DIFF_COLUMNS = ", ".join(
    f"{lag_diff(column, 'customer_id', sql_type)} AS {column}_diff"
    for column, sql_type in _DIFF_TYPES.items()
)

LINE_COLUMNS = f"""
    {_running_sums("customer_id", "cumsum_{}_by_cust_id")},
    {_running_sums("product_id", "cumsum_{}_by_prod_id")},
    {_running_sums("order_id", "cumsum_{}_by_order_id")},
    order_ts, {_DIFF_COLUMNS},
    {lag_diff("customer_id", "order_ts", "BIGINT")} AS order_ts_custom1,
    {running_aggregate("max", "total", "customer_id", "DECIMAL(18,4)")} AS order_ts_custom2,
    {running_aggregate("min", "total", "customer_id", "DECIMAL(18,4)")} AS order_ts_custom3,
    order_ts_month_only,
    {lag_diff("customer_id", "bucket", "BIGINT")} AS order_ts_diff_month_only
"""

LINE_SEQUENCE_FEATURES = f"SELECT row_seq, {LINE_COLUMNS} FROM {TIMED_LINES}"

CUSTOMER_RUNNING_VALUES = f"""
SELECT row_seq, customer_id, {_running_sums("customer_id", "running_{}", "order_date, row_seq")},
       {running_aggregate("max", "total", "customer_id", "DECIMAL(18,4)", "order_date, row_seq")} AS max_total,
       {running_aggregate("min", "total", "customer_id", "DECIMAL(18,4)", "order_date, row_seq")} AS min_total
FROM order_lines
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""

PRODUCT_RUNNING_TOTALS = f"SELECT row_seq, product_id, {_running_sums('product_id', 'cumsum_{}_by_prod_id')} FROM order_lines"

ORDER_RUNNING_TOTALS = f"SELECT row_seq, order_id, {_running_sums('order_id', 'cumsum_{}_by_order_id')} FROM order_lines"

CUSTOMER_LINE_CHANGES = (
    f"SELECT row_seq, customer_id, {_DIFF_COLUMNS} FROM {TIMED_LINES}"
)

CUSTOMER_ID_STEPS = f"""
SELECT row_seq, order_ts, bucket,
       {lag_diff("customer_id", "order_ts", "BIGINT")} AS step_in_second,
       {lag_diff("customer_id", "bucket", "BIGINT")} AS step_in_bucket
FROM {TIMED_LINES}
"""

CUSTOM_SEQUENCE_FEATURES = f"""
SELECT row_seq,
       {running_aggregate("sum", "customer_id", "order_ts", "BIGINT")} AS id_cumsum_by_second,
       {running_aggregate("sum", "order_ts", "order_id", "BIGINT")} AS ts_cumsum_by_order,
       {lag_diff("order_ts", "order_id", "BIGINT")} AS ts_diff_by_order,
       {lag_diff("total", "order_id", "DECIMAL(19,4)")} AS total_diff_by_order,
       {lag_diff("order_ts_month_only", "customer_id", "DOUBLE")} AS bucket_diff_by_customer
FROM {TIMED_LINES}
"""

MAPPED_TIME_COLUMNS = f"""
SELECT row_seq, strftime(order_date, '%Y-%m') AS year_month,
       strftime(order_date - INTERVAL 1 MONTH, '%Y-%m') AS previous_month, order_ts, order_ts_month_only
FROM {TIMED_LINES}
"""
