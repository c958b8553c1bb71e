"""Orders stored as separate header and line item tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETURN_FLAG = "R"
AMOUNT_LIMIT = 1e14


def order_totals(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return one order log row per order that has line items, with its `customer_id`, `order_date` and net `total`.

    Amounts are rounded to cents and negated for returns. Null, NaN and out-of-range amounts are ignored.
    Line items are pre-aggregated to one row per order, so very large orders do not skew the join.
    """
    price = F.col("l_extendedprice")
    amount = F.when(F.abs(price) < AMOUNT_LIMIT, price).cast("decimal(18,2)")
    net_amount = F.when(F.col("l_returnflag") == RETURN_FLAG, -amount).otherwise(amount)
    totals = lineitem.groupBy(F.col("l_orderkey").alias("order_id")).agg(
        F.sum(net_amount).alias("total")
    )
    headers = orders.selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS customer_id",
        "o_orderdate AS order_date",
    )
    return headers.join(totals, "order_id")
