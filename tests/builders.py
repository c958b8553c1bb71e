"""Small test datasets. All customers, orders and amounts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.calendar import month_start
from spendcast.operators.labels import history_before
from spendcast.sources.tables import (
    ORDER_LOG_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
    create_small_table,
)

# Covers a month boundary, a spend of exactly 300, a refund, and customers who are new in November and December.
SAMPLE_ORDER_LINES = [
    (1, "O1", "P1", 2, "2011-09-05 10:00:00", 50, 1, 100),
    (2, "O1", "P2", 1, "2011-09-05 10:00:00", 100, 1, 100),
    (3, "O2", "P1", 1, "2011-09-05 10:00:00", 50, 4, 50),
    (4, "O3", "P1", 4, "2011-09-05 11:00:00", 50, 2, 200),
    (5, "O4", "P1", 4, "2011-10-31 23:59:59", 50, 1, 200),
    (6, "O5", "P2", 3, "2011-11-01 00:00:00", 100, 1, 300),
    (7, "O6", "P1", -1, "2011-11-10 09:00:00", 50, 2, -50),
    (8, "O7", "P1", 3, "2011-11-20 12:00:00", 50, 3, 150),
    (9, "O8", "P2", 5, "2011-11-25 15:00:00", 100, 4, 500),
    (10, "O9", "P2", 4, "2011-12-02 08:00:00", 100, 3, 400),
    (11, "O10", "P2", 9, "2011-12-03 08:00:00", 100, 5, 900),
    (12, "O11", "P2", 4, "2011-12-05 08:00:00", 100, 4, 400),
]


def order_lines(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an order log from tuples in schema order, converting dates and amounts to the schema types."""
    typed_rows = [
        (
            seq,
            order,
            product,
            quantity,
            _to_datetime(date),
            _to_decimal(price),
            customer,
            _to_decimal(total),
        )
        for seq, order, product, quantity, date, price, customer, total in rows
    ]
    return create_small_table(spark, typed_rows, to_ddl(ORDER_LOG_SCHEMA))


def make_purchases(spark: SparkSession, *rows: tuple, first_seq: int = 1) -> DataFrame:
    """Create an order log from (customer, date, total) tuples, assigning sequence numbers in input order."""
    numbered = enumerate(rows, first_seq)
    return order_lines(
        spark,
        [
            (seq, f"O{seq}", "P", 1, date, 1, customer, total)
            for seq, (customer, date, total) in numbered
        ],
    )


def make_steady_spend_log(spark: SparkSession, customers: int) -> DataFrame:
    """Generate an order log for July to December 2011 with a stable, learnable spend level per customer."""
    rng = random.Random(7)
    rows = []
    for customer in range(1, customers + 1):
        base_spend = rng.lognormvariate(4.2, 0.9)
        for month in range(7, 13):
            for _ in range(2):
                date = datetime(2011, month, 1) + timedelta(
                    minutes=rng.randrange(40_000)
                )
                total = round(base_spend * rng.lognormvariate(0, 0.5), 2) * (
                    -1 if rng.random() < 0.03 else 1
                )
                rows.append(
                    (
                        f"O{len(rows)}",
                        f"P{rng.randrange(30)}",
                        rng.randrange(1, 9),
                        date,
                        5,
                        customer,
                        total,
                    )
                )
    return order_lines(
        spark,
        [(seq, *row) for seq, row in enumerate(sorted(rows, key=lambda row: row[3]))],
    )


def write_learnable_dataset(
    spark: SparkSession, output_dir: str, customers: int
) -> None:
    """Write `make_steady_spend_log` plus edge cases, a scoring template, and account features correlated with spend."""
    edge_case_lines = make_purchases(
        spark,
        (None, "2011-08-01", 50),
        (1, None, 50),
        (-1, "2011-07-01", None),
        (-2, "2011-11-30", 5),
        *((2**40, f"2011-{month:02d}-15", 10**12) for month in range(7, 13)),
        first_seq=10**6,
    )
    lines = (
        make_steady_spend_log(spark, customers)
        .union(edge_case_lines)
        .withColumn("loaded_at", month_start("2012-01"))
    )
    lines.write.parquet(f"{output_dir}/order_lines.parquet")

    customer_ids = [None, 10**6, -1, -2, 2**40, 1, *range(1, customers + 1)]
    template = create_small_table(
        spark, enumerate(customer_ids), to_ddl(TABLE_SCHEMAS["score_template"])
    )
    template.write.parquet(f"{output_dir}/score_template.parquet")

    accounts = (
        history_before(lines, "2011-12")
        .groupBy("customer_id")
        .agg(F.min_by("total", "row_seq").alias("first"))
    )
    accounts.withColumn(
        "year_month", F.explode(F.lit(["2011-11", "2011-12", "2011-12"]))
    ).selectExpr(
        "customer_id",
        "year_month",
        """CASE WHEN customer_id = 2 AND year_month = '2011-12' THEN 'unseen'
                WHEN first > 120 THEN 'trade' WHEN first > 40 THEN 'household' END AS segment""",
        "'' AS postcode",
        "if(customer_id % 9 = 0, double('NaN'), double(first)) AS credit_limit",
        "double('Infinity') AS open_rate",
        "double(NULL) AS tax_rate",
        "'' AS discount_text",
    ).write.parquet(
        f"{output_dir}/customer_traits.parquet"
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_datetime(value: datetime | str | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def _to_decimal(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))
