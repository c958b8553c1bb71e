"""A full set of small tables consisting mostly of edge cases. All data is synthetic; malformed text is intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

from pyspark.sql import SparkSession

from spendcast.sources.tables import TABLE_SCHEMAS, to_ddl, create_small_table

HOT_CUSTOMER = 7
CUSTOMERS = [*range(1, 25), -3, 2**40]
EDGE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1999, 1, 1),
    datetime(2011, 3, 13, 2, 30),
    datetime(2011, 10, 31, 23, 59, 59, 999_999),
    datetime(2011, 11, 1),
    datetime(2011, 11, 1, 0, 0, 0, 400_000),
    datetime(2011, 12, 1),
    datetime(2012, 2, 29),
]
AMOUNTS = [
    None,
    "0",
    "300",
    "300.0001",
    "-300",
    "0.0001",
    "150",
    "-19.99",
    "12.5",
    "987654.3219",
]
SCORES = [None, nan, -0.1, 1.5, inf, 0.0, -0.0, 0.5, 0.5, 1.0]
CATEGORIES = [
    None,
    "",
    " ",
    "trade",
    "trade",
    "trade",
    "Trade",
    "trade ",
    "9",
    "10",
    "café",
    "café",
    "ｗ",
    "🎁",
]
NUMBER_TEXTS = [
    None,
    "",
    "  ",
    ".5",
    "4.",
    "+3",
    "1e1",
    " 7.5 ",
    "NaN",
    "5d",
    "7,5",
    "1e999",
    ".",
    "\t1",
    "1\n",
    "１２",
]
EXPORT_LINES = [
    None,
    "",
    "order_id,product_id,description,quantity,order_date,price,customer_id,total",
    "A,P,plain,1,2011-10-05 10:00:00,2.5,1,2.5",
    'A,P,"with, comma and ""quotes""",1,2011-11-05 10:00:00,150,1,150',
    '"A","P","","-2","2011-11-30 23:59:59","0.0001","2","-7"',
    ' A , P ,"""",,2011-03-13 02:30:00,,2,',
    '#A,back\\slash,"end\\",1,2011-11-01 00:00:00,1,3,999',
    ",,,,,,,",
    'A,P,"unclosed,1,2011-10-05 10:00:00,2.5,1,2.5',
    'A,P,stray"quote,1,2011-10-05 10:00:00,2.5,1,2.5',
    'A,P,"closed"early,1,2011-10-05 10:00:00,2.5,1,2.5',
    "A,P,short,1",
    "A,P,long,1,2011-10-05 10:00:00,2.5,1,2.5,",
    "A,P,two faults,+1,2011-02-30 10:00:00,2.5,1,2.5",
    "A,P,no such day,1,2011-02-29 10:00:00,2.5,1,2.5",
    "A,P,no such hour,1,2011-02-28 24:00:00,2.5,1,2.5",
    "A,P,five decimals,1,2011-10-05 10:00:00,2.50000,1,2.5",
    "A,P,long id,1,2011-10-05 10:00:00,2.5,1234567890123456789,2.5",
    "A,P,padded,1,2011-10-05 10:00:00,2.5,1,2.5 ",
]


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, seed: int = 1
) -> None:
    """Write one Parquet table for each declared schema."""
    for name, rows in _generate_edge_case_rows(random.Random(seed)).items():
        create_small_table(spark, rows, to_ddl(TABLE_SCHEMAS[name])).repartition(
            3
        ).write.parquet(str(output_dir / f"{name}.parquet"))


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def random_score() -> float | None:
        return rng.choice(SCORES) if rng.random() < 0.5 else rng.random()

    def random_number() -> float | None:
        return rng.choice(
            [None, nan, inf, -inf, 0.0, rng.uniform(-50, 900), rng.uniform(0, 1)]
        )

    def resample(rows: list[tuple]) -> list[tuple]:
        """Randomly drop or duplicate some rows, keeping most exactly once."""
        return [row for row in rows for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))]

    months = ("2011-10", "2011-11", "2011-12")
    run_params = [
        None,
        ("folds", "99"),
        ("a", "1"),
        ("A", None),
        (None, "stray"),
        ("a", None),
    ]
    single_row_runs = [(4, 1, None), (9, 2, 0.3)]
    order_dates = [
        None,
        datetime(2000, 10, 31),
        datetime(2000, 11, 1),
        datetime(2000, 12, 1),
        datetime(2001, 1, 1),
    ]
    prices = [None, nan, inf, 1e14, 1.005, 0.125, -0.125, 60_000.0, 100_000.0]
    return {
        "order_lines": _generate_edge_case_order_lines(rng),
        "order_csv": [
            (3 * i, f"desk{i % 3}.csv", line) for i, line in enumerate(EXPORT_LINES * 2)
        ],
        "score_template": [
            (5 * i, rng.choice([None, HOT_CUSTOMER, 999, *CUSTOMERS[:i]]))
            for i in range(40)
        ],
        "spend_outcomes": [
            (customer, rng.choice([0, 0, 1, 1, None, 2])) for customer in CUSTOMERS[1:]
        ],
        "submissions": resample(
            [
                (run, customer, random_score())
                for run in (1, 2, 3)
                for customer in CUSTOMERS
            ]
        )
        + single_row_runs,
        "fold_scores": resample(
            [
                (run, fold, month, customer, random_score())
                for run in (1, 9)
                for fold in (1, 2, 3)
                for month in months
                for customer in CUSTOMERS
            ]
        ),
        "customer_traits": resample(
            [
                (
                    customer,
                    month,
                    *rng.choices(CATEGORIES, k=2),
                    random_number(),
                    0.1,
                    None,
                    rng.choice(NUMBER_TEXTS),
                )
                for customer in CUSTOMERS
                for month in months
            ]
        ),
        "model_runs": [
            (1, 3, 2.5, run_params),
            (2, None, 1.0, None),
            (3, 5, nan, []),
            (4, None, -1.0, run_params[2:]),
        ],
        "orders": [
            (key, rng.choice([None, 1, 2, 3, 4, 5, 6]), rng.choice(order_dates))
            for key in range(60)
        ],
        "lineitem": [
            (rng.randrange(70), rng.choice(prices), rng.choice([None, "R", "r", "N"]))
            for _ in range(90)
        ],
    }


def _generate_edge_case_order_lines(rng: random.Random) -> list[tuple]:
    def random_amount() -> Decimal | None:
        text = rng.choice(AMOUNTS)
        return text and Decimal(text)

    def random_timestamp() -> datetime:
        return datetime(2011, 8, 1) + timedelta(hours=rng.randrange(130 * 24))

    rows = [
        (
            rng.choice(
                [
                    None,
                    "",
                    "HOT",
                    "HOT",
                    f"O{rng.randrange(60)}",
                    f"O{rng.randrange(60)}",
                ]
            ),
            rng.choice([None, "", "P", "P", "p", "P ", f"P{rng.randrange(20)}"]),
            rng.choice([None, 0, 1, 6, 7, -2, 10**6]),
            rng.choice(EDGE_TIMES) if rng.random() < 0.3 else random_timestamp(),
            random_amount(),
            rng.choice(
                [None, HOT_CUSTOMER, HOT_CUSTOMER, *rng.choices(CUSTOMERS, k=3)]
            ),
            random_amount(),
        )
        for _ in range(240)
    ]
    rows += rng.choices(rows, k=20) + [
        ("X", "X", None, datetime(2011, 9, 1), None, 99, None)
    ]
    row_seqs = rng.sample(range(-1_000, 10**12), len(rows))
    return [
        (row_seq, *row, random_timestamp())
        for row_seq, row in zip(row_seqs, rows, strict=True)
    ]
