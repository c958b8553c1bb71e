"""Definitions of the sequence columns and the aggregations that turn them into customer features."""

from __future__ import annotations

from collections.abc import Sequence

from spendcast.operators.profiles import Spec, output_names
from spendcast.operators.sequences import Step
from spendcast.operators.statistics import SUMMARY_STATISTICS

LOG_ORDER = ("row_seq",)
TIME_ORDER = ("order_date", "row_seq")

LINE_MEASURES = ("quantity", "price", "total")


def _build_cumsum_steps(key: str, suffix: str) -> list[Step]:
    return [
        Step(f"cumsum_{x}_by_{suffix}", (key,), x, "sum")
        for x in ("total", "quantity", "price")
    ]


def step_names(steps: Sequence[Step]) -> list[str]:
    """Return the output column name of each step."""
    return [step.name for step in steps]


CUSTOMER_SUMS = _build_cumsum_steps("customer_id", "cust_id")
PRODUCT_SUMS = _build_cumsum_steps("product_id", "prod_id")
ORDER_SUMS = _build_cumsum_steps("order_id", "order_id")
CUSTOMER_DIFFS = [
    Step(f"{x}_diff", ("customer_id",), x, "diff") for x in ("order_ts", *LINE_MEASURES)
]
CUSTOMER_EXTREMES = [
    Step("order_ts_custom2", ("customer_id",), "total", "max"),
    Step("order_ts_custom3", ("customer_id",), "total", "min"),
]

# Each `order_ts` maps to exactly one bucket. Including `bucket` in both keys lets the two steps share a shuffle.
ID_STEPS = [
    Step("order_ts_diff_month_only", ("bucket",), "customer_id", "diff"),
    Step("order_ts_custom1", ("bucket", "order_ts"), "customer_id", "diff"),
]

# Customer steps run last so that a small order log ends up clustered by customer.
LINE_STEPS = [
    *ID_STEPS,
    *PRODUCT_SUMS,
    *ORDER_SUMS,
    *CUSTOMER_SUMS,
    *CUSTOMER_DIFFS,
    *CUSTOMER_EXTREMES,
]

EXPERIMENTAL_STEPS = [
    Step("id_cumsum_by_second", ("bucket", "order_ts"), "customer_id", "sum"),
    Step("ts_cumsum_by_order", ("order_id",), "order_ts", "sum"),
    Step("ts_diff_by_order", ("order_id",), "order_ts", "diff"),
    Step("total_diff_by_order", ("order_id",), "total", "diff"),
    Step("bucket_diff_by_customer", ("customer_id",), "order_ts_month_only", "diff"),
]

# The 19 derived columns of an enriched order line, in output order.
LINE_COLUMNS = [
    *step_names(CUSTOMER_SUMS + PRODUCT_SUMS + ORDER_SUMS),
    "order_ts",
    *step_names(CUSTOMER_DIFFS),
    "order_ts_custom1",
    *step_names(CUSTOMER_EXTREMES),
    "order_ts_month_only",
    "order_ts_diff_month_only",
]

# Sequence columns used by the default features, grouped by category.
COLUMN_GROUPS = {
    "customer_sums": step_names(CUSTOMER_SUMS),
    "product_sums": ["cumsum_total_by_prod_id"],
    "order_sums": step_names(ORDER_SUMS),
    "changes": ["order_ts_diff", "quantity_diff", "total_diff"],
    "id_steps": ["order_ts_custom1", "order_ts_diff_month_only"],
    "extremes": step_names(CUSTOMER_EXTREMES),
}


def build_standard_stats_spec(*columns: str) -> Spec:
    """Build an aggregation spec with the nine standard statistics for each column."""
    return dict.fromkeys(columns, SUMMARY_STATISTICS)


DISTINCT_PURCHASES: Spec = {"order_id": ("nunique",), "product_id": ("nunique",)}

DEFAULT_SPEC: Spec = {
    **build_standard_stats_spec(*LINE_MEASURES),
    **build_standard_stats_spec(
        *COLUMN_GROUPS["customer_sums"],
        *COLUMN_GROUPS["product_sums"],
        *COLUMN_GROUPS["order_sums"],
    ),
    **DISTINCT_PURCHASES,
    "order_ts": ("first", "last"),
    **build_standard_stats_spec(
        *COLUMN_GROUPS["changes"],
        *COLUMN_GROUPS["id_steps"],
        *COLUMN_GROUPS["extremes"],
    ),
}

EXTRA_SPEC: Spec = {
    **build_standard_stats_spec(
        "cumsum_quantity_by_prod_id", "cumsum_price_by_prod_id", "price_diff"
    ),
    "order_ts_month_only": ("first", "last"),
}

FEATURES = output_names(DEFAULT_SPEC)
