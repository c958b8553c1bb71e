"""DuckDB reference SQL for the snapshot queries."""

from spendcast.features.catalog import DEFAULT_SPEC, EXTRA_SPEC, FEATURES
from spendcast.operators.profiles import Spec
from spendcast.queries.sequences_sql import LINE_COLUMNS
from spendcast.queries.shared_sql import TIMED_LINES, auc, labels, profile


def _features(
    first_month: str,
    last_month: str,
    spec: Spec = DEFAULT_SPEC,
    sequenced: str = "true",
) -> str:
    history = f"""(
        SELECT *, strftime(start, '%Y-%m') AS year_month
        FROM (SELECT * EXCLUDE (order_ts, order_ts_month_only), {LINE_COLUMNS} FROM {TIMED_LINES} WHERE {sequenced})
        JOIN generate_series(DATE '{first_month}-01', DATE '{last_month}-01', INTERVAL 1 MONTH) months(start) ON order_date < start
        WHERE customer_id IS NOT NULL
    )"""
    return f"({profile(history, 'customer_id, year_month', spec)})"


def _features_at(month: str, spec: Spec = DEFAULT_SPEC, sequenced: str = "true") -> str:
    return (
        f"SELECT * EXCLUDE (year_month) FROM {_features(month, month, spec, sequenced)}"
    )


def _snapshots(first_month: str, last_month: str) -> str:
    return f"""SELECT * EXCLUDE (total)
               FROM {labels(first_month, last_month)} JOIN {_features(first_month, last_month)} USING (customer_id, year_month)"""


def _unpivot_features(snapshots_sql: str) -> str:
    return f"(SELECT * FROM ({snapshots_sql}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(FEATURES)})))"


_BOTH_SNAPSHOTS = _snapshots("2011-11", "2011-12")

CUSTOMER_FEATURES = _features_at("2011-12")

LEAK_FREE_CUSTOMER_FEATURES = _features_at(
    "2011-11", sequenced="order_date < DATE '2011-11-01'"
)

EXTRA_SPEC_FEATURES = _features_at("2011-12", EXTRA_SPEC)

TRAIN_TEST_SNAPSHOTS = f"""
SELECT customer_id, year_month, label, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}
FROM ({_BOTH_SNAPSHOTS})
"""

FEATURE_VECTORS = f"""
SELECT customer_id, year_month, label, [{", ".join(FEATURES)}] AS features FROM ({TRAIN_TEST_SNAPSHOTS})
"""

SNAPSHOT_FEATURE_SUMMARY = f"""
SELECT year_month, feature, count(*) AS customers, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
FROM {_unpivot_features(_BOTH_SNAPSHOTS)}
GROUP BY ALL
"""

FEATURE_AUC_SCREEN = f"""
SELECT feature, auc FROM {auc(_unpivot_features(_snapshots("2011-11", "2011-11")), "feature", "round(coalesce(value, 0), 6)")}
"""
