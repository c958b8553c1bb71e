from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from spendcast.features import snapshots
from spendcast.operators.blocks import GROUP_ROWS_SETTING
from spendcast.session import build_session
from tests.builders import SAMPLE_ORDER_LINES, order_lines


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark session setting for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_groups(configure: Callable[[str, object], None]) -> None:
    """Lower the per-task row limit so that small inputs exercise the hot-key code paths."""
    configure(GROUP_ROWS_SETTING, 3)


@pytest.fixture(params=["whole", "split"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without group splitting."""
    if request.param == "split":
        request.getfixturevalue("split_groups")


@pytest.fixture(scope="session")
def ledger(spark: SparkSession) -> DataFrame:
    return order_lines(spark, SAMPLE_ORDER_LINES)


@pytest.fixture(scope="module")
def shared_features() -> Iterator[None]:
    """Memoize `customer_features` by order log, months and feature set across the tests in a module."""
    build_features = snapshots.customer_features
    cache = {}

    def get_cached_features(
        lines: DataFrame, months: list[str], features: snapshots.FeatureSet
    ) -> DataFrame:
        key = repr((lines.semanticHash(), list(months), features))
        if key not in cache:
            cache[key] = build_features(lines, months, features)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(snapshots, "customer_features", get_cached_features)
        yield
