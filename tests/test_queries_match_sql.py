"""Check that every query with a reference SQL definition matches DuckDB's result for that SQL."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from spendcast.queries.catalog import all_queries
from tests.compare import assert_same_table, open_tables
from tests.odd_tables import write_edge_case_tables


def _collect_definitions() -> list:
    cases = []
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            cases.append(pytest.param(query, sql, id=name))
    return cases


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture
def zone_with_daylight_saving(configure):
    configure("spark.sql.session.timeZone", "America/New_York")


@pytest.mark.parametrize(("query", "sql"), _collect_definitions())
def test_query_matches_sql_on_sample_tables(spark, data_root, query, sql):
    data_dir = data_root / "sf0.001"
    assert_same_table(
        query(spark, str(data_dir)).toArrow(),
        open_tables(data_dir).sql(sql).to_arrow_table(),
    )


@pytest.mark.usefixtures("split_groups", "zone_with_daylight_saving")
@pytest.mark.parametrize(("query", "sql"), _collect_definitions())
def test_query_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, odd_dir, query, sql
):
    assert_same_table(
        query(spark, str(odd_dir)).toArrow(),
        open_tables(odd_dir).sql(sql).to_arrow_table(),
    )
