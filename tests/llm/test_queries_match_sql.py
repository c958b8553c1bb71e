import pytest

from spendcast.llm import queries, queries_sql
from tests.compare import assert_same_table, open_tables


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near_duplicate_components", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_table(
        query(spark, sample_dir).toArrow(),
        open_tables(sample_dir).sql(sql).to_arrow_table(),
    )
