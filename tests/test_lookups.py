import pytest
from pyspark.sql import functions as F

from spendcast.operators import lookups
from spendcast.operators.lookups import prepare_lookup, salted_join
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join_when_key_types_differ(spark, how):
    skewed_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 4 > 0 THEN 7 WHEN id % 8 > 0 THEN id % 3 END AS key"
    )
    lookup = create_small_table(
        spark, [(7, "hot"), (1, "cold"), (None, "none")], "key int, name string"
    )
    salted = salted_join(skewed_df, lookup, ["key"], how)
    unsalted = skewed_df.join(lookup, "key", how)
    assert salted.dtypes == unsalted.dtypes
    assert rows_of(salted.groupBy(salted.columns).count()) == rows_of(
        unsalted.groupBy(unsalted.columns).count()
    )


@pytest.mark.parametrize("bound", [2, 100])
def test_lookup_evaluates_input_once(spark, monkeypatch, bound):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", bound)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: call_count.add(1) or key, "long")
    lookup = prepare_lookup(
        spark.range(10).select(counting_udf("id").alias("id")), "counted"
    )
    assert lookup.is_small == (bound == 100)
    assert lookup.join_to(spark.range(20), ["id"]).count() == call_count.value == 10
