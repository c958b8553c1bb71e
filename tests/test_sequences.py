import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendcast.features.snapshots import enrich_lines
from spendcast.operators.blocks import BLOCK, sample_blocks
from spendcast.operators.lookups import salted_join
from spendcast.operators.sequences import (
    OPERATIONS,
    Step,
    compute_sequence_state,
    with_row_number,
    with_sequences,
)
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of
from tests.compare import assert_same_table

STEPS = [Step(operation, ("key",), "value", operation) for operation in OPERATIONS]
KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "a", "a", "A", ""]), st.none() | st.integers(-9, 9)
    ),
    min_size=8,
    max_size=40,
)


def reference_step_columns(rows):
    """Compute the expected output of STEPS in pure Python."""
    expected = []
    for position, (key, value) in enumerate(rows):
        preceding = [
            other_value
            for other_key, other_value in rows[:position]
            if other_key == key
        ]
        if key is None or value is None:
            expected.append((position, None, None, None, None))
            continue
        non_null = [x for x in [*preceding, value] if x is not None]
        diff = (
            value - preceding[-1] if preceding and preceding[-1] is not None else None
        )
        expected.append((position, sum(non_null), max(non_null), min(non_null), diff))
    return expected


def create_skewed_table(spark, num_rows=300_000):
    """Create a DataFrame where a third of the rows have key 0, a sixth have a null key, and the rest have rare keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 6 != 1, F.col("id") % 5_000 + 1
    )
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.usefixtures("either_route")
@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(rows=KEYED_VALUES, cut=st.integers(0, 8))
def test_full_and_incremental_sequences_match_reference(spark, rows, cut):
    indexed_rows = [(position, *row) for position, row in enumerate(rows)]
    df = create_small_table(spark, indexed_rows, "position int, key string, value int")
    history_df = df.where(F.col("position") < cut)
    new_df = df.where(F.col("position") >= cut).repartition(3)
    state = {("key",): compute_sequence_state(history_df, STEPS, ["position"])}
    expected = reference_step_columns(rows)
    assert (
        rows_of(with_sequences(df, STEPS, ["position"]), "position", *OPERATIONS)
        == expected
    )
    assert (
        rows_of(
            with_sequences(new_df, STEPS, ["position"], state), "position", *OPERATIONS
        )
        == expected[cut:]
    )


@pytest.mark.usefixtures("either_route")
def test_enrich_lines_computes_sequence_columns(ledger):
    enriched = enrich_lines(ledger).orderBy("row_seq").toArrow().to_pydict()
    null = None
    assert enriched["cumsum_total_by_cust_id"] == [
        100,
        200,
        50,
        200,
        400,
        700,
        150,
        150,
        550,
        550,
        900,
        950,
    ]
    assert enriched["cumsum_total_by_prod_id"] == [
        100,
        100,
        150,
        350,
        550,
        400,
        500,
        650,
        900,
        1300,
        2200,
        2600,
    ]
    assert enriched["cumsum_total_by_order_id"] == [
        100,
        200,
        50,
        200,
        200,
        300,
        -50,
        150,
        500,
        400,
        900,
        400,
    ]
    assert enriched["order_ts_diff"] == [
        null,
        0,
        null,
        null,
        4888799,
        1,
        5695200,
        null,
        7016400,
        1022400,
        null,
        838800,
    ]
    assert enriched["total_diff"] == [
        null,
        0,
        null,
        null,
        100,
        100,
        -250,
        null,
        450,
        250,
        null,
        -100,
    ]
    assert enriched["order_ts_custom1"] == [null, 0, 3, *[null] * 9]
    assert enriched["order_ts_custom2"] == [
        100,
        100,
        50,
        200,
        200,
        300,
        200,
        150,
        500,
        400,
        900,
        500,
    ]
    assert enriched["order_ts_custom3"] == [
        100,
        100,
        50,
        200,
        100,
        100,
        -50,
        150,
        50,
        150,
        900,
        50,
    ]
    assert enriched["order_ts_diff_month_only"] == [
        null,
        0,
        3,
        -2,
        null,
        0,
        null,
        null,
        null,
        null,
        2,
        null,
    ]


def test_salting_splits_hot_and_null_keys_but_not_rare_keys(spark):
    df = create_skewed_table(spark)
    salted = sample_blocks(df, ["id"], [("key",)]).salted(df, ("key",))
    group_sizes = salted.groupBy("key", BLOCK).count().toPandas()
    assert group_sizes["count"].max() <= 65_536
    assert (group_sizes["key"] == 0).sum() >= 4
    assert set(group_sizes.loc[group_sizes["key"] > 0, BLOCK]) == {0}


@pytest.mark.parametrize("rows", [300_000, 310_000, 320_000])
def test_block_sizes_are_balanced_at_high_block_counts(spark, configure, rows):
    configure("spark.sql.shuffle.partitions", 128)
    df = spark.range(rows, numPartitions=rows // 10_000)
    blocks = sample_blocks(df, ["id"])
    assert blocks.count == 512
    assert (
        blocks.numbered(df).groupBy(BLOCK).count().agg(F.max("count")).first()[0]
        < 2.5 * rows / blocks.count
    )


def test_row_numbers_are_contiguous_across_blocks(spark):
    numbered = with_row_number(
        create_skewed_table(spark).withColumn("backward", -F.col("id")),
        "position",
        ["backward"],
    )
    assert numbered.where(F.col("position") != 300_000 - F.col("id")).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_skewed_table(spark)
    lookup_df = spark.range(0, 5_000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert_same_table(
        salted_join(df, lookup_df, ["key"], how).toArrow(),
        df.join(lookup_df, "key", how).toArrow(),
    )


def test_invalid_steps_raise_value_error(ledger):
    with pytest.raises(ValueError, match="unknown operation"):
        Step("x", ("customer_id",), "total", "product")
    with pytest.raises(ValueError, match="needs a name"):
        with_sequences(
            ledger, [Step("total", ("customer_id",), "total", "sum")], ["row_seq"]
        )
