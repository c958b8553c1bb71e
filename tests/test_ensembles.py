import numpy as np
import pytest
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from spendcast.operators.lookups import collect_distinct_values
from spendcast.queries import runs
from tests.builders import rows_of

LABELLED_SCHEMA = "run_id bigint, customer_id bigint, label int, probability double"
TENTHS = st.integers(-10, 10).map(lambda tenths: tenths / 10)
RESIDUALS = arrays(
    float, st.tuples(st.integers(1, 9), st.integers(1, 7)), elements=TENTHS
)


def test_blend_is_no_worse_than_any_individual_run(spark, data_root):
    weights = runs.fit_blend_weights(spark, str(data_root / "sf0.01")).toPandas()
    assert weights["weight"].sum() == pytest.approx(1)
    assert (weights["blend_error"] <= weights["solo_error"]).all()


def test_collect_distinct_values_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3"):
        collect_distinct_values(spark.range(4), "id", most=3)
