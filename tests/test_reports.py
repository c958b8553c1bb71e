import pytest

from spendcast.features.reports import summarize_features
from spendcast.operators import profiles
from tests.builders import rows_of


@pytest.mark.usefixtures("either_route")
def test_feature_summary_skips_large_group_detection(spark, monkeypatch):
    monkeypatch.delattr(profiles, "_large_groups")
    df = spark.range(5).selectExpr(
        "'2011-11' AS year_month", "double(id * id) AS x", "double(NULL) AS gap"
    )
    assert rows_of(summarize_features(df, ["2011-11"], ["x", "gap"])) == [
        ("2011-11", "gap", 5, 5, None, None, None, None),
        ("2011-11", "x", 5, 0, 0, 16, 6, 4),
    ]
