from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from spendcast.cli import main
from spendcast.features.catalog import build_standard_stats_spec
from spendcast.features.snapshots import FeatureSet
from spendcast.operators.labels import build_label_table
from spendcast.plans.ensemble import blend_files
from spendcast.plans.evaluation import evaluate_folders
from spendcast.queries.runs import soft_ensemble
from spendcast.sources.tables import create_small_table
from tests.builders import rows_of, make_steady_spend_log

CUSTOMERS = 300
TEMPLATE_IDS = [None, 9_999, 5, *range(CUSTOMERS, 0, -1)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    make_steady_spend_log(spark, CUSTOMERS).write.parquet(str(data_dir / "log"))
    template = create_small_table(
        spark, enumerate(TEMPLATE_IDS), "row_no bigint, customer_id bigint"
    )
    template.selectExpr("*", "concat('note ', row_no) AS `desk.note`").write.parquet(
        str(data_dir / "template")
    )
    return data_dir


def read_parts(output_dir: Path) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(output_dir.glob("part-*.csv"))), ignore_index=True
    )


FEATURES_WITH_TEXT = FeatureSet(
    {"product_id": ["last"], **build_standard_stats_spec("total")}
)


def test_blend_files_preserves_template_text_and_handles_extreme_weights(
    spark, tmp_path
):
    notes = [" spaced ", 'a "quote", a comma', "two\nlines\r\nor three", "e\u0301\\"]
    template = pd.DataFrame(
        {"note": notes, "probability": 0, "customer_id": [3, 2, 1, 3]}
    )
    template.to_csv(tmp_path / "template.csv", index=False)
    (tmp_path / "a.csv").write_text("customer_id,probability\n1,0.25\n2,NaN\n")
    (tmp_path / "b.csv").write_text("probability,customer_id\n0.5,2\n1,1\n")
    weights = {f"{tmp_path}/a.csv": 1e300, f"{tmp_path}/b.csv": 1e-300}
    submission = blend_files(
        spark, weights, f"{tmp_path}/template.csv", f"{tmp_path}/out"
    )
    assert rows_of(submission) == list(
        zip([1, 2, 3, 4], notes, [None, 0.5, 0.25, None], [3, 2, 1, 3])
    )

    (tmp_path / "c.csv").write_text("customer_id,score\n1,0.5\n")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) probability"):
        main(
            f"blend --run {tmp_path}/c.csv 1 --template {tmp_path}/template.csv --output {tmp_path}/out".split()
        )


def test_soft_ensemble_overwrites_existing_submission_in_output_dir(
    spark, data_root, tmp_path
):
    for scale in ("sf0.01", "sf0.001"):
        soft_ensemble(spark, str(data_root / scale), str(tmp_path / "new"))
    template = pd.read_parquet(data_root / "sf0.001" / "score_template.parquet")
    assert list(read_parts(tmp_path / "new" / "submission")["row_no"]) == sorted(
        template["row_no"]
    )


def test_cli_forecasts_and_evaluates_csv_files(ledger, tmp_path, capsys):
    ledger.orderBy("row_seq").drop("row_seq").toPandas().to_csv(
        tmp_path / "log.csv", index=False
    )
    (tmp_path / "template.csv").write_text(
        "customer_id,probability\n4,0\n3,0\n2,0\n1,0\n"
    )
    (tmp_path / "labels.csv").write_text("label,customer_id\n0,1\n0,2\n0,3\n1,4\n")
    main(
        f"forecast --log {tmp_path}/log.csv --template {tmp_path}/template.csv --output {tmp_path}/new/out".split()
    )
    main(
        f"evaluate --labels {tmp_path}/labels.csv --predictions {tmp_path}/new/out/submission".split()
    )

    assert read_parts(tmp_path / "new/out/submission").values.tolist() == [
        [1, 4, 1],
        [2, 3, 0],
        [3, 2, 0],
        [4, 1, 1],
    ]
    assert f"run 0: AUC {2.5 / 3} over 4 customers" in capsys.readouterr().out


def test_cli_runs_query(spark, data_root, tmp_path):
    main(
        [
            "query",
            "spend_labels",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "labels"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "labels")).columns == [
        "customer_id",
        "year_month",
        "total",
        "label",
    ]


def evaluate_csv_texts(spark, data_dir, labels, **predictions):
    (data_dir / "labels.csv").write_text(labels)
    for name, text in predictions.items():
        (data_dir / "predictions" / name).mkdir(parents=True)
        (data_dir / "predictions" / name / "scores.csv").write_text(text)
    return rows_of(
        evaluate_folders(
            spark, str(data_dir / "labels.csv"), str(data_dir / "predictions")
        )
    )


def test_run_ids_are_inferred_from_partition_directories(spark, tmp_path):
    runs = {
        "run_id=1": "probability,customer_id\n0.9,2\n0.1,1\n",
        "run_id=2": "probability,customer_id\n,2\n7,1\n",
    }
    report = evaluate_csv_texts(
        spark, tmp_path, "customer_id,label\n1,0\n2,1\n", **runs
    )
    assert report == [(1, 2, 1, 0, 1), (2, 0, 0, 2, None)]


def test_files_without_customer_ids_are_joined_by_row_position(spark, tmp_path):
    predictions = {".": "probability\n0.2\n0.1\n0.9\n"}
    assert evaluate_csv_texts(spark, tmp_path, "label\n0\n1\n1\n", **predictions) == [
        (0, 3, 2, 0, 0.5)
    ]


@pytest.mark.parametrize(
    ("labels", "predictions", "message"),
    [
        (
            "customer_id,outcome\n1,0\n",
            "customer_id,probability\n1,0.5\n",
            r"lacks the column\(s\) label",
        ),
        (
            "customer_id,label\n1,0\n",
            "customer_id,score\n1,0.5\n",
            r"lacks the column\(s\) probability",
        ),
        ("label\n0\n1\n", "probability\n0.5\n", "equally many rows"),
    ],
)
def test_evaluation_rejects_invalid_files(
    spark, tmp_path, labels, predictions, message
):
    with pytest.raises(ValueError, match=message):
        evaluate_csv_texts(spark, tmp_path, labels, **{".": predictions})
