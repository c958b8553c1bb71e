import csv
import io
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendcast.plans.ingest import ingest_exports, score_exports
from spendcast.sources.load_tables import LoadTable
from spendcast.sources.order_exports import (
    ORDER_RECORD_SCHEMA,
    select_valid_records,
    parse_export_lines,
    read_export_lines,
)
from spendcast.sources.tables import create_small_table
from spendcast.sources.workspace import (
    CHECKPOINT_SETTING,
    shared_folder,
    temporary_table,
)
from tests.builders import rows_of

# Synthetic field values built from characters that commonly break CSV parsers.
FIELD_TEXT = st.text("\"', \\#\t\r\n\0\ufeff\uffffaé🎁", max_size=6)


def as_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(st.tuples(FIELD_TEXT, FIELD_TEXT, FIELD_TEXT), min_size=60, max_size=60)
)
def test_csv_round_trip_preserves_text_fields(spark, text_rows):
    text_rows = [*text_rows, ("long", "quotes", 'x"' * 20_000), ("\r", "\uffff", '"\0')]
    lines = [
        (index, as_csv_line([*fields, 1, "2011-01-02 03:04:05", 2, 3, 4], quoting))
        for index, fields in enumerate(text_rows)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    parsed_df = select_valid_records(
        parse_export_lines(
            create_small_table(spark, lines, "place int, raw_line string")
        )
    )
    expected = [
        (index, *(text or None for text in text_rows[index])) for index, _ in lines
    ]
    assert (
        rows_of(parsed_df, "place", "order_id", "product_id", "description") == expected
    )


@pytest.fixture
def exports(tmp_path):
    # Two synthetic exports; b.csv contains a deliberately truncated record.
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    header = ",".join(ORDER_RECORD_SCHEMA)
    (export_dir / "b.csv").write_text(
        f'{header}\r\nB1,P,"cut\r\nB2,P,,1,2011-11-03 10:00:00,150,7,150\r\n'
    )
    (export_dir / "a.csv").write_text(
        f"{header}\nA1,P,mug,1,2011-10-03 10:00:00,2.5,7,2.5\n\n"
    )
    return str(export_dir)


def test_ingest_numbers_lines_in_file_order_and_is_idempotent(spark, exports, tmp_path):
    lines_df = read_export_lines(spark, exports)
    for _ in range(2):
        orders_df, quarantine_df = ingest_exports(lines_df, str(tmp_path / "out"))
    assert rows_of(orders_df, "line_id", "file_name", "order_id") == [
        (2, "a.csv", "A1"),
        (6, "b.csv", "B2"),
    ]
    assert rows_of(quarantine_df) == [(5, "b.csv", 'B1,P,"cut', "shape")]


def test_score_exports_reports_bad_record_count(spark, exports, tmp_path):
    scores_df, bad_record_count = score_exports(
        read_export_lines(spark, exports), str(tmp_path / "out")
    )
    assert rows_of(scores_df) == [(7, 150, 0.5)]
    assert bad_record_count == 1


def test_reads_latest_record_per_key_before_and_after_snapshot(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), ("key",), snapshot_every=2)
    for load_id in range(5):
        assert table.write(
            load_id,
            create_small_table(
                spark, [("shared", load_id), (f"own{load_id}", 0)], "key string, x int"
            ),
        )
    assert not table.write(
        3, create_small_table(spark, [("shared", -1)], "key string, x int")
    )

    assert list(tmp_path.glob("snapshot-*"))
    assert rows_of(table.read()) == [
        *((f"own{load_id}", 0, load_id) for load_id in range(5)),
        ("shared", 4, 4),
    ]
    assert rows_of(table.read_before(2)) == [("own0", 0), ("own1", 0), ("shared", 1)]
    assert table.read_before(0) is None


def test_key_lookup_reads_only_matching_partition_and_latest_loads(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), bucket_by=("id",), snapshot_every=14)
    for load_id in range(30):
        table.write(load_id, spark.range(20, numPartitions=1))
    key_df = spark.range(1).select(F.lit(7).alias("id"))
    (snapshot_dir,) = tmp_path.glob("snapshot-000000000028-*")
    (key_bucket,) = {
        row[0]
        for row in spark.read.parquet(str(snapshot_dir))
        .filter("id = 7")
        .select("key_bucket")
        .collect()
    }

    # Corrupt the files that should be pruned so that reading any of them fails. Keep the first for schema inference.
    candidate_files = (
        sorted(snapshot_dir.glob("*/*.parquet"), key=str)[1:]
        + sorted(tmp_path.glob("load-*/*.parquet"))[:-1]
    )
    for path in (
        path
        for path in candidate_files
        if path.parent.name != f"key_bucket={key_bucket}"
    ):
        path.write_bytes(b"not parquet")
    assert rows_of(table.read(key_df)) == [(7, load_id) for load_id in range(30)]


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path))
    table.write(1, spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.write(2, spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()))
    assert rows_of(table.read()) == [(0, 1), (1, 1)]
    assert table.write(2, spark.range(5, 6))
    assert rows_of(table.read()) == [(0, 1), (1, 1), (5, 2)]


def test_temporary_table_is_removed_after_use(spark):
    with temporary_table(spark.range(3), "ids") as temp_df:
        table_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_df.count() == 3
    assert not table_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={CHECKPOINT_SETTING: "/shared"}, sparkContext=cluster_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
