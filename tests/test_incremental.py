"""Test that streaming jobs and incremental tables produce the same results after a failure or a replayed batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spendcast.features.catalog import PRODUCT_SUMS
from spendcast.operators.labels import baseline_scores
from spendcast.operators.sequences import with_sequences
from spendcast.plans.refresh import EnrichedLog, LabelStore, ProfileStore
from spendcast.sources.load_tables import LOAD_COLUMN, LoadTable
from spendcast.sources.order_exports import ORDER_RECORD_SCHEMA
from spendcast.sources.tables import create_small_table
from spendcast.streaming.ingest import ExportIngest, watch_exports
from spendcast.streaming.monitor import ScoreMonitor
from spendcast.streaming.sequences import CustomerSequences, ThresholdCrossings
from spendcast.streaming.spend import BaselineScores, MonthClose
from tests.builders import make_purchases, rows_of


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a function that injects a one-time failure right after the job's next table write."""
    original_write = LoadTable.write

    def write_then_fail(table, load, rows):
        monkeypatch.setattr(LoadTable, "write", original_write)
        original_write(table, load, rows)
        raise InterruptedError("stopped by the test")

    return lambda: monkeypatch.setattr(LoadTable, "write", write_then_fail)


@pytest.fixture
def feed(spark, tmp_path, stop_after_next_write):
    """Return a function that streams batches to a job, forcing a failure and restart during the second batch."""

    def run_batches(job, *batches):
        input_dir = str(tmp_path / "inbox")
        for batch_index, batch in enumerate(batches):
            batch.write.mode("append").parquet(input_dir)
            stream = spark.readStream.schema(batch.schema).parquet(input_dir)
            if batch_index == 1:
                stop_after_next_write()
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    run_to_completion(job, stream)
            run_to_completion(job, stream)
        return job.read()

    return run_batches


def run_to_completion(job, stream):
    for query in reversed(job.start(stream)):
        query.awaitTermination()


def split_into_batches(lines):
    return [
        lines.filter(F.col("row_seq").between(start, start + 3)) for start in (1, 5, 9)
    ]


def get_file_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


def test_baseline_scores_are_independent_of_batch_order(spark, ledger, feed, tmp_path):
    scores = feed(
        BaselineScores(spark, str(tmp_path / "job")),
        *reversed(split_into_batches(ledger)),
    )
    assert rows_of(scores) == rows_of(
        baseline_scores(ledger, "2011-12"), *scores.columns
    )


def test_sequence_state_persists_across_batches_and_restarts(
    spark, ledger, feed, tmp_path
):
    enriched = feed(
        CustomerSequences(spark, str(tmp_path / "job")), *split_into_batches(ledger)
    )
    totals = [total for _, total in rows_of(enriched, "row_seq", "running_total")]
    assert totals == [100, 200, 50, 200, 400, 700, 150, 150, 550, 550, 900, 950]


def test_alert_fires_once_when_threshold_is_crossed_again_after_refund(
    spark, feed, tmp_path
):
    alerts = feed(
        ThresholdCrossings(spark, str(tmp_path / "job")),
        make_purchases(spark, (1, "2011-11-01", 300), (1, "2011-10-01", 200)),
        make_purchases(
            spark, (1, "2011-11-02", 1), (1, "2011-11-03", -100), first_seq=3
        ),
        make_purchases(
            spark, (1, "2011-11-04", 500), (1, "2011-10-02", 200), first_seq=5
        ),
    )
    assert rows_of(alerts, "year_month", "row_seq", "running_total") == [
        ("2011-10", 6, 400),
        ("2011-11", 3, 301),
    ]


def test_line_loaded_at_month_close_cutoff_is_routed_to_late_lines(
    spark, feed, tmp_path
):
    def make_batch(loaded_at, total, seq):
        line = make_purchases(spark, (1, "2011-10-31", total), first_seq=seq)
        return line.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))

    job = MonthClose(spark, str(tmp_path / "job"))
    monthly_totals = feed(
        job,
        make_batch("2011-11-03 23:59:59", 300, 1),
        make_batch("2011-11-04 00:00:00", 5, 2),
    )
    assert rows_of(monthly_totals) == [(1, "2011-10", 300, 1, 5, 0, 1)]
    assert rows_of(job.late_lines(), "row_seq") == [(2,)]


def test_score_monitor_deduplicates_predictions_across_batches(spark, feed, tmp_path):
    labels = create_small_table(
        spark, [(1, 1), (2, 0)], "customer_id bigint, label int"
    )
    batches = [
        [(7, 1, 0.9), (7, 3, 0.9)],
        [(7, 1, 0.9), (7, 2, 0.5), (7, 2, 0.5)],
        [(7, 2, 0.5), (7, 3, 0.9)],
    ]
    batch_dfs = (
        create_small_table(
            spark, rows, "run_id bigint, customer_id bigint, probability double"
        )
        for rows in batches
    )
    assert rows_of(
        feed(ScoreMonitor(spark, str(tmp_path / "job"), labels), *batch_dfs)
    ) == [(7, 1, 1, 0, 0, 1, 1, 1, 1)]


def test_new_exports_are_ingested_exactly_once(spark, tmp_path, stop_after_next_write):
    # Synthetic exports, each with one valid record and one intentionally malformed record.
    export = f"{','.join(ORDER_RECORD_SCHEMA)}\nA1,P,mug,1,2011-10-03 10:00:00,2.5,7,2.5\nA2,P\n"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ExportIngest(spark, str(tmp_path / "job"))
    stream = watch_exports(spark, str(input_dir))

    (input_dir / "a.csv").write_text(export)
    stop_after_next_write()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_to_completion(job, stream)
    (input_dir / "b.csv").write_text(export)
    run_to_completion(job, stream)

    assert rows_of(job.read()) == [("a.csv", 1, 1, 1, 2.5), ("b.csv", 1, 1, 1, 2.5)]
    assert rows_of(job.orders(), "file_name", "order_id") == [
        ("a.csv", "A1"),
        ("b.csv", "A1"),
    ]
    assert rows_of(job.quarantine()) == [
        ("a.csv", "A2,P", "shape"),
        ("b.csv", "A2,P", "shape"),
    ]


def test_label_store_backfills_late_data_atomically_and_idempotently(
    spark, tmp_path, stop_after_next_write
):
    store = LabelStore(spark, str(tmp_path), ["2011-10", "2011-11"])
    store.apply(
        1,
        make_purchases(
            spark, (1, "2011-10-05", 400), (2, "2011-09-05", 1), (2, "2011-11-05", 300)
        ),
    )
    rows_before = rows_of(store.read())
    second_batch = make_purchases(
        spark,
        (1, "2011-09-30", 1),
        (2, "2011-11-06", 1),
        (2, "2011-10-01", 9),
        (2, "2011-10-02", -9),
    )

    stop_after_next_write()
    with pytest.raises(InterruptedError):
        store.apply(2, second_batch)
    assert rows_of(store.read()) == rows_before
    with pytest.raises(ValueError, match="load 2 was stopped halfway"):
        store.apply(3, second_batch)

    store.apply(2, second_batch)
    assert rows_of(store.read()) == [
        (1, "2011-10", 400, 1, "inserted"),
        (1, "2011-11", 0, 0, "unchanged"),
        (2, "2011-10", 0, 0, "unchanged"),
        (2, "2011-11", 301, 1, "updated"),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    store.apply(2, second_batch)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_profile_store_recomputes_only_customers_in_load(spark, tmp_path):
    store = ProfileStore(
        spark, str(tmp_path), {"total": ["median"], "product_id": ["nunique"]}
    )
    store.apply(1, make_purchases(spark, (1, None, 1), (1, None, 2), (2, None, 5)))
    for _ in range(2):
        store.apply(
            2, make_purchases(spark, (1, None, 90), (3, None, None), (None, None, 4))
        )
    assert rows_of(store.read()) == [
        (1, 2, 1, "updated"),
        (2, 5, 1, "unchanged"),
        (3, None, 1, "inserted"),
    ]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/profiles/load-*2-*"), "customer_id"
    ) == [(1,), (3,)]


def test_incremental_loads_match_full_recompute_without_rewriting_files(
    spark, ledger, tmp_path
):
    log = EnrichedLog(spark, str(tmp_path), PRODUCT_SUMS)
    first_batch, second_batch, third_batch = split_into_batches(ledger)
    log.apply(10, first_batch)
    mtimes_before = get_file_mtimes(tmp_path)
    for load_id, lines in [
        (20, second_batch),
        (20, second_batch),
        (30, third_batch),
        (10, first_batch),
    ]:
        log.apply(load_id, lines)

    assert rows_of(log.read().drop(LOAD_COLUMN)) == rows_of(
        with_sequences(ledger, PRODUCT_SUMS, ["row_seq"])
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="comes too late"):
        log.apply(25, third_batch)
