import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.models import histograms
from spendcast.models.base import run_concurrently, cores_per_fit
from spendcast.models.boosting import BoostedModel, BoostedTrees
from tests.builders import rows_of
from tests.test_models import compute_auc, planted


@pytest.fixture(scope="module")
def train(spark):
    return planted(spark, 9_000, seed=1)


def predict_probabilities(model, df):
    return [
        probability
        for _, probability in rows_of(model.score(df), "customer_id", "probability")
    ]


def test_trees_match_mllib_without_subsampling(train, monkeypatch):
    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", histograms.TREES_PER_CACHE)
    quantized_df = train.withColumn(
        "features", F.transform("features", lambda x: F.round(3 * F.log1p(x)))
    )
    estimator = BoostedTrees(rounds=6, max_depth=3, row_share=1.0, feature_share=1)
    expected = estimator._grow(quantized_df, estimator.rounds)
    monkeypatch.delattr(BoostedTrees, "_grow")
    model = estimator.fit(quantized_df)
    np.testing.assert_allclose(
        predict_probabilities(model, quantized_df),
        predict_probabilities(expected, quantized_df),
        atol=1e-5,
    )
    assert model.gain_shares() == pytest.approx(expected.gain_shares(), abs=1e-4)


def test_early_stopping_grows_each_tree_once_on_large_table(
    spark, train, monkeypatch, tmp_path
):
    rounds = []
    original_grow_tree = histograms._grow_tree

    def spy_grow_tree(blocks, recent_trees, round_no, *args):
        rounds.append(round_no)
        return original_grow_tree(blocks, recent_trees, round_no, *args)

    monkeypatch.setattr(histograms, "_grow_tree", spy_grow_tree)
    validation_df = planted(spark, 400, seed=2)
    result = BoostedTrees(rounds=9, patience=4, max_depth=1).fit_until_stalled(
        train, validation_df
    )
    assert rounds == list(range(1, 10))
    result.model.save(str(tmp_path / "model"))
    assert compute_auc(
        BoostedModel.load(str(tmp_path / "model")).score(validation_df)
    ) == pytest.approx(max(result.valid_auc))


@pytest.mark.parametrize("sign", [-1, 1])
def test_partition_histograms_pack_one_long_per_used_bin_without_overflow(sign):
    block_rows = histograms.BLOCK_ROWS
    num_blocks = histograms.BLOCKS_PER_TALLY + 1
    row_arrays = (
        np.full(block_rows, sign, np.int8),
        np.arange(block_rows, dtype=np.uint64),
        np.full(block_rows, -50.0 * sign),
    )
    block = histograms.Block(np.ones((2, block_rows), np.uint8), *row_arrays)
    root = ([], np.zeros(1))
    partial_histograms = list(
        histograms._tallies([block] * num_blocks, (), root, [0], 2, [0, 2, 5], 1.0)
    )
    assert [histogram.nbytes for histogram in partial_histograms] == [40, 40]
    bin_counts = block_rows * num_blocks * np.array([0, 1, 0, 1, 1])
    np.testing.assert_array_equal(
        histograms._sum_histograms(partial_histograms),
        [[bin_counts, 4 * sign * bin_counts]],
    )


def test_worker_freezes_gc_only_on_first_call():
    allocated_before = []
    try:
        assert list(histograms._run_with_gc_freeze(iter, [1])) == [1]
        allocated_after = []
        histograms._run_with_gc_freeze(iter, [])
        tracked_ids = set(map(id, gc.get_objects()))
        assert (
            id(allocated_after) in tracked_ids
            and id(allocated_before) not in tracked_ids
        )
    finally:
        gc.unfreeze()


def test_fit_partitions_rows_evenly_across_cores_without_changing_trees(
    train, monkeypatch
):
    monkeypatch.setattr(histograms, "MIN_PARTITION_ROWS", 1_000)
    estimator = BoostedTrees(rounds=2, max_depth=2)
    single_core, multi_core = (
        histograms.bin_rows(train, 9_000, estimator.bins, estimator.seed, cores)
        for cores in (1, 3)
    )
    assert multi_core.blocks.map(
        lambda block: len(block.signs)
    ).collect() == pytest.approx([3_000] * 3, rel=0.1)
    expected = estimator.fit(train, binned=single_core)._trees
    assert estimator.fit(train, binned=multi_core)._trees == expected
    monkeypatch.setattr(histograms, "FAN_IN", 2)
    assert estimator.fit(train, binned=multi_core)._trees == expected


def test_concurrent_fits_share_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        run_concurrently(spark, lambda _: cores_per_fit(spark), range(2))
        == [max(1, cores // 2)] * 2
    )
    assert cores_per_fit(spark) == cores
