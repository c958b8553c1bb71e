"""Histogram-based gradient boosting for large datasets, aggregated by Spark over blocks of binned features.

The algorithm matches MLlib's `GBTClassifier`, with one job per tree level. Unlike MLlib, tasks aggregate by column
instead of by row, only the smaller child of a split is aggregated, and training can resume after any tree.
Rows are sampled by a hash of their keys and all sums are exact, so the trees don't depend on the partitioning.
"""

from __future__ import annotations

import gc
import math
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, astuple
from functools import partial, reduce
from itertools import count, groupby, pairwise
from operator import iadd
from types import SimpleNamespace
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.models.trees import Node, SplitRules, Tree, leaves, add_tree_margins

if TYPE_CHECKING:
    from spendcast.models.boosting import BoostedTrees

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Depth is capped because all histograms for a level are held in memory at once.
MAX_DEPTH = 8

# With at least this many partitions, histograms are reduced on the executors before being collected.
FAN_IN = 16

MIN_PARTITION_ROWS = 32_768
MAX_PARTITION_ROWS = 2_097_152
TREES_PER_CACHE = 4
TREES_PER_CHECKPOINT = 100

# Up to this row count, the binned data is smaller than the histograms for one level.
SMALL_TABLE_ROWS = 8_192
TREES_PER_JOB = 16

# Targets lie in [-4, 4] and are quantized to multiples of `_UNIT`. For up to `BLOCKS_PER_TALLY` blocks, one int64 can
# then pack both the target sum (in the low `_UNIT_BITS` bits) and the row count (in the high bits).
BLOCK_ROWS = 2**16
BLOCKS_PER_TALLY = 32
_UNIT = 2.0**-16
_UNIT_BITS = 41

HistogramTask = Callable[[Iterable["Block"]], Iterator[np.ndarray]]


class Block(NamedTuple):
    """A batch of training rows: `bins` of shape (features, rows), labels as -1 or 1, key hashes and current margins."""

    bins: np.ndarray
    signs: np.ndarray
    hashes: np.ndarray
    margins: np.ndarray

    def after(self, trees: Sequence[SplitRules]) -> Block:
        """Return a copy of the block with the outputs of `trees` added to its margins."""
        return self._replace(margins=add_tree_margins(trees, self.bins, self.margins))


class BinnedRows(NamedTuple):
    """A binned dataset: its blocks, per-feature bin edges and row count. Fits that share it reuse its shuffle output."""

    blocks: RDD[Block]
    thresholds: Sequence[np.ndarray]
    rows: int

    def keep_features(self, indices: Sequence[int]) -> BinnedRows:
        """Select features by 0-based index. Equivalent to binning only those features."""
        blocks = self.blocks.map(
            lambda block: block._replace(bins=block.bins[list(indices)])
        )
        return BinnedRows(
            blocks, [self.thresholds[index] for index in indices], self.rows
        )


def bin_rows(
    train_df: DataFrame, rows: int, bins: int, seed: int, cores: int = 1
) -> BinnedRows:
    """Compute bin edges and bin `train_df`, given its row count (`rows`) and the `cores` dedicated to the fit."""
    if bins < 2:
        raise ValueError("trees need at least 2 bins")
    keys = [name for name in ("customer_id", "year_month") if name in train_df.columns]
    hashed_df = train_df.select(
        "features", "label", F.xxhash64(F.lit(seed), *keys).alias("hash")
    )
    thresholds = _compute_bin_edges(hashed_df, rows, bins)
    return BinnedRows(_blocks(hashed_df, rows, thresholds, cores), thresholds, rows)


def grow_trees(binned: BinnedRows, settings: BoostedTrees) -> Iterator[Tree]:
    """Yield one tree per boosting round. Closing the iterator unpersists the blocks cached by this fit."""
    if not all(
        0 < rate <= 1
        for rate in (settings.row_share, settings.feature_share, settings.learning_rate)
    ):
        raise ValueError("trees need shares and a learning rate above 0 and up to 1")
    shared_blocks, thresholds, row_count = binned
    blocks = shared_blocks.mapPartitions(iter).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    recent: tuple[SplitRules, ...] = ()
    try:
        if row_count <= SMALL_TABLE_ROWS:
            yield from _grow_in_single_task(blocks, thresholds, settings)
        for round_no in count(1):
            tree = _grow_tree(blocks, recent, round_no, thresholds, settings)
            recent += (tree.rules(),)
            yield tree
            if len(recent) == TREES_PER_CACHE:
                stale_blocks, blocks, recent = (
                    blocks,
                    blocks.map(partial(Block.after, trees=recent)),
                    (),
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                if round_no % TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                blocks.count()
                stale_blocks.unpersist()
    finally:
        blocks.unpersist()


def _grow_in_single_task(
    blocks: RDD[Block], thresholds: Sequence[np.ndarray], settings: BoostedTrees
) -> Iterator[Tree]:
    """Grow the same trees for a single-block table. With no histograms to merge, the task also selects the splits."""
    params = SimpleNamespace(**asdict(settings))

    def grow_batch(
        block: Block, first_round: int, margins: np.ndarray | None
    ) -> tuple[list[tuple], np.ndarray]:
        block, trees = block if margins is None else block._replace(margins=margins), []
        for round_no in range(
            first_round,
            min(first_round + TREES_PER_JOB, max(params.rounds, first_round) + 1),
        ):
            trees.append(
                _grow_level_wise(
                    lambda task, blk=block: _sum_histograms(task([blk])),
                    (),
                    round_no,
                    thresholds,
                    params,
                )
            )
            block = block.after([trees[-1].rules()])
        return [
            (list(map(astuple, tree.nodes)), tree.weight) for tree in trees
        ], block.margins

    margins, num_trees = None, 0
    while True:
        ((trees, margins),) = blocks.map(
            partial(grow_batch, first_round=num_trees + 1, margins=margins)
        ).collect()
        num_trees += len(trees)
        yield from (
            Tree([Node(*node) for node in nodes], weight) for nodes, weight in trees
        )


def _compute_bin_edges(hashed_df: DataFrame, rows: int, bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges as quantiles of a bounded sample, as MLlib does."""
    sample_df = hashed_df.filter(F.pmod("hash", F.lit(rows)) < max(bins**2, 10_000))

    def serialize_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = [column.tobytes() for column in _to_feature_major(batch)]
            yield pa.record_batch({"slot": np.arange(len(values)), "sampled": values})

    def compute_edges(chunks: Sequence[bytes]) -> np.ndarray:
        values, counts = np.unique(np.frombuffer(b"".join(chunks)), return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) <= bins:
            return midpoints
        quantile_indices = np.searchsorted(
            counts.cumsum(), counts.sum() * np.arange(1, bins) / bins
        )
        return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]

    chunks_df = sample_df.select("features").mapInArrow(
        serialize_columns, "slot bigint, sampled binary"
    )
    grouped_df = chunks_df.groupBy("slot").agg(F.collect_list("sampled"))
    return [
        edges for _, edges in sorted(grouped_df.rdd.mapValues(compute_edges).collect())
    ]


def _to_feature_major(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["features"].flatten().to_numpy(zero_copy_only=False)
    if (
        not np.isfinite(values).all()
        or len(batch["features"].value_lengths().unique()) > 1
    ):
        raise ValueError("every row needs the same number of finite features")
    return np.ascontiguousarray(values.reshape(len(batch), -1).T, dtype=float)


def _blocks(
    hashed_df: DataFrame, rows: int, thresholds: Sequence[np.ndarray], cores: int
) -> RDD[Block]:
    """Build the RDD of blocks, binning map-side so that only binned data is shuffled.

    Each partition emits full histograms regardless of its size, so the partition count scales with the square root of
    the row count. It is raised only to use idle `cores` or to respect `MAX_PARTITION_ROWS`. Each level waits for its
    largest partition, so rows are distributed evenly.
    """
    usable_cores = min(cores, FAN_IN - 1, rows // MIN_PARTITION_ROWS)
    num_partitions = math.ceil(
        max(math.sqrt(rows / BLOCK_ROWS), rows / MAX_PARTITION_ROWS, usable_cores)
    )
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            raw.slice(start, BLOCK_ROWS)
            for raw in batches
            for start in range(0, len(raw), BLOCK_ROWS)
        ):
            labels = batch["label"].to_numpy(zero_copy_only=False)
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("every label must be 0 or 1")
            bins = np.array(
                list(map(np.searchsorted, thresholds, _to_feature_major(batch))),
                bin_dtype,
            )
            arrays = bins, (2 * labels - 1).astype(np.int8), batch["hash"].to_numpy()
            partition_ids = (arrays[-1] % num_partitions).astype(np.int32)
            partition_rows = {
                pid: np.flatnonzero(partition_ids == pid)
                for pid in np.unique(partition_ids)
            }
            chunks = [
                [array.take(idx, axis=-1).tobytes() for idx in partition_rows.values()]
                for array in arrays
            ]
            yield pa.record_batch(
                [np.array(list(partition_rows)), *chunks],
                names=["target", "bins", "signs", "hashes"],
            )

    def assemble_blocks(
        chunks: Iterator[tuple[bytes, bytes, bytes]],
    ) -> Iterator[Block]:
        buffer: list[Block] = []
        for bins, signs, hashes in chunks:
            if sum(len(block.signs) for block in buffer) + len(signs) > BLOCK_ROWS:
                yield Block(*map(np.hstack, zip(*buffer, strict=True)))
                buffer = []
            row_arrays = (
                np.frombuffer(signs, np.int8),
                np.frombuffer(hashes, np.uint64),
                np.zeros(len(signs)),
            )
            buffer.append(
                Block(
                    np.frombuffer(bins, bin_dtype).reshape(-1, len(signs)), *row_arrays
                )
            )
        if buffer:
            yield Block(*map(np.hstack, zip(*buffer, strict=True)))

    chunks_df = hashed_df.mapInArrow(
        bin_batches, "target int, bins binary, signs binary, hashes binary"
    )
    return (
        chunks_df.repartitionById(num_partitions, "target")
        .drop("target")
        .rdd.mapPartitions(assemble_blocks)
    )


def _grow_tree(
    blocks: RDD[Block],
    recent: Sequence[SplitRules],
    round_no: int,
    thresholds: Sequence[np.ndarray],
    settings: BoostedTrees,
) -> Tree:
    """Grow one tree, running one Spark job per level."""
    reduce_depth = 1 + int(math.log(blocks.getNumPartitions(), FAN_IN))

    def aggregate(task: HistogramTask) -> np.ndarray:
        packed_rdd = blocks.mapPartitions(partial(_run_with_gc_freeze, task))
        return (
            _sum_histograms(packed_rdd.collect())
            if reduce_depth == 1
            else packed_rdd.map(_unpack_histograms).treeReduce(np.add, reduce_depth)
        )

    return _grow_level_wise(aggregate, recent, round_no, thresholds, settings)


def _run_with_gc_freeze(
    task: HistogramTask, blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Exempt already loaded objects from garbage collection, once per Python worker, then run the task.

    Workers run GC after every task, and traversing the imported libraries takes as long as a short task.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()
    return task(blocks)


def _grow_level_wise(
    aggregate: Callable[[HistogramTask], np.ndarray],
    recent: Sequence[SplitRules],
    round_no: int,
    thresholds: Sequence[np.ndarray],
    settings: BoostedTrees,
) -> Tree:
    """Grow a tree level by level, using histogram subtraction (parent minus sibling) for each larger child."""
    tree = Tree([Node()], 1.0 if round_no == 1 else settings.learning_rate)
    rng = np.random.default_rng([settings.seed % 2**64, round_no])
    num_features = len(thresholds)
    bins_per_feature = np.array([len(edges) + 1 for edges in thresholds])
    bounds = [0, *bins_per_feature.cumsum().tolist()]
    histogram_task = partial(
        _tallies,
        recent=recent,
        round_no=round_no,
        bounds=bounds,
        share=settings.row_share,
    )
    to_scan, to_derive = [0], []
    for _ in range(settings.max_depth):
        histograms = dict(
            zip(
                to_scan,
                aggregate(partial(histogram_task, tree=tree.rules(), nodes=to_scan)),
                strict=True,
            )
        )
        histograms |= {
            larger: parent - histograms[smaller]
            for larger, smaller, parent in to_derive
        }
        to_scan, to_derive = [], []
        for node_id, histogram in sorted(histograms.items()):
            node, feature_mask = tree.nodes[node_id], np.zeros(num_features, bool)
            node.rows, node.total = histogram[:, -1]
            feature_mask[
                rng.choice(
                    num_features,
                    math.ceil(num_features * settings.feature_share),
                    replace=False,
                )
            ] = True
            if node.rows < 2 * settings.min_leaf_rows:
                continue
            gains = _compute_split_gains(
                *histogram,
                feature_mask.repeat(bins_per_feature),
                node,
                settings.min_leaf_rows,
            )
            best_split = int(gains.argmax())
            if gains[best_split] > 0:
                node.feature, node.left = bisect_right(bounds, best_split) - 1, len(
                    tree.nodes
                )
                node.cut = best_split - bounds[node.feature]
                node.threshold, node.gain = (
                    thresholds[node.feature][node.cut],
                    gains[best_split],
                )
                left_count, left_sum = histogram[:, best_split]
                child_stats = (left_count, left_sum), (
                    node.rows - left_count,
                    node.total - left_sum,
                )
                tree.nodes.extend(
                    Node(*stats, depth=node.depth + 1) for stats in child_stats
                )
                smaller, larger = sorted(
                    (node.left, node.left + 1), key=lambda child: tree.nodes[child].rows
                )
                to_scan.append(smaller)
                to_derive.append((larger, smaller, histogram))
        if not to_scan:
            break
    return tree


def _compute_split_gains(
    left_count: np.ndarray,
    left_sum: np.ndarray,
    candidate_mask: np.ndarray,
    node: Node,
    min_leaf_rows: int,
) -> np.ndarray:
    """Return each split's variance reduction, or 0 if it is masked out or either child would have too few rows."""
    min_rows = max(min_leaf_rows, 1)
    gains = left_sum - left_count * node.value
    gains *= gains
    gains /= np.maximum(left_count * (node.rows - left_count), 1)
    gains *= (
        candidate_mask & (left_count >= min_rows) & (left_count <= node.rows - min_rows)
    )
    return gains


def _tallies(
    blocks: Iterable[Block],
    recent: Sequence[SplitRules],
    tree: SplitRules,
    nodes: Sequence[int],
    round_no: int,
    bounds: Sequence[int],
    share: float,
) -> Iterator[np.ndarray]:
    """Yield cumulative histograms, packing the sampled row count and target sum into one int64 per node and bin.

    Consecutive `bounds` delimit each feature's bins, and the cumulative sums restart at each feature. The first tree
    fits the labels; later trees fit the negative gradient of the log loss.
    """
    node_to_slot = np.full(len(tree[1]), -1)
    node_to_slot[nodes] = range(len(nodes))
    for _, block_group in groupby(
        enumerate(blocks), lambda item: item[0] // BLOCKS_PER_TALLY
    ):
        cells = np.zeros(len(nodes) * bounds[-1], np.int64)
        for _, block in block_group:
            slots = node_to_slot.take(leaves(tree, block.bins))
            row_idx = np.flatnonzero(slots >= 0)
            row_idx = row_idx[_draw_uniform(block.hashes[row_idx], round_no) < share]
            targets = block.signs[row_idx].astype(float)
            if round_no > 1:
                targets = 2 * (
                    targets
                    - np.tanh(
                        add_tree_margins(recent, block.bins, block.margins)[row_idx]
                    )
                )
            packed = np.rint(targets / _UNIT).astype(np.int64) + 2**_UNIT_BITS
            offsets = slots[row_idx] * bounds[-1]
            for start, column in zip(bounds[:-1], block.bins, strict=True):
                np.add.at(cells[start:], offsets + column.take(row_idx), packed)
        histograms = cells.reshape(len(nodes), -1)
        for start, end in pairwise(bounds):
            histograms[:, start:end] = histograms[:, start:end].cumsum(axis=1)
        yield histograms


def _unpack_histograms(tally: np.ndarray) -> np.ndarray:
    """Unpack histograms into an array of shape (nodes, 2, bins) holding row counts and target sums."""
    row_counts = (tally + 2 ** (_UNIT_BITS - 1)) >> _UNIT_BITS
    return np.stack([row_counts, (tally - (row_counts << _UNIT_BITS)) * _UNIT], axis=1)


def _sum_histograms(packed_histograms: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(iadd, map(_unpack_histograms, packed_histograms))


def _draw_uniform(hashes: np.ndarray, round_no: int) -> np.ndarray:
    """Return a uniform value in [0, 1) per row, derived from its hash and the round number using SplitMix64."""
    mixed = hashes + np.uint64(round_no * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> 11) * 2.0**-53
