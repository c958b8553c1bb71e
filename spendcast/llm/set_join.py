"""Exact Jaccard self-join and its connected components, using T-occurrence queries on a partitioned inverted index.

Sets are partitioned into blocks of bounded size, each with its own inverted index (`divide_skip`). Prefix filtering
routes a query only to candidate blocks: with shingles sorted by ascending frequency, two similar sets must share a
shingle in their *prefixes*. When only the components are needed, three passes avoid quadratic cost on large clusters
of near-duplicates:

1. Self-join each block. Most similar sets are in the same block.
2. For each set that shares a prefix shingle with a larger component, probe one block of that component.
3. For each set that still shares a prefix shingle across components, probe every block containing that shingle.

A pair is pruned only if it cannot meet the threshold or is already connected, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.batches import lengths_to_offsets, rebatch_by_group
from spendcast.llm.components import connected_components
from spendcast.llm.divide_skip import find_all_matches, merge_similar_labels
from spendcast.llm.scratch import ScratchSpace, broadcast_if_small

_SELF_JOIN_WAVE = -1
_MATCHES_PER_BATCH = 4096


class _SearchWave(NamedTuple):
    """A block's sets (the first `indexed` entries) followed by a batch of queries, with one label per set."""

    sets: list[np.ndarray]
    indexed: int
    labels: np.ndarray


@dataclass(frozen=True)
class SetJoin:
    """Set similarity self-join with a Jaccard threshold of `percent`.

    Each block, and each wave (batch of queries against a block), holds about `block_shingles` shingles.
    """

    percent: int
    block_shingles: int
    scratch: ScratchSpace

    def __post_init__(self) -> None:
        if self.block_shingles < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "blocks cannot be empty, and the similarity must be 1 to 100 percent"
            )

    def components(self, sets: DataFrame) -> DataFrame:
        """Return the connected `component` of each `node`. Nodes missing from the result have no links.

        `sets` must be a materialized table of `node` and `shingles`.
        """
        postings = self.scratch.store(self._prefixes(sets), "prefixes")
        nodes = self.scratch.store(self._blocks(postings), "blocks")
        nodes = self._connect(nodes, _build_self_join_waves(nodes), sets)
        for exhaustive in (False, True):
            postings = self.scratch.store(
                self._undecided(postings, nodes), "undecided-prefixes"
            )
            routes = self.scratch.store(self._routes(postings, exhaustive), "routes")
            if not routes.isEmpty():
                nodes = self._connect(nodes, self._waves(routes, nodes), sets)
        return nodes.select("node", "component")

    def links(self, sets: DataFrame) -> DataFrame:
        """Return one row per pair of similar nodes, with columns `a`, `b` and `similarity`.

        `sets` must be a materialized table of `node` and `shingles`.
        """
        postings = self.scratch.store(self._prefixes(sets), "prefixes")
        nodes = self.scratch.store(self._blocks(postings), "blocks")
        postings = self.scratch.store(
            postings.join(broadcast_if_small(nodes), "node"), "placed-prefixes"
        )
        targets = self.scratch.store(
            postings.groupBy("shingle", "block").agg(*_block_bounds()), "targets"
        )
        routes = (
            postings.withColumnRenamed("block", "home")
            .join(broadcast_if_small(targets), "shingle")
            .filter((F.col("home") < F.col("block")) & self._within_reach())
            .select("node", "size", "block")
        )
        searches = _build_self_join_waves(nodes).unionByName(
            self._waves(self.scratch.store(routes.distinct(), "routes"), nodes)
        )
        return self.scratch.store(
            _find_node_links(searches.join(sets, "node"), self.percent), "links"
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix shingles that also occur in another set.

        `rest` is the suffix length: the number of shingles from this one to the end of the set.
        """
        sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
        postings = sets_with_size.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = self.scratch.store(
            postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
        )
        suffix_window = Window.partitionBy("node").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        return (
            postings.join(broadcast_if_small(shared_shingles), "shingle")
            .select(
                "node",
                "size",
                "shingle",
                F.row_number().over(suffix_window).cast("long").alias("rest"),
            )
            .filter(100 * F.col("rest") >= self.percent * F.col("size"))
        )

    def _blocks(self, postings: DataFrame) -> DataFrame:
        """Assign sets to blocks by their smallest prefix shingle (`family`), salting keys that exceed one block."""
        blocking_keys = postings.groupBy("node", "size").agg(
            F.min("shingle").alias("family")
        )
        block = F.xxhash64("family", F.pmod(F.xxhash64("node"), F.col("parts")))
        keys_with_parts = blocking_keys.join(
            self._parts(blocking_keys, "family"), "family"
        )
        return keys_with_parts.select(
            "node", block.alias("block"), F.col("node").alias("component")
        )

    def _undecided(self, postings: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the postings of shingles that span multiple components.

        `main` is the component with the most postings for the shingle.
        """
        labelled = postings.select("node", "size", "shingle", "rest").join(
            broadcast_if_small(nodes), "node"
        )
        counts = labelled.groupBy("shingle", "component").count()
        main_component = F.max(F.struct("count", "component")).component
        mixed_shingles = counts.groupBy("shingle").agg(
            main_component.alias("main"), F.count("*").alias("components")
        )
        mixed_shingles = self.scratch.store(
            mixed_shingles.filter("components > 1").drop("components"), "mixed-shingles"
        )
        return labelled.join(broadcast_if_small(mixed_shingles), "shingle")

    def _routes(self, postings: DataFrame, exhaustive: bool) -> DataFrame:
        """Route each query `node` to the candidate blocks it should probe.

        Only sets outside the main component are routed, since every cross-component pair includes at least one.
        """
        targets = postings.groupBy("shingle", "block").agg(
            F.count_if(F.col("component") == F.col("main")).alias("in_main"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
            *_block_bounds(),
        )
        if not exhaustive:
            best_block = F.max(
                F.struct(
                    "in_main", "block", "only_component", "least_size", "most_rest"
                )
            )
            targets = (
                targets.groupBy("shingle")
                .agg(best_block.alias("best"))
                .select("shingle", "best.*")
            )
        targets = broadcast_if_small(self.scratch.store(targets, "targets"))

        routes = (
            postings.filter("component != main")
            .drop("block")
            .join(targets, "shingle")
            .filter(~F.col("component").eqNullSafe(F.col("only_component")))
            .filter(self._within_reach())
            .select("node", "size", "block")
        )
        return (
            routes.distinct()
            if exhaustive
            else routes.groupBy("node", "size").agg(F.min("block").alias("block"))
        )

    def _within_reach(self) -> Column:
        """Return the positional filter: whether the query's maximum overlap with the block meets the threshold."""
        max_overlap = F.least("rest", "most_rest")
        min_total_size = F.col("size") + F.col("least_size")
        return (100 + self.percent) * max_overlap >= self.percent * min_total_size

    def _waves(self, routes: DataFrame, nodes: DataFrame) -> DataFrame:
        """Split each block's queries into waves and replicate the block's indexed nodes to every wave."""
        wave_counts = self._parts(routes, "block")
        queries = routes.join(wave_counts, "block").join(nodes.drop("block"), "node")
        queries = queries.withColumns(
            {
                "wave": F.pmod(F.xxhash64("node"), F.col("parts")),
                "is_query": F.lit(True),
            }
        )
        indexed = nodes.join(wave_counts, "block").withColumn(
            "wave", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        return (
            queries.drop("size")
            .unionByName(indexed.withColumn("is_query", F.lit(False)))
            .drop("parts")
        )

    def _connect(
        self, nodes: DataFrame, searches: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Run the searches and merge the components they link."""
        roots = connected_components(
            _find_component_links(searches.join(sets, "node"), self.percent),
            self.scratch,
        )
        merged = nodes.join(
            broadcast_if_small(roots.withColumnRenamed("node", "component")),
            "component",
            "left",
        )
        component = F.coalesce("root", "component").alias("component")
        return self.scratch.store(
            merged.select("node", "block", component), "components"
        )

    def _parts(self, df: DataFrame, key: str) -> DataFrame:
        part_counts = df.groupBy(key).agg(
            F.ceil(F.sum("size") / self.block_shingles).alias("parts")
        )
        return broadcast_if_small(self.scratch.store(part_counts, "parts"))


def _block_bounds() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("rest").alias("most_rest")]


def _build_self_join_waves(nodes: DataFrame) -> DataFrame:
    """Build one self-join wave per block, with no separate query rows."""
    return nodes.withColumns({"wave": F.lit(_SELF_JOIN_WAVE), "is_query": F.lit(False)})


def _find_component_links(searches: DataFrame, threshold_pct: int) -> DataFrame:
    """Return linked component pairs `(a, b)`, at most one per row of `searches`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for waves in _split_waves(batches, "component"):
            original = np.concatenate([labels for _, _, labels in waves])
            merged = np.concatenate(
                [merge_similar_labels(*wave, threshold_pct) for wave in waves]
            )
            yield pa.record_batch(
                {"a": original[original != merged], "b": merged[original != merged]}
            )

    return _partition_by_wave(searches, "component").mapInArrow(
        search_partition, "a long, b long"
    )


def _find_node_links(searches: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the similar node pairs `(a, b)` in each wave, streamed in batches regardless of a wave's match count."""

    def iter_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for sets, num_indexed, nodes in chain.from_iterable(
            _split_waves(batches, "node")
        ):
            for query_idx, (match_indices, similarities) in find_all_matches(
                sets, num_indexed, threshold_pct
            ):
                yield np.full(len(match_indices), nodes[query_idx]), nodes[
                    match_indices
                ], similarities

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in batched(iter_matches(batches), _MATCHES_PER_BATCH):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*matches)],
                ["a", "b", "similarity"],
            )

    return _partition_by_wave(searches, "node").mapInArrow(
        search_partition, "a long, b long, similarity double"
    )


def _partition_by_wave(searches: DataFrame, label_col: str) -> DataFrame:
    sorted_df = searches.repartition("block", "wave").sortWithinPartitions(
        "block", "wave", "is_query"
    )
    return sorted_df.select("block", "wave", "is_query", label_col, "shingles")


def _split_waves(
    batches: Iterator[pa.RecordBatch], label_col: str
) -> Iterator[list[_SearchWave]]:
    """Yield the waves completed by each batch, skipping query waves that were assigned no queries."""
    for batch, bounds in rebatch_by_group(batches, ("block", "wave")):
        split_offsets = lengths_to_offsets(
            batch["shingles"].value_lengths().to_numpy()
        )[1:-1]
        sets = np.split(batch["shingles"].flatten().to_numpy(), split_offsets)
        is_query, labels = (
            batch["is_query"].to_numpy(zero_copy_only=False),
            batch[label_col].to_numpy(),
        )
        needs_search = is_query | (batch["wave"].to_numpy() == _SELF_JOIN_WAVE)
        waves = [
            _SearchWave(
                sets[start:end],
                np.count_nonzero(~is_query[start:end]),
                labels[start:end],
            )
            for start, end in pairwise(bounds)
            if needs_search[start:end].any()
        ]
        if waves:
            yield waves
