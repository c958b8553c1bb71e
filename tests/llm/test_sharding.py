import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from spendcast.llm.queries import shard_assignment
from spendcast.llm.sharding import (
    HashRing,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def ids(spark, count):
    return spark.range(count).withColumnRenamed("id", "doc_id")


def test_shard_assignment_on_sample(spark, sample_dir, sample_texts):
    actual = collect_by_id(shard_assignment(spark, sample_dir))
    assert_balanced_and_contiguous(actual.values(), 40)
    expected = {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "rows", None)
        for i, t in sample_texts.items()
    }
    assert {
        i: (row.size, row.text_crc32, row.law, row.grown_shard)
        for i, row in actual.items()
    } == expected


def test_assignment_matches_clockwise_hash_ring_probing(spark, either_route):
    ring = HashRing.build(7, 3)
    capacities = compute_shard_capacities(500, 7, 0.1)
    hashed = ids(spark, 500).select(F.xxhash64("doc_id"), "doc_id").collect()
    unassigned = sorted(
        (int(np.searchsorted(ring.points, position)) % 21, position, i)
        for position, i in hashed
    )
    loads, expected, probe_distance = Counter(), {}, 0
    while unassigned := [key for key in unassigned if key[2] not in expected]:
        for arc, _, doc_id in unassigned:
            shard = ring.owners[(arc + probe_distance) % 21]
            if loads[shard] < capacities[shard]:
                expected[doc_id] = (shard, loads[shard])
                loads[shard] += 1
        probe_distance += 1
    actual = collect_by_id(
        assign_shards(ids(spark, 500).repartition(5), 7, virtual_nodes=3, slack=0.1)
    )
    assert probe_distance > 1
    assert {i: (row.shard, row.slot) for i, row in actual.items()} == expected


def test_adding_shards_or_rows_reassigns_few_rows(spark):
    before, more_shards, more_rows = (
        collect_by_id(assign_shards(ids(spark, num_rows), num_shards))
        for num_rows, num_shards in ((20_000, 20), (20_000, 21), (21_000, 20))
    )
    assert (
        sum(row.shard != more_shards[i].shard for i, row in before.items())
        < 2 * 20_000 / 21
    )
    assert sum(row.shard != more_rows[i].shard for i, row in before.items()) < 1000


def test_handles_edge_case_rows_and_hot_key(spark, either_route):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same")] * 9,
        *((3, f"text {n}") for n in range(60)),
    ]
    docs = with_clashing_columns(create_corpus(spark, rows)).withColumns(
        {"a.b": F.create_map(), "slot": F.lit("old")}
    )
    assigned = assign_shards(docs, 6)
    assert assigned.columns == [*docs.columns[:-1], "shard", "slot"]
    actual = assigned.collect()
    assert_balanced_and_contiguous(actual, 6)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(assign_shards(ids(spark, 3), 40).collect(), 40)
    assert assign_shards(create_corpus(spark, []), 40).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(ids(spark, 90), 3), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        row.slot for path in files for row in spark.read.parquet(str(path)).collect()
    ] == list(range(30))
