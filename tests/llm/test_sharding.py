import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salesloom.llm.jobs import document_shards
from salesloom.llm.sharding import HashRing, assign_shards, write_shards
from tests.support import assert_same_rows, rows, read_table_rows


def make_doc_ids(spark, count, partitions=4):
    return spark.range(0, count, 1, partitions).withColumnRenamed("id", "doc_id")


def get_shard_assignments(df, ring):
    return dict(rows(assign_shards(df, ring).select("doc_id", "shard")))


def assert_balanced_and_contiguous(shard_slots, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in shard_slots:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(shard_slots) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_corpus_is_sharded_evenly(spark, medium_tables):
    actual = document_shards(spark, medium_tables).collect()
    content = {
        row[0]: (row[1] or "").encode()
        for row in read_table_rows(medium_tables, "documents")
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in content.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in actual], 16)


@pytest.mark.parametrize("slack", [0, 0.05])
def test_clockwise_probing_skips_only_full_shards(spark, slack):
    ring = HashRing(7, virtual_nodes=4, slack=slack, bits=8)
    keys = make_doc_ids(spark, 3_001).selectExpr(
        "doc_id", "shiftrightunsigned(xxhash64(doc_id), 56) AS position"
    )
    assignments = assign_shards(keys, ring).collect()
    nodes = ring.nodes()
    capacities = ring.capacities(3_001)
    loads = Counter(row.shard for row in assignments)
    assert len(assignments) == 3_001 and any(row.hops for row in assignments)
    assert all(loads[shard] <= capacity for shard, capacity in enumerate(capacities))
    for row in assignments:
        start_index = bisect_left([position for position, _ in nodes], row.position)
        *skipped_shards, final_shard = (
            nodes[(start_index + hop) % len(nodes)][1] for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard and all(
            loads[shard] == capacities[shard] for shard in skipped_shards
        )


def test_few_keys_move_when_shards_or_rows_are_added(spark):
    before = get_shard_assignments(make_doc_ids(spark, 20_000), HashRing(16))
    assert (
        get_shard_assignments(make_doc_ids(spark, 20_000, partitions=7), HashRing(16))
        == before
    )
    for count, num_shards, max_moved_fraction in (
        (20_000, 17, 2 / 17),
        (20_200, 16, 0.02),
    ):
        after = get_shard_assignments(make_doc_ids(spark, count), HashRing(num_shards))
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_null_keys_hot_keys_and_column_name_collisions(spark, tmp_path):
    keys = spark.range(90).selectExpr(
        "if(id < 30, 1, if(id < 40, NULL, id)) AS doc_id",
        "id AS `a.b`",
        "'old' AS Shard",
        "0 AS key",
    )
    assignments = assign_shards(keys, HashRing(4))
    assert assignments.columns == ["doc_id", "a.b", "key", "shard", "slot", "hops"]
    write_shards(assignments, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards").to_pylist()
    shard_slots = [(row["shard"], row["slot"]) for row in written]
    assert sorted(row["a.b"] for row in written) == list(
        range(90)
    ) and shard_slots == sorted(shard_slots)
    assert_balanced_and_contiguous(shard_slots, 4)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    shard_slots = rows(
        assign_shards(make_doc_ids(spark, count), HashRing(16)).select("shard", "slot")
    )
    assert len(shard_slots) == count
    assert_balanced_and_contiguous(shard_slots, 16)


def test_hot_key_row_numbering_is_distributed_across_tasks(as_if_large):
    docs = as_if_large.range(6_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "id AS page", "map(1, id) AS lane"
    )
    unsalted = assign_shards(docs, HashRing(8)).collect()
    salted, repartitioned = (
        assign_shards(df, HashRing(8), lane_rows=50)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
        for df in (docs, docs.repartition(5, "page"))
    )
    assert {(row.shard, row.slot) for row in salted} == {
        (shard, slot) for shard in range(8) for slot in range(750)
    }
    assert Counter((row.doc_id, row.shard) for row in salted) == Counter(
        (row.doc_id, row.shard) for row in unsalted
    )
    assert {(row.page, row.shard, row.slot) for row in salted} == {
        (row.page, row.shard, row.slot) for row in repartitioned
    }
    assert all(row.lane == {1: row.page} for row in salted)
    assert max(Counter(row.task for row in salted if row.doc_id is None).values()) < 700
