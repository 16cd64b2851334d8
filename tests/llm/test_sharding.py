"""Test slot maps and shard assignment on synthetic records."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from foliomill.llm import sharding
from foliomill.llm.sharding import SlotMap, SlotMapStore
from tests.building import settings_applied
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

SIZES = random.Random(6).choices(range(1000), k=2048)


def compute_shard_loads(slot_map, slot_sizes):
    loads = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.shard_of, slot_sizes):
        loads[shard] += size
    return loads


def is_balanced(slot_map, slot_sizes, within=0.011):
    loads = compute_shard_loads(slot_map, slot_sizes)
    return max(loads) - min(loads) <= within * sum(loads) / len(loads)


def test_initial_plan_is_balanced_and_rebalance_is_noop():
    slot_map = SlotMap.plan(SIZES, 16)
    assert is_balanced(slot_map, SIZES, within=0.001)
    assert slot_map.rebalanced(SIZES) == slot_map


def test_adding_a_shard_moves_slots_only_to_the_new_shard():
    before = SlotMap.plan(SIZES, 16)
    after = before.rebalanced(SIZES, 17)
    moved_slots = after.moved_slots(before)
    assert is_balanced(after, SIZES) and {
        after.shard_of[slot] for slot in moved_slots
    } == {16}
    assert sum(SIZES[slot] for slot in moved_slots) == pytest.approx(
        sum(SIZES) / 17, rel=0.02
    )


def test_dropping_a_shard_moves_only_its_slots():
    before = SlotMap.plan(SIZES, 16)
    after = before.rebalanced(SIZES, 15)
    assert is_balanced(after, SIZES)
    assert {before.shard_of[slot] for slot in after.moved_slots(before)} == {15}


def test_rebalance_corrects_size_drift_with_few_moves():
    before = SlotMap.plan(SIZES, 16)
    skewed_sizes = [
        size * (2 if shard == 3 else 1) for size, shard in zip(SIZES, before.shard_of)
    ]
    after = before.rebalanced(skewed_sizes)
    assert is_balanced(after, skewed_sizes) and 0 < len(after.moved_slots(before)) < 100


def test_oversized_slot_gets_dedicated_shard():
    slot_sizes = [sum(SIZES) // 2, *SIZES[1:]]
    for slot_map in (
        SlotMap.plan(slot_sizes, 8),
        SlotMap.plan(SIZES, 8).rebalanced(slot_sizes),
    ):
        *other_loads, max_load = sorted(compute_shard_loads(slot_map, slot_sizes))
        assert max_load == slot_sizes[0] and other_loads[-1] < 1.02 * other_loads[0]


def test_empty_slots_are_evenly_distributed_for_future_records():
    assert is_balanced(SlotMap.plan([0] * 64, 4), [1] * 64, within=0)


def test_all_slot_map_versions_remain_readable(spark, tmp_path):
    docs_df = make_documents_df(spark, [(n, "x" * (n % 50)) for n in range(3000)])
    store = SlotMapStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    assert (store.rebalance(docs_df, 4, n_slots=256), store.rebalance(docs_df, 5)) == (
        0,
        1,
    )
    before, after = store.load(0), store.load()
    assert (before.n_shards, after.n_shards, len(after.shard_of)) == (4, 5, 256)
    assert len(after.moved_slots(before)) < 256 / 4


def test_shards_contain_each_row_once_at_contiguous_positions(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (5, "again"),
        (9, "é" * 20_000),
    ]
    rows += [(n, "copy" * 100 if n % 3 else "x" * (n % 700)) for n in range(10, 2000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    slot_sizes = sharding.bytes_per_slot(docs_df)
    assert sum(slot_sizes) == sum(len((text or "").encode()) + 1 for _, text in rows)

    slot_map = SlotMap.plan(slot_sizes, 4)
    sharded_df = sharding.write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    assert_same_rows(
        sharded_df.select("doc_id", "text", "first_of_run"),
        [(*r, "extra") for r in rows],
    )
    entries_by_shard = defaultdict(list)
    for shard, *entry in sharded_df.select(
        "shard", "position", sharding.record_size()
    ).collect():
        entries_by_shard[shard].append(entry)
    assert sorted(entries_by_shard) == [0, 1, 2, 3]
    for entries in entries_by_shard.values():
        assert sorted(position for position, _ in entries) == list(range(len(entries)))
        assert sum(size for _, size in entries) == pytest.approx(
            sum(slot_sizes) / 4, rel=0.001
        )

    assignment_columns = ["doc_id", "shard", "position"]
    reassigned_df = sharding.assign_shards(
        make_documents_df(spark, rows[::-1]), slot_map
    )
    assert_same_rows(
        reassigned_df.select(*assignment_columns),
        to_sorted_rows(sharded_df.select(*assignment_columns)),
    )


def test_empty_table(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    slot_map = SlotMap.plan(sharding.bytes_per_slot(docs_df), 16)
    assert_same_rows(
        sharding.write_shards(docs_df, slot_map, str(tmp_path / "shards")), []
    )


@pytest.mark.parametrize("hot_key", [None, -1])
def test_hot_key_is_split_across_tasks(spark, hot_key):
    rows = [(n if n % 3 else hot_key, f"text {n}") for n in range(6000)] + [
        (1, "text 1")
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "tags", F.create_map()
    )
    slot_map = SlotMap.plan(sharding.bytes_per_slot(docs_df, 64), 4)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, shuffle_settings):
        assigned_df = sharding.assign_shards(docs_df, slot_map, piece_rows=100)
        assigned_rows = assigned_df.withColumn("task", F.spark_partition_id()).collect()

    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert {row.piece for row in assigned_rows} == {"extra"}
    for shard in range(4):
        shard_entries = sorted(
            (row.position, row.virtual_slot)
            for row in assigned_rows
            if row.shard == shard
        )
        assert shard_entries == list(
            enumerate(sorted(slot for _, slot in shard_entries))
        )
    hot_key_rows = [row for row in assigned_rows if row.doc_id == hot_key]
    assert len({row.shard for row in hot_key_rows}) == 1
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )
