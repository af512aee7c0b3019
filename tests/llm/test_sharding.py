"""Tests for size-balanced sharding and slot map versioning."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import create_documents_df, generate_random_text, read_rows
from tillhouse.llm.queries import shard_layout
from tillhouse.llm.sharding import (
    assign_shards,
    create_slot_map,
    rebalance_assignment,
    load_slot_map,
    number_within_shards,
    rebalance,
    write_shards,
)


def compute_imbalance_ratio(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return max(shard_sizes.values()) / min(shard_sizes.values())


def assert_contiguous_positions(rows, position_col):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_layout_is_complete_balanced_and_uses_no_python_udfs(spark, sample_dir):
    layout_df = shard_layout(spark, sample_dir)
    rows = layout_df.collect()
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(24))
    assert compute_imbalance_ratio(rows) < 1.01
    assert_contiguous_positions(rows, "slot")
    plan = layout_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_rebalance_minimizes_data_movement_and_retains_old_versions(spark, tmp_path):
    rng = random.Random(0)
    slot_map_dir = str(tmp_path / "maps")
    docs = create_documents_df(
        spark, [(i, generate_random_text(rng, rng.randint(1, 40))) for i in range(5000)]
    )
    initial_map = create_slot_map(docs, slot_map_dir, 9)
    scaled_up_map = rebalance(docs, slot_map_dir, 10)
    scaled_down_map = rebalance(docs, slot_map_dir, 8)
    layouts = [
        assign_shards(docs, slot_map).collect()
        for slot_map in (initial_map, scaled_up_map, scaled_down_map)
    ]
    assert all(compute_imbalance_ratio(rows) < 1.03 for rows in layouts)
    assert {new.shard for old, new in zip(*layouts[:2]) if old.shard != new.shard} == {
        9
    }
    assert {old.shard for old, new in zip(*layouts[1:]) if old.shard != new.shard} == {
        8,
        9,
    }
    assert (
        rebalance(docs, slot_map_dir, 8).shard_of_slot == scaled_down_map.shard_of_slot
    )
    assert [load_slot_map(spark, slot_map_dir, n) for n in (1, 2, 3)] == [
        initial_map,
        scaled_up_map,
        scaled_down_map,
    ]
    with pytest.raises(LookupError):
        load_slot_map(spark, slot_map_dir, 5)


def test_rebalance_fills_new_shard_at_high_shard_count():
    before = [slot % 200 for slot in range(20_000)]
    after = rebalance_assignment(
        before, [1000] * len(before), shards=201, tolerance=0.01
    )
    assert {new for old, new in zip(before, after) if old != new} == {200}
    assert set(Counter(after).values()) == {99, 100}


def test_duplicates_are_colocated_unless_they_cause_skew(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, generate_random_text(rng, 10)) for i in range(2000)]
    rows += [(i, "flood " * 13) for i in range(-1000, 0)]
    rows += [
        (3000, None),
        (3001, ""),
        (None, "x"),
        (3002, "é" * 5000),
        *[(3003, "twice")] * 2,
    ]
    rows += [(i, "a few copies") for i in range(4000, 4009)]
    docs = create_documents_df(spark, rows).withColumnsRenamed(
        {"score": "shard", "label": "place"}
    )
    slot_map = create_slot_map(docs, str(tmp_path / "maps"), 8)
    assigned_rows = number_within_shards(
        assign_shards(docs, slot_map), "place"
    ).collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert compute_imbalance_ratio(assigned_rows) < 1.02
    assert_contiguous_positions(assigned_rows, "place")
    assert len({row.shard for row in assigned_rows if row.text == "a few copies"}) == 1
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    assert Counter(map(tuple, written_rows)) == Counter(
        (row.doc_id, row.shard) for row in assigned_rows
    )


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    slot_map = create_slot_map(
        create_documents_df(spark, []), str(tmp_path / "maps"), 4, slots=64
    )
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 16)
    assert assign_shards(create_documents_df(spark, []), slot_map).collect() == []
