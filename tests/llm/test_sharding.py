"""Tests for shard balance, slot map versioning and minimal data movement during rebalancing."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.llm.sharding import (
    SlotMap,
    assign_shards,
    manifest,
    moved_records,
    rebalance,
    write_shards,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS

TEXTS = ["a copy" if i % 3 == 0 else "é" * (i * 37 % 500) for i in range(3_000)]


def compute_shard_imbalance(docs, slot_map: SlotMap) -> float:
    sizes = [
        row[1]
        for row in manifest(docs, slot_map).groupBy("shard").sum("size").collect()
    ]
    return max(sizes) / min(sizes) - 1


def test_every_record_gets_a_unique_position_in_size_balanced_shards(
    documents, tmp_path
):
    rows = [
        *enumerate(TEXTS + EDGE_CASE_TEXTS + ["x" * 50_000]),
        (1, TEXTS[1]),
        (None, "no id"),
        (None, None),
    ]
    docs = documents(rows).withColumns({"size": F.lit("mine"), "shard": F.lit("mine")})
    slot_map = rebalance(docs, str(tmp_path / "map"), 8)
    manifest_df = manifest(docs, slot_map)
    positions_by_shard = defaultdict(list)
    records = manifest_df.collect()
    for record in records:
        positions_by_shard[record.shard].append(record.position)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [record[:3] for record in records],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded],
    )
    assert (
        sorted(positions_by_shard) == list(range(8))
        and compute_shard_imbalance(docs, slot_map) < 0.01
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert not re.search(
        "Python|Arrow|Join|SinglePartition", get_physical_plan(manifest_df)
    )


@pytest.mark.parametrize(
    "copy", [(7, "a copy"), (None, "a copy")], ids=["one id", "no id"]
)
def test_row_numbering_of_skewed_slot_is_spread_across_partitions(
    documents, tmp_path, as_if_large, copy
):
    docs = documents([*enumerate(TEXTS), *[copy] * len(TEXTS)])
    manifest_df = manifest(docs, rebalance(docs, str(tmp_path / "map"), 8))
    shards, positions, partition_ids = zip(
        *manifest_df.select("shard", "position", F.spark_partition_id()).collect()
    )
    expected = [
        (shard, position)
        for shard, row_count in sorted(Counter(shards).items())
        for position in range(row_count)
    ]
    assert sorted(zip(shards, positions)) == expected and len(expected) == 2 * len(
        TEXTS
    )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 4


def test_positions_are_ordered_by_slot_and_id_regardless_of_partitioning(
    documents, tmp_path
):
    docs = documents(TEXTS)
    slot_map = rebalance(docs, str(tmp_path / "map"), 8)
    records = (
        manifest(docs.repartition(5), slot_map).sort("shard", "position").collect()
    )
    assert (
        records
        == manifest(docs, slot_map).sort("shard", "virtual_slot", "doc_id").collect()
    )


def test_resharding_moves_minimal_records_and_keeps_previous_map_version(
    spark, documents, tmp_path
):
    docs = documents(TEXTS)
    map_dir = str(tmp_path / "map")
    old_map = rebalance(docs, map_dir, 8)
    new_map = rebalance(docs, map_dir, 9)
    moved = moved_records(docs, old_map, new_map).collect()
    assert {row.shard for row in moved} == {8} and len(moved) < len(TEXTS) / 8
    assert compute_shard_imbalance(docs, new_map) < 0.011
    assert (
        SlotMap.load(spark, map_dir, 1),
        SlotMap.load(spark, map_dir),
        new_map.version,
    ) == (old_map, new_map, 2)
    assert rebalance(docs, map_dir, 9) == new_map
    assert {
        row.old_shard
        for row in moved_records(docs, new_map, rebalance(docs, map_dir, 7)).collect()
    } == {7, 8}


def test_rebalance_fixes_skew_by_moving_few_slots(documents, tmp_path):
    docs = documents(TEXTS)
    map_dir = str(tmp_path / "map")
    old_map = rebalance(docs, map_dir, 8)
    skewed_docs = assign_shards(docs, old_map).withColumn(
        "text", F.expr("repeat(text, if(shard = 0, 2, 1))")
    )
    new_map = rebalance(skewed_docs, map_dir, 8)
    assert (
        compute_shard_imbalance(skewed_docs, old_map) > 0.9
        and compute_shard_imbalance(skewed_docs, new_map) < 0.011
    )
    assert (
        sum(old != new for old, new in zip(old_map.shard_of, new_map.shard_of))
        < len(old_map.shard_of) / 16
    )


def test_written_shards_match_manifest(spark, documents, tmp_path):
    docs = documents(TEXTS[:200])
    slot_map = rebalance(docs, str(tmp_path / "map"), 3)
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    manifest_df = manifest(docs, slot_map)
    assert_same_rows(
        written_df.select("doc_id", "shard").collect(),
        manifest_df.select("doc_id", "shard").collect(),
    )


def test_empty_input_produces_balanced_slot_map(documents, tmp_path):
    slot_map = rebalance(documents([]), str(tmp_path / "map"), 8)
    assert set(Counter(slot_map.shard_of).values()) == {512}
    assert manifest(documents([]), slot_map).collect() == []
    with pytest.raises(ValueError, match="shards"):
        rebalance(documents([]), str(tmp_path / "map"), 0)
