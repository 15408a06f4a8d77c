"""Tests that compaction merges small files, preserves every row and skips already compacted partitions."""

from datetime import datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright import cli
from martwright.plans.fact import FACT_TABLE
from martwright.plans.fact_files import compact_fact
from martwright.sources import Target, compaction
from martwright.sources.compaction import compact
from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash, losing_partitions_in_a_swap

SCHEMA = "key int, part string"
FACT_SCHEMA = "amount double, ship_date timestamp_ntz, Period string"
COMPACTED_ROWS = [(0, "tidy")]
BATCH = [(1, "a"), (1, "a"), (None, "a"), (2, None)]


@pytest.fixture(params=["parquet", "orc"])
def fragmented(spark, target, frame, request) -> Target:
    """Return a target whose table ``t`` has one single-file partition and two partitions with three files each."""
    target = Target(spark, target.namespace, request.param)
    for rows in (COMPACTED_ROWS + BATCH, BATCH, BATCH):
        target.append("t", frame(rows, SCHEMA), partition_by="part")
    return target


def test_only_fragmented_partitions_are_rewritten(spark, fragmented, monkeypatch):
    monkeypatch.setattr(cli, "_catalog_forgets", lambda spark, namespace: False)
    [compacted_path] = [
        path for path in fragmented.read("t").inputFiles() if "part=tidy" in path
    ]
    target_args = [
        "--target",
        fragmented.namespace,
        "--format",
        fragmented.table_format,
    ]
    options = cli.parse_args(["compact", "t", "--min-files", "3", *target_args])
    assert cli.execute(spark, options).collect() == [("t", 2, 7, 3)]
    assert cli.execute(spark, options).collect() == [("t", 0, 3, 3)]
    assert_same_rows(fragmented.read("t").collect(), COMPACTED_ROWS + BATCH * 3)
    assert compacted_path in fragmented.read("t").inputFiles()


def test_skips_files_above_small_file_threshold(fragmented, monkeypatch):
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", 1)
    assert compact(fragmented, "t", min_files=2).collect() == [("t", 0, 7, 7)]


def test_rejects_unpartitioned_table(spark, target):
    target.replace("t", spark.range(3))
    with pytest.raises(ValueError, match="not partitioned"):
        compact(target, "t")


def shipments(period: str | None, days: list[int]) -> list[tuple]:
    return [(1.0, datetime(2024, 1, day) if day else None, period) for day in days]


def test_compact_fact_writes_few_sorted_files_within_row_limit(target, frame):
    fragmented_rows = shipments(
        "busy", [day % 20 for day in range(57)] + [7] * 28
    ) + shipments(None, [3, 0, 1, 2] * 2)
    unsorted_rows = shipments("unordered", [2, 1, 0])
    sorted_rows = shipments("tidy", [0, 1, 1, 2])
    target.replace(
        FACT_TABLE, frame(fragmented_rows, FACT_SCHEMA), "Period", lambda df: df
    )
    for rows, sort_order in (
        (unsorted_rows, F.desc("ship_date")),
        (sorted_rows, F.asc("ship_date")),
    ):
        single_file_df = (
            frame(rows, FACT_SCHEMA)
            .coalesce(1)
            .sortWithinPartitions("Period", sort_order)
        )
        target.append(FACT_TABLE, single_file_df, "Period", lambda df: df)
    [compacted_path] = [
        path for path in target.read(FACT_TABLE).inputFiles() if "=tidy" in path
    ]

    report = {
        row.period: row for row in compact_fact(target, max_rows_per_file=10).collect()
    }
    paths = set(target.read(FACT_TABLE).inputFiles())
    assert_same_rows(
        target.read(FACT_TABLE).collect(), fragmented_rows + unsorted_rows + sorted_rows
    )
    assert (
        report["busy"][1:4] == (85, 20, 85.0) and 9 <= report["busy"].files_after <= 18
    )
    assert report[None].files_after == 1 and compacted_path in paths
    for path in paths:
        dates = (
            pq.ParquetFile(urlparse(path).path)
            .read()["ship_date"]
            .fill_null(datetime.min)
            .to_pylist()
        )
        assert dates == sorted(dates) and len(dates) <= 10
    compact_fact(target, max_rows_per_file=10)
    assert set(target.read(FACT_TABLE).inputFiles()) == paths


def test_interrupted_compaction_recovers_without_data_loss(target, frame):
    rows = shipments("a", list(range(20)))
    target.replace(FACT_TABLE, frame(rows, FACT_SCHEMA), "Period", lambda df: df)
    with losing_partitions_in_a_swap(), pytest.raises(SimulatedCrash):
        compact_fact(target)
    assert compact_fact(target).first().files_after == 1
    assert_same_rows(target.read(FACT_TABLE).collect(), rows)
