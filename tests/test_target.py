"""Tests for replacing target tables and partitions."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from martwright.sources import Target
from martwright.sources.target import RETAINED_GENERATIONS
from tests.comparison import assert_same_rows
from tests.faults import (
    SimulatedCrash,
    losing_partitions_in_a_swap,
    stopping_before_statement,
)

SCHEMA = "key int, part string"


def collect_sorted_keys(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def get_partition_files(target: Target, partition_value: str) -> set[str]:
    partition_df = target.read("t").filter(F.col("part") == partition_value)
    return {row[0] for row in partition_df.select(F.input_file_name()).collect()}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_data_and_schema(spark, target, frame, table_format):
    target = Target(spark, target.namespace, table_format)
    spark.range(9).write.saveAsTable(target.name("t"))
    target.replace("t", frame([(1, "a")], SCHEMA), partition_by="part")
    stored_df = target.replace("t", frame([("x",)], "Label string"))
    assert stored_df.dtypes == [("Label", "string")]
    assert_same_rows(stored_df.collect(), [("x",)])
    assert target.read("t").dtypes == stored_df.dtypes
    assert [
        table.name
        for table in spark.catalog.listTables(target.namespace)
        if table.tableType == "VIEW"
    ] == ["t"]


def test_table_can_be_rebuilt_from_itself_with_bounded_storage(spark, target):
    target.replace("t", spark.range(3))
    locations = set()
    for _ in range(RETAINED_GENERATIONS + 2):
        stored_df = target.replace(
            "t", target.read("t").withColumn("id", F.col("id") + 1)
        )
        locations.add(stored_df.inputFiles()[0].rsplit("/", 1)[0])
    assert collect_sorted_keys(stored_df) == [
        RETAINED_GENERATIONS + 2 + n for n in range(3)
    ]
    assert len(locations) == RETAINED_GENERATIONS
    assert (
        sum(
            not table.isTemporary
            for table in spark.catalog.listTables(target.namespace)
        )
        == 1 + RETAINED_GENERATIONS
    )


def test_renamed_table_keeps_its_files(spark, target):
    target.replace("t", spark.range(3))
    spark.sql(f"ALTER VIEW {target.name('t')} RENAME TO {target.name('backup')}")
    for _ in range(RETAINED_GENERATIONS):
        target.replace("t", spark.range(10, 12))
    assert collect_sorted_keys(target.read("backup")) == [0, 1, 2]


def test_existing_reader_keeps_snapshot_after_replace(spark, target):
    snapshot_df = target.replace("t", spark.range(3))
    target.replace("t", spark.range(10, 12))
    assert collect_sorted_keys(snapshot_df) == [0, 1, 2]
    assert collect_sorted_keys(target.read("t")) == [10, 11]


def test_replace_is_atomic_for_concurrent_readers(spark, target):
    def make_version(version: int):
        return spark.range(200_000 * version, numPartitions=40).withColumn(
            "edition", F.lit(version)
        )

    def read_version_counts() -> tuple:
        return tuple(
            spark.newSession()
            .read.table(target.name("t"))
            .groupBy("edition")
            .count()
            .collect()
        )

    target.replace("t", make_version(1))
    observed_counts = {read_version_counts()}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(target.replace, "t", make_version(2))
        while not future.done():
            observed_counts.add(read_version_counts())
    assert observed_counts | {read_version_counts()} == {
        ((1, 200_000),),
        ((2, 400_000),),
    }


def test_staged_rows_are_invisible_until_published(spark, target):
    target.replace("t", spark.range(3))
    staged = target.stage("t", spark.range(10, 12))
    assert collect_sorted_keys(spark.newSession().read.table(target.name("t"))) == [
        0,
        1,
        2,
    ]
    staged.publish()
    assert collect_sorted_keys(spark.newSession().read.table(target.name("t"))) == [
        10,
        11,
    ]


def test_failed_write_preserves_existing_rows(spark, target):
    target.replace("t", spark.range(3))
    failing_expr = F.when(
        F.col("id") == 99, F.raise_error("made-up failure")
    ).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made-up failure"):
        target.replace("t", spark.range(100).withColumn("id", failing_expr))
    assert collect_sorted_keys(target.read("t")) == [0, 1, 2]


@pytest.mark.parametrize(
    ("before", "after"), [("part", "part"), (None, None), ("foreign", "part")]
)
def test_replace_is_atomic_on_crash_before_any_catalog_call(
    spark, target, frame, before, after
):
    old_rows = [(1, "a")]
    new_rows = [(2, "b", "more")]
    for statement_index in count():
        table = f"t{statement_index}"
        new_df = frame(new_rows, f"{SCHEMA}, added string")
        if before == "foreign":
            frame(old_rows, SCHEMA).write.saveAsTable(target.name(table))
        else:
            target.replace(table, frame(old_rows, SCHEMA), before)
        with stopping_before_statement(spark, statement_index):
            target.replace(table, new_df, after)
            break
        observed_df = (
            target.read(table)
            if before == "foreign"
            else spark.newSession().read.table(target.name(table))
        )
        assert observed_df.collect() in (old_rows, new_rows)
        target.replace(table, new_df, after)
        assert target.read(table).collect() == new_rows
    assert statement_index >= 3


def test_replace_partitions_preserves_other_partitions_of_externally_written_table(
    spark, target, frame
):
    df = frame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    df.write.partitionBy("part").saveAsTable(target.name("t"))
    target.replace_partitions("t", frame([(5, "b")], SCHEMA), "part")
    assert_same_rows(target.read("t").collect(), [(1, "a"), (5, "b"), (3, "c")])

    df.write.partitionBy("part").option("partitionOverwriteMode", "STATIC").saveAsTable(
        target.name("fixed")
    )
    with pytest.raises(ValueError, match="static"):
        target.replace_partitions("fixed", frame([(5, "b")], SCHEMA), "part")
    assert collect_sorted_keys(target.read("fixed")) == [1, 2, 3]


def test_next_write_recovers_partition_lost_during_swap(target, frame):
    target.replace("t", frame([(1, "a"), (2, "a"), (3, "b")], SCHEMA), "part")
    with losing_partitions_in_a_swap(), pytest.raises(SimulatedCrash):
        target.replace_keys(
            "t", frame([(2,)], "key int"), frame([], SCHEMA), "key", "part"
        )
    assert collect_sorted_keys(target.read("t")) == [3]
    target.append("t", frame([(4, "a")], SCHEMA), "part")
    assert collect_sorted_keys(target.read("t")) == [1, 3, 4]


def test_only_specified_partitions_are_rewritten(target, frame):
    target.replace(
        "t",
        frame([(1, "a"), (2, "b"), (3, "it's/c"), (4, None)], SCHEMA),
        partition_by="part",
    )
    original_files = get_partition_files(target, "a")
    target.replace_partitions(
        "t", frame([(5, "b"), (6, "d")], SCHEMA), "part", emptied=["it's/c", None]
    )
    assert_same_rows(target.read("t").collect(), [(1, "a"), (5, "b"), (6, "d")])
    assert get_partition_files(target, "a") == original_files


def test_replace_keys_moves_inserts_and_deletes_rows_idempotently(target, frame):
    target.replace(
        "t",
        frame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "c"), (5, None)], SCHEMA),
        "part",
    )
    original_files = get_partition_files(target, "a")
    keys_df = frame([(2,), (3,), (5,), (6,)], "key int")
    updates_df = frame([(2, "c"), (6, None), (6, None)], SCHEMA)
    for _ in range(2):
        target.replace_keys("t", keys_df, updates_df, "key", "part")
        assert_same_rows(
            target.read("t").collect(),
            [(1, "a"), (2, "c"), (4, "c"), (6, None), (6, None)],
        )
    assert get_partition_files(target, "a") == original_files


@pytest.mark.parametrize("partition_by", ["part", None])
def test_insert_only_changes_are_appended_and_replay_is_noop(
    target, frame, partition_by
):
    file_sets = [
        set(
            target.replace(
                "t", frame([(1, "a"), (None, "a")], SCHEMA), partition_by
            ).inputFiles()
        )
    ]
    for _ in range(2):
        target.replace_keys(
            "t",
            frame([(None,)], "key int"),
            frame([(None, "a")] * 3, SCHEMA),
            "key",
            partition_by,
        )
        file_sets.append(set(target.read("t").inputFiles()))
    assert file_sets[0] < file_sets[1] == file_sets[2]
    assert_same_rows(target.read("t").collect(), [(1, "a"), *[(None, "a")] * 3])


def test_replace_batch_is_idempotent(spark, target):
    target.create_batched("t", spark.range(0).schema)
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(5, 9)),
        (1, spark.range(5, 9)),
    ]:
        target.replace_batch("t", batch_df, batch_id)
    assert collect_sorted_keys(target.read("t")) == [0, 1, 5, 6, 7, 8]


def test_transactional_format_uses_native_create_or_replace():
    mock_df = MagicMock()
    Target(MagicMock(), "lake.mart", "iceberg").replace("dim_part", mock_df)
    mock_df.writeTo.assert_called_once_with("`lake`.`mart`.`dim_part`")
    mock_df.writeTo().using.assert_called_once_with("iceberg")
    mock_df.writeTo().using().createOrReplace.assert_called_once_with()
