"""Tests that salted joins match unsalted joins and distribute hot keys across multiple tasks."""

import random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import joins, sizing
from martwright.operators.joins import many_to_many_join, lookup_join, join_code_table
from martwright.operators.latest import get_latest_rows
from martwright.operators.sizing import (
    detect_hot_keys,
    is_broadcastable,
    register_join_keys,
)
from martwright.workspace import materialize
from tests.comparison import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

MANY_TASKS = 24


def make_skewed_rows(num_rows: int, hot_key: int | None, seed: int) -> list[tuple]:
    """Generate rows where one third have ``hot_key``. The output also includes null keys and many duplicates."""
    rng = random.Random(seed)
    return [
        (hot_key if n % 3 == 0 else rng.choice([None, *range(60)]), rng.randrange(4))
        for n in range(num_rows)
    ]


def count_tasks_with_key(df: DataFrame, key: int | None) -> int:
    return len(
        {
            partition
            for row_key, partition in df.select("key", F.spark_partition_id()).collect()
            if row_key == key
        }
    )


def compute_skew_ratio(df: DataFrame) -> float:
    row_counts = dict(
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ).values()
    return max(row_counts) * MANY_TASKS / sum(row_counts)


@pytest.fixture
def many_tasks(spark):
    """Return a session with the default broadcast threshold, where a third of the rows would fill eight partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", MANY_TASKS)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    return session


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot", [8, 1000, None], ids=["matched", "unmatched", "null"])
def test_lookup_join_matches_unsalted_join(frame, how, hot):
    left_df = frame(make_skewed_rows(300, hot, seed=1), "key int, a int")
    right_df = frame(
        [(key, 0) for key in [None, 8, *range(0, 80, 2)]], "key int, b int"
    )
    assert_same_rows(
        lookup_join(left_df, right_df, "key", how).collect(),
        left_df.join(right_df, "key", how).collect(),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("hot_in_rows", "hot_in_table"),
    [(1, 2), (1, 1), (None, 2), (1000, None), (1, 1000)],
)
def test_many_to_many_join_matches_unsalted_join(frame, how, hot_in_rows, hot_in_table):
    left_df = frame(make_skewed_rows(240, hot_in_rows, seed=1), "key int, a int")
    right_df = frame(make_skewed_rows(90, hot_in_table, seed=2), "key int, b int")
    assert_same_rows(
        many_to_many_join(left_df, right_df, "key", how).collect(),
        left_df.join(right_df, "key", how).collect(),
    )


def test_unmatched_salts_add_no_extra_rows_to_left_join(frame):
    left_df = frame([(1, 0), (2, 0)], "key int, a int")
    right_df = frame([(1, n) for n in range(30)], "key int, b int").coalesce(1)
    assert_same_rows(
        many_to_many_join(left_df, right_df, "key").collect(),
        [(2, 0, None), *[(1, 0, n) for n in range(30)]],
    )


def test_unrepresentative_sample_does_not_change_join_result(frame):
    left_df = frame(make_skewed_rows(90, 1, seed=1), "key int, a int")
    right_df = frame([(1, 0), (2, 0)], "key int, b int")
    sample_df = frame([(2,)] * 20, "key int")
    assert_same_rows(
        lookup_join(left_df, right_df, "key", like=sample_df).collect(),
        left_df.join(right_df, "key", "left").collect(),
    )


@pytest.mark.parametrize("hot", [8, None])
def test_lookup_join_distributes_hot_key_across_tasks(frame, hot):
    left_df = frame(make_skewed_rows(600, hot, seed=1), "key int, a int")
    right_df = frame([(8, 0)], "key int, b int")
    assert count_tasks_with_key(left_df.join(right_df, "key", "left"), hot) == 1
    assert count_tasks_with_key(lookup_join(left_df, right_df, "key"), hot) >= 3


def test_many_to_many_join_distributes_right_side_hot_key_across_tasks(frame):
    left_df = frame([(key, 0) for key in range(60)], "key int, a int")
    assert (
        count_tasks_with_key(
            many_to_many_join(
                left_df,
                frame(make_skewed_rows(600, 8, seed=1), "key int, b int"),
                "key",
            ),
            8,
        )
        >= 3
    )


def test_hot_key_in_single_input_partition_is_salted(many_tasks):
    many_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = many_tasks.range(30_000, numPartitions=3).selectExpr(
        "greatest(id, 9999) AS key", "id AS a"
    )
    assert (
        compute_skew_ratio(
            lookup_join(left_df, many_tasks.range(30_000).toDF("key"), "key")
        )
        < 3
    )


def test_highly_compressed_duplicate_rows_are_salted_and_not_broadcast(many_tasks):
    right_df = materialize(
        many_tasks.range(2_000_000, numPartitions=1).selectExpr(
            "7L AS key", "'same' AS b"
        ),
        "equal",
    )
    joined_df = many_to_many_join(
        many_tasks.range(100).toDF("key"), right_df, "key", "inner"
    )
    assert not is_broadcastable(right_df)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert compute_skew_ratio(joined_df) < 3
    assert joined_df.count() == 2_000_000


def test_hot_key_detection_samples_once_for_all_registered_join_keys(
    frame, monkeypatch
):
    monkeypatch.setattr(
        sizing, "_sample_hot_keys", sample_spy := Mock(wraps=sizing._sample_hot_keys)
    )
    df = register_join_keys(
        frame(
            [(max(n, 199), n, max(n, 299)) for n in range(600)], "a int, b int, c int"
        ),
        "a",
        "b",
        "c",
    )
    assert detect_hot_keys(df, ["b"]) is None
    assert detect_hot_keys(df, ["a"]).collect() + detect_hot_keys(
        df, ["c"]
    ).collect() == [(199, 6), (299, 8)]
    sample_spy.assert_called_once()


def test_detect_hot_keys_returns_only_keys_that_would_overload_a_task(frame):
    assert detect_hot_keys(
        frame(make_skewed_rows(600, 1000, seed=1), "key int, a int"), ["key"]
    ).collect() == [(1000, 6)]
    assert detect_hot_keys(frame([], "key int"), ["key"]) is None


def test_table_is_broadcast_only_within_size_limit(frame, monkeypatch):
    left_df = frame([(key, 0) for key in range(200)], "key int, a int")
    right_df = frame([(1, 0)], "key int, b int")
    assert "Broadcast" not in get_physical_plan(lookup_join(left_df, right_df, "key"))
    assert "BroadcastHashJoin" in get_physical_plan(
        join_code_table(left_df, right_df, "key")
    )
    monkeypatch.setattr(joins, "CODE_LIST_BYTES", 1)
    assert "Broadcast" not in get_physical_plan(
        join_code_table(left_df, right_df, "key")
    )


def test_get_latest_rows_keeps_latest_version_even_with_null_values(frame):
    versions_df = frame(
        [("a", 1, 5), ("a", 3, None), ("a", 3, None), ("a", 2, 7), ("b", 1, 1)],
        "k string, v int, x int",
    )
    assert_same_rows(
        get_latest_rows(versions_df, "k", "v").collect(), [("a", 3, None), ("b", 1, 1)]
    )
