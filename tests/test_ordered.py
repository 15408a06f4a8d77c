"""Test scans over sliced groups against window functions, and count-based quantiles against sorted lists."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.ordered import (
    OrderedGroups,
    lead,
    group_sum,
    last_non_null,
    lag,
    row_number,
    running_sum,
)
from martwright.operators.quantiles import median, percentile, value_counts
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "owner int, step int, value int, rare int"


def make_skewed_rows(hot_key: int | None) -> list[tuple]:
    """Generate rows where about half have owner ``hot_key`` and ``rare`` has runs of nulls longer than a slice."""
    rng = random.Random(3)
    owners = [
        hot_key if rng.random() < 0.5 else rng.choice([None, *range(20)])
        for _ in range(600)
    ]
    return [
        (owner, step, rng.randrange(-9, 90), None if step % 130 > 2 else step)
        for step, owner in enumerate(owners)
    ]


@pytest.mark.parametrize(("group", "hot"), [(["owner"], 5), (["owner"], None), ([], 5)])
def test_scans_match_window_functions(frame, group, hot):
    df = frame(make_skewed_rows(hot), SCHEMA)
    value = F.col("value")
    scanned = OrderedGroups.of(df, group, ["step"]).scan(
        position=row_number(),
        so_far=running_sum(value),
        overall=group_sum(value),
        known=last_non_null(F.col("rare")),
        before=lag(value),
        after=lead(value),
    )
    window = Window.partitionBy(*group).orderBy("step")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum(value).over(window),
        F.sum(value).over(Window.partitionBy(*group)),
        F.last("rare", True).over(window),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert_same_rows(scanned.rows.collect(), expected_df.collect())


def test_lag_and_lead_skip_slices_emptied_by_filter(frame):
    step = F.col("step")
    groups = OrderedGroups.of(frame(make_skewed_rows(5), SCHEMA), [], ["step"]).filter(
        step.isin(0, 300, 599)
    )
    scanned_df = groups.scan(before=lag(step), after=lead(step)).rows.select(
        "before", step, "after"
    )
    assert_same_rows(
        scanned_df.collect(), [(None, 0, 300), (0, 300, 599), (300, 599, None)]
    )


def test_skewed_group_is_scanned_by_multiple_tasks(frame):
    scanned_df = (
        OrderedGroups.of(frame(make_skewed_rows(5), SCHEMA), ["owner"], ["step"])
        .scan(position=row_number())
        .rows
    )
    rows = scanned_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.owner == 5}) >= 3


def test_quantiles_are_exact(frame):
    rows = [*make_skewed_rows(5), (77, 0, 4, None), (77, 1, None, None)]
    result_df = (
        value_counts(frame(rows, SCHEMA), ["owner"], "value")
        .groupBy("owner")
        .agg(median("value"), percentile("value", 50), percentile("value", 99))
    )
    expected = []
    for owner in {row[0] for row in rows}:
        values = sorted(
            row[2] for row in rows if row[0] == owner and row[2] is not None
        )
        ranks = [math.ceil(len(values) * percent / 100) for percent in (50, 99)]
        expected.append(
            (owner, statistics.median(values), *[values[rank - 1] for rank in ranks])
        )
    assert_same_rows(result_df.collect(), expected)
