"""Tests for bucketed interval joins against a brute-force comparison of every point with every interval."""

import random
from datetime import date, datetime, time, timedelta

import pytest

from martwright.operators.intervals import interval_join, with_covering_intervals
from tests.comparison import assert_same_rows, get_physical_plan
from tests.extracts import EDGE_CASE_PERIODS

INTERVAL_SCHEMA = "label string, quarter int, begin date, end date"


def make_timestamps() -> list[tuple]:
    """Build (id, timestamp) rows covering null, each interval bound, the microsecond before it, and random values."""
    rng = random.Random(5)
    bounds = [
        datetime.combine(day, time())
        for period in EDGE_CASE_PERIODS
        for day in period[2:]
        if day
    ]
    random_timestamps = [
        datetime(2021, 10, 1) + timedelta(hours=rng.randrange(30_000))
        for _ in range(300)
    ]
    before_bounds = [bound - timedelta(microseconds=1) for bound in bounds]
    return list(
        enumerate(
            [
                None,
                datetime(1969, 12, 31, 23),
                *bounds,
                *before_bounds,
                *random_timestamps,
            ]
        )
    )


def find_covering_intervals(ts: datetime | None) -> list[str]:
    bounded_intervals = [
        (label, begin, end)
        for label, _, begin, end in EDGE_CASE_PERIODS
        if begin and end
    ]
    return sorted(
        label
        for label, begin, end in bounded_intervals
        if ts and begin <= ts.date() < end
    )


@pytest.fixture
def sides(frame):
    return frame(make_timestamps(), "id int, moment timestamp_ntz"), frame(
        EDGE_CASE_PERIODS, INTERVAL_SCHEMA
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("bucket_days", [1, 32, 5000])
def test_interval_join_returns_one_row_per_covering_interval(sides, how, bucket_days):
    joined_df = interval_join(*sides, "moment", "begin", "end", how, bucket_days)
    unmatched = [None] if how == "left" else []
    expected = [
        (row_id, label)
        for row_id, ts in make_timestamps()
        for label in find_covering_intervals(ts) or unmatched
    ]
    assert_same_rows(joined_df.select("id", "label").collect(), expected)


@pytest.mark.parametrize("bucket_days", [1, 32, 5000])
def test_with_covering_intervals_does_not_fan_out_rows(sides, bucket_days):
    result_df = with_covering_intervals(
        *sides, "moment", "begin", "end", "cover", bucket_days
    )
    expected = [
        (row_id, find_covering_intervals(ts) or None)
        for row_id, ts in make_timestamps()
    ]
    assert (
        sorted(map(tuple, result_df.select("id", "cover.label").collect())) == expected
    )


@pytest.mark.parametrize(
    ("count", "join"), [(3, "BroadcastHashJoin"), (3_000, "SortMergeJoin")]
)
def test_open_ended_intervals_are_broadcast_only_if_all_buckets_fit(frame, count, join):
    intervals_df = frame(
        [(str(i), 1, date(1960, 1, 1), date.max) for i in range(count)], INTERVAL_SCHEMA
    )
    points_df = frame(
        [(year, datetime(year, 6, 1)) for year in (1959, 1965, 2024, 9999)],
        "id int, moment timestamp_ntz",
    )
    joined_df = interval_join(
        points_df, intervals_df, "moment", "begin", "end", "inner"
    )
    assert join in get_physical_plan(joined_df)
    assert dict(joined_df.groupBy("id").count().collect()) == {
        1965: count,
        2024: count,
        9999: count,
    }


@pytest.mark.usefixtures("as_if_large")
def test_interval_join_avoids_nested_loop_join(sides):
    plan = get_physical_plan(interval_join(*sides, "moment", "begin", "end"))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan
