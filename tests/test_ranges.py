"""Tests for range partitioning with bounds computed from another table."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from martwright.operators.ranges import TimeRanges

SCHEMA = "id int, day date"
DAYS = [
    date(2024, 1, 1) + timedelta(100 if i % 3 == 0 else i % 365) for i in range(2_400)
]


def get_partition_assignments(ranges: TimeRanges, df) -> list[tuple[int, date]]:
    """Return each row's (partition ID, day) in sorted order, with null days mapped to ``date.min``."""
    assignments = ranges.distribute(df).select(F.spark_partition_id(), "day").collect()
    return sorted((partition_id, day or date.min) for partition_id, day in assignments)


def test_ranges_are_ordered_and_skewed_day_spans_multiple_partitions(
    frame, as_if_large
):
    ranges = TimeRanges.dividing(frame(list(enumerate(DAYS)), SCHEMA), "day")
    days = [*DAYS, None, None, date(1970, 1, 1), date(2099, 12, 31)]
    partition_ids, ordered_days = zip(
        *get_partition_assignments(ranges, frame(list(enumerate(days)), SCHEMA))
    )
    assert list(ordered_days) == sorted(day or date.min for day in days)
    assert (
        max(map(partition_ids.count, set(partition_ids))) < 2 * len(days) / ranges.tasks
    )


def test_rows_are_ordered_when_bounds_come_from_empty_table(frame, as_if_large):
    ranges = TimeRanges.dividing(frame([], SCHEMA), "day")
    assert [
        day
        for _, day in get_partition_assignments(
            ranges, frame(list(enumerate(DAYS)), SCHEMA)
        )
    ] == sorted(DAYS)
