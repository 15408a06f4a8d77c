"""Range-join dates or timestamps to half-open intervals, ``start <= point < end``, without a nested loop join.

Time is divided into buckets of a fixed number of days, and each interval is exploded into the buckets it
overlaps. A point falls in exactly one bucket, so a hash join on the bucket finds each candidate once.
Intervals that are empty, reversed or have a null bound match nothing. Bucket width only affects performance:
at 32 days, a month-long interval takes two rows. Bucket IDs wrap around after ``BUCKETS`` (every 45 years at
that width), so even an interval ending in the year 9999 produces at most ``BUCKETS`` rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import CODE_LIST_BYTES, join_code_table
from martwright.operators.sizing import fits_in_bytes
from martwright.workspace import materialize

BUCKET_DAYS = 32
BUCKETS = 512

_BUCKET = "_bucket"


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_col: str,
    start_col: str,
    end_col: str,
    how: str = "left",
    bucket_days: int = BUCKET_DAYS,
) -> DataFrame:
    """Join each point to every interval that contains it; ``how="left"`` keeps unmatched points with nulls."""
    return join_code_table(
        points.withColumn(_BUCKET, _bucket(point_col, bucket_days)),
        _explode_by_bucket(intervals, start_col, end_col, bucket_days),
        _BUCKET,
        how,
        condition=_in_interval(F.col(start_col), F.col(point_col), F.col(end_col)),
    ).drop(_BUCKET)


def with_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    point_col: str,
    start_col: str,
    end_col: str,
    output_col: str,
    bucket_days: int = BUCKET_DAYS,
) -> DataFrame:
    """Add the intervals that contain each point as the array ``output_col``, preserving the row count.

    The array is sorted by the columns of ``intervals`` and is null if nothing matches. Overlaps are
    resolved before the join by splitting the intervals into disjoint segments with constant coverage.
    """
    bucket_intervals = F.col("_touching")
    per_bucket = (
        _explode_by_bucket(intervals, start_col, end_col, bucket_days)
        .groupBy(_BUCKET)
        .agg(
            F.sort_array(F.collect_list(F.struct(*intervals.columns))).alias(
                "_touching"
            )
        )
        .withColumn(
            "_edges",
            F.sort_array(
                F.array_union(bucket_intervals[start_col], bucket_intervals[end_col])
            ),
        )
    )
    segments = (
        per_bucket.select("*", F.posexplode("_edges").alias("_position", "_from"))
        .select(
            _BUCKET,
            "_from",
            F.get("_edges", F.col("_position") + 1).alias("_until"),
            F.filter(
                bucket_intervals,
                lambda x: _in_interval(x[start_col], F.col("_from"), x[end_col]),
            ).alias(output_col),
        )
        .filter(F.size(output_col) > 0)
    )
    return join_code_table(
        points.withColumn(_BUCKET, _bucket(point_col, bucket_days)),
        segments,
        _BUCKET,
        condition=_in_interval(F.col("_from"), F.col(point_col), F.col("_until")),
    ).drop(_BUCKET, "_from", "_until")


def _in_interval(start: Column, point: Column, end: Column) -> Column:
    return (start <= point) & (point < end)


def _bucket(time_col: str, bucket_days: int) -> Column:
    return F.pmod(_buckets_since_epoch(time_col, bucket_days), BUCKETS)


def _buckets_since_epoch(time_col: str, bucket_days: int) -> Column:
    return F.floor(F.unix_date(F.to_date(time_col)) / bucket_days)


def _explode_by_bucket(
    intervals: DataFrame, start_col: str, end_col: str, bucket_days: int
) -> DataFrame:
    """Explode each interval into one row per bucket it overlaps.

    Unless the result is guaranteed to be small, it is materialized so that its size is known.
    """
    first = _buckets_since_epoch(start_col, bucket_days)
    last = _buckets_since_epoch(end_col, bucket_days)
    bucket_id = F.explode(F.sequence(first, F.least(last, first + BUCKETS - 1)))
    exploded = intervals.filter(F.col(start_col) < F.col(end_col)).withColumn(
        _BUCKET, bucket_id
    )
    exploded = exploded.withColumn(_BUCKET, F.pmod(_BUCKET, BUCKETS))
    return (
        exploded
        if fits_in_bytes(intervals, CODE_LIST_BYTES // BUCKETS)
        else materialize(exploded, "interval-buckets")
    )
