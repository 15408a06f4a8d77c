"""Exact quantiles computed from value counts, so that no task has to hold all values of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordered import OrderedGroups, group_sum, running_sum


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count each non-null value per group: ``rows_at``, cumulative ``rows_up_to`` and total ``rows_in_group``.

    Group the result by ``group_cols`` and aggregate it with :func:`percentile` or :func:`median`.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("rows_at"))
    )
    return (
        OrderedGroups.of(counts, group_cols, [value_col])
        .scan(
            rows_up_to=running_sum(F.col("rows_at")),
            rows_in_group=group_sum(F.col("rows_at")),
        )
        .rows
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("rows_in_group") * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("rows_up_to") * 2 > F.col("rows_in_group"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
