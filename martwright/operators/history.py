"""Build type 2 slowly changing dimension (SCD2) validity intervals from dated record snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordered import OrderedGroups, lead, lag, row_number


def version_history(
    snapshots: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Return one row per version of each ``key``, valid from its ``time_col`` until the next version's (exclusive).

    ``snapshots`` must have one row per key and time. A version starts at a key's first snapshot and whenever
    any of ``tracked_cols`` changes, using null-safe equality. ``like`` is used to detect hot keys.
    """
    tracked_values = F.struct(*tracked_cols)
    return (
        OrderedGroups.of(
            snapshots.select(key, time_col, *tracked_cols), [key], [time_col], like=like
        )
        .scan(before=lag(tracked_values))
        .filter(~tracked_values.eqNullSafe(F.col("before")))
        .scan(version_no=row_number(), valid_to=lead(F.col(time_col)))
        .rows.select(
            key,
            F.col("version_no").cast("int"),
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
