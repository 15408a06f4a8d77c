"""Deduplication to the latest version of each record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Return the row with the highest version for each key. Rows with the same key and version must be identical.

    This uses an aggregation rather than a window, so the duplicates and versions of a hot key are reduced
    before the shuffle, and unused columns are pruned instead of shuffled.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in (key_col, version_col)
    ]
    return (
        df.groupBy(key_col)
        .agg(*latest_values, F.max(version_col).alias(version_col))
        .select(*df.columns)
    )
