"""Compaction of string keys, so that joins on their numeric form do not shuffle the same value twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact_key_text(df: DataFrame, key_col: str, numeric_col: str) -> DataFrame:
    """Set a string ``key_col`` to null wherever it equals ``numeric_col`` cast to a string."""
    compacted_key = F.when(
        ~F.col(key_col).eqNullSafe(F.col(numeric_col).cast("string")), F.col(key_col)
    )
    return (
        df.withColumn(key_col, compacted_key) if _is_string_column(df, key_col) else df
    )


def restore_key_text(df: DataFrame, key_col: str, numeric_col: str) -> DataFrame:
    """Undo :func:`compact_key_text`. A key that was originally null has no numeric value, so it stays null."""
    return (
        df.withColumn(key_col, F.coalesce(key_col, F.col(numeric_col).cast("string")))
        if _is_string_column(df, key_col)
        else df
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return df.select(column).dtypes[0][1] == "string"
