"""Aggregate expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum the non-null values as a double, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(column), F.lit(0.0))
