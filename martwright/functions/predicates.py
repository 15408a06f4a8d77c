"""Filter predicates that Spark can push down to a scan."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down and merges with a join's null check."""
    return reduce(and_, [F.col(column).isNotNull() for column in columns])


def is_among(column: Column | str, values: Collection) -> Column:
    """Null-safe ``isin``: never returns null, and ``None`` in ``values`` matches null."""
    column = F.col(column) if isinstance(column, str) else column
    in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )
