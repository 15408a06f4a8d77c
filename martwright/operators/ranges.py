"""Range partitioning that does not compute its input twice.

Spark's ``repartitionByRange`` runs the whole plan once just to sample the bounds. Here they come from a
stored table with a similar distribution, and each row is assigned to its partition by binary search.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import row_salt_seed
from martwright.operators.sizing import is_broadcastable, shuffle_partitions

_RANGE = "_range"


@dataclass(frozen=True)
class TimeRanges:
    """Ascending ranges of a date or timestamp ``column``, one per partition, and the ``bounds`` between them."""

    column: str
    tasks: int
    bounds: list[str]

    @classmethod
    def dividing(cls, df: DataFrame, column: str) -> "TimeRanges":
        """Compute ranges that split ``df`` into roughly equal partitions. This scans the column once."""
        spark = df.sparkSession
        num_partitions = shuffle_partitions(spark)
        if is_broadcastable(df):
            num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
        probabilities = _array_literal(
            [i / num_partitions for i in range(num_partitions)], "double"
        )
        quantiles = F.percentile_approx(
            _to_timestamp_or_min(column), probabilities, 20 * num_partitions
        ).cast("array<string>")
        return cls(column, num_partitions, (df.agg(quantiles).first()[0] or [])[1:])

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by these ranges, nulls first; a hot value is salted across several partitions."""
        if not self.bounds:
            return df.repartitionByRange(self.tasks, self.column)
        bounds = _timestamp_array(self.bounds)
        timestamp = _to_timestamp_or_min(self.column)
        range_id = F.col(_RANGE)
        assigned = df.withColumn(_RANGE, F.lit(0))
        for step in (
            2**power for power in reversed(range(len(self.bounds).bit_length()))
        ):
            increment = F.when(
                F.get(bounds, range_id + step - 1) < timestamp, step
            ).otherwise(0)
            assigned = assigned.withColumn(_RANGE, range_id + increment)
        bound_counts = Counter(self.bounds)
        ranges_spanned = F.get(
            _array_literal([bound_counts[bound] + 1 for bound in self.bounds], "int"),
            range_id,
        )
        tie_offset = F.when(
            F.get(bounds, range_id) == timestamp,
            F.pmod(row_salt_seed(df), ranges_spanned),
        ).otherwise(0)
        assigned = assigned.withColumn(_RANGE, (range_id + tie_offset).cast("int"))
        return assigned.repartitionById(self.tasks, _RANGE).drop(_RANGE)


def _to_timestamp_or_min(column: str) -> Column:
    return F.coalesce(
        F.col(column).cast("timestamp_ntz"), _timestamp_array(["0001-01-01"])[0]
    )


def _timestamp_array(timestamps: list[str]) -> Column:
    return _array_literal(timestamps, "timestamp_ntz")


def _array_literal(values: list, element_type: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
