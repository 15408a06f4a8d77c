"""An append-only log of a stream's rows, for jobs that need the full history of a key.

The state store would keep all rows of a key in one task indefinitely. A table lets the batch operators
split a hot key, and partitioning by ``key_block`` limits each micro-batch to reading the affected key ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import is_among
from martwright.operators.joins import filter_by_keys
from martwright.sources import Target
from martwright.sources.target import get_partition_values
from martwright.workspace import materialize


def append_and_read_history(
    target: Target, table: str, batch_df: DataFrame, batch_id: int, key: str
) -> DataFrame:
    """Append ``batch_df`` to ``table`` and return all distinct rows, old and new, for the keys in the batch.

    ``is_new`` flags rows first seen in this batch. A batch replayed after a failure appends its rows
    again with the same ``batch_id``, so the result is unchanged.
    """
    incoming_df = materialize(batch_df, "arrived", target.spark)
    target.append(
        table,
        incoming_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        partition_by="key_block",
    )
    pruned_df = target.read(table).filter(
        is_among("key_block", get_partition_values(incoming_df, "key_block"))
    )
    history_df = filter_by_keys(pruned_df, incoming_df, key)
    return materialize(
        history_df.groupBy(*batch_df.columns).agg(
            (F.min("batch_id") == batch_id).alias("is_new")
        ),
        "recalled",
    )
