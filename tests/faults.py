"""Fault injection helpers that simulate crashes at critical points of a write."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import Target
from martwright.sources.catalog import qualify_table_name, sql_literal
from martwright.sources.target import get_partition_values


class SimulatedCrash(Exception):
    """Raised to abort a run as if its process had been killed."""


@contextmanager
def stopping_before_statement(spark: SparkSession, number: int) -> Iterator[None]:
    """Exit the block just before it runs the SQL statement at zero-based index ``number``."""
    original_sql = spark.sql
    statement_counter = count()

    def run_or_crash(statement: str) -> DataFrame:
        if next(statement_counter) == number:
            raise SimulatedCrash
        return original_sql(statement)

    with patch.object(spark, "sql", run_or_crash), suppress(SimulatedCrash):
        yield


@contextmanager
def losing_partitions_in_a_swap() -> Iterator[None]:
    """Make a partition overwrite crash after the old files are deleted but before the new ones are in place."""

    def truncate_and_crash(target: Target, table: str, df: DataFrame) -> None:
        name = qualify_table_name(target.namespace, table)
        *data_cols, partition_col = target.spark.read.table(name).columns
        empty_sql = f"SELECT {', '.join(['NULL'] * len(data_cols))} LIMIT 0"
        for value in get_partition_values(df, partition_col):
            target.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({partition_col} = {sql_literal(value)}) {empty_sql}"
            )
        raise SimulatedCrash("made-up crash")

    with patch.object(Target, "_overwrite_partitions", truncate_and_crash):
        yield
