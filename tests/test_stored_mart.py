"""Tests for the table statistics of a stored mart. All test data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from martwright.operators.sizing import local_table
from martwright.plans.fact import FACT_TABLE
from martwright.plans.load import MART_TABLES, read_mart
from martwright.quality.stored_mart import get_mart_stats, get_table_stats
from martwright.sources import Target
from martwright.workspace import setting
from tests.comparison import assert_same_rows

SCHEMA = "key string, amount double, day timestamp_ntz"
ROWS = [
    ("1", float("nan"), None),
    ("1", float("nan"), None),
    (None, None, None),
    ("", 0.0, None),
]


@pytest.fixture
def mart(spark, target) -> Target:
    for table in MART_TABLES:
        target.replace(table, local_table(spark, ROWS, SCHEMA).coalesce(2))
    return target


def test_mart_stats_skip_row_decoding_and_handle_empty_tables(spark, mart):
    mart.replace("dim_po", local_table(spark, [], SCHEMA))
    mart.append("dim_part", local_table(spark, [], SCHEMA))
    for file_uri in mart.read(FACT_TABLE).inputFiles():
        # Corrupt the file so that any attempt to decode the fact rows would fail.
        path = Path(urlparse(file_uri).path)
        content = path.read_bytes()
        path.write_bytes(content[:4] + b"\xff" * 16 + content[20:])
        path.with_name(f".{path.name}.crc").unlink()
    expected = {table: (4, 6) for table in MART_TABLES} | {"dim_po": (0, 0)}
    for codegen_enabled in ("false", "true"):
        with setting(spark, "spark.sql.codegen.wholeStage", codegen_enabled):
            assert {
                row.table_name: (row.row_count, row.null_cells)
                for row in get_mart_stats(mart).collect()
            } == expected
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_mart_stats_include_partitioned_and_externally_written_tables(spark, mart):
    df = local_table(spark, ROWS, SCHEMA)
    mart.replace(FACT_TABLE, df, "key")
    spark.sql(f"DROP VIEW {mart.name('dim_po')}")
    df.write.saveAsTable(mart.name("dim_po"))
    assert [table for table in MART_TABLES if not mart.parquet_folder(table)] == [
        "dim_po",
        FACT_TABLE,
    ]
    assert_same_rows(
        get_mart_stats(mart).collect(), get_table_stats(read_mart(mart)).collect()
    )


def test_counts_are_correct_when_string_exceeds_parquet_statistics_limit(spark, mart):
    mart.replace(
        "dim_po",
        local_table(spark, [*ROWS, ("z" * 10_000, 1.0, None)], SCHEMA).coalesce(1),
    )
    assert get_mart_stats(mart).filter("table_name = 'dim_po'").collect() == [
        ("dim_po", "key,amount,day", 5, 7)
    ]
