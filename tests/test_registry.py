"""Tests for registering the tables of a source namespace as temporary views."""

import pytest
from pyspark.errors import AnalysisException

from martwright.sources.catalog import qualify_table_name
from martwright.sources.registry import (
    MissingSourcesError,
    Status,
    register_sources,
    source_status,
)
from martwright.sources.schemas import SOURCE_VIEWS
from martwright.sources.tables import resolve_namespace
from tests.comparison import assert_same_rows
from tests.extracts import make_order, write_table


@pytest.fixture(scope="module")
def whole(spark, awkward) -> str:
    return resolve_namespace(spark, awkward)


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory) -> str:
    """Create a namespace with only a valid orders table, a corrupt order lines file and an unrelated table."""
    source_dir = tmp_path_factory.mktemp("faulty")
    write_table(
        source_dir / "sales_po.parquet", "sales_po", [make_order("1"), make_order("1")]
    )
    # Simulate a corrupt Parquet file.
    (source_dir / "sales_po_line.parquet").write_text("this is no Parquet file")
    namespace = resolve_namespace(spark, str(source_dir))
    spark.range(3).write.saveAsTable(qualify_table_name(namespace, "old_export"))
    return namespace


def test_view_matches_source_table_and_name_is_case_insensitive(spark, whole):
    register_sources(spark, whole)
    source_df = spark.read.table(qualify_table_name(whole, "sales_po"))
    for name in ("sales_po", "Sales_PO", "SALES_PO"):
        assert spark.read.table(name).dtypes == source_df.dtypes
    assert_same_rows(spark.read.table("Sales_PO").collect(), source_df.collect())


def test_temp_views_are_not_treated_as_sources(spark, whole):
    initial_entries = register_sources(spark, whole)
    spark.range(1).createOrReplaceTempView("somebody_elses_view")
    assert register_sources(spark, whole) == initial_entries
    assert [entry.status for entry in initial_entries] == [Status.REGISTERED] * len(
        SOURCE_VIEWS
    )


def test_registers_views_for_table_name_and_alias(spark, faulty):
    register_sources(spark, faulty, views={"OLD_Export": "Numbers"}, critical=())
    assert (
        spark.read.table("Numbers").count()
        == spark.read.table("old_export").count()
        == 3
    )
    spark.catalog.dropTempView("old_export")


def test_failures_are_reported_without_affecting_other_tables(spark, faulty, caplog):
    report = {row.source_table: row for row in source_status(spark, faulty).collect()}
    assert {table: (row.status, row.row_count) for table, row in report.items()} == {
        **dict.fromkeys(SOURCE_VIEWS, ("missing", None)),
        "sales_po": ("registered", 2),
        "sales_po_line": ("failed", None),
        "old_export": ("ignored", None),
    }
    assert {table for table, row in report.items() if row.critical_missing} == {
        "sales_po_line",
        "part_master",
    }
    assert {table for table, row in report.items() if row.error} == {"sales_po_line"}
    assert not spark.catalog.tableExists("old_export")
    assert "cannot be opened" in caplog.text
    assert "critical sources not registered" in caplog.text


def test_drops_stale_view_when_table_is_missing(spark, whole, faulty):
    register_sources(spark, whole)
    register_sources(spark, faulty)
    assert not spark.catalog.tableExists("Part_Master")


def test_strict_registration_raises_on_missing_critical_source(spark, faulty):
    with pytest.raises(MissingSourcesError, match="Part_Master"):
        register_sources(spark, faulty, strict=True)


def test_raises_when_namespace_cannot_be_listed(spark):
    with pytest.raises(AnalysisException, match="nowhere"):
        register_sources(spark, "nowhere")
