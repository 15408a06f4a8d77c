"""Tests for load stages, target state after a failure, and fact table output on hand-verifiable data."""

from datetime import date, datetime
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from martwright.plans.dimensions import DIMENSIONS, build_orders, load_dimensions
from martwright.plans.fact import FACT_TABLE, build_fact, fact_sales_release, load_fact
from martwright.plans.load import (
    MART_TABLES,
    LoadValidationError,
    load_mart,
    publish_mart,
)
from martwright.quality.fan_out import DISAGREEMENT_TABLE, fact_reconciliation
from martwright.sources import Sources, Target
from martwright.sources.catalog import qualify_table_name
from martwright.sources.registry import MissingSourcesError, register_source_views
from martwright.sources.tables import resolve_namespace
from tests.comparison import assert_same_rows
from tests.extracts import make_order, make_release, write_extract


@pytest.fixture
def old_mart(spark, target) -> Target:
    """Simulate a previous load by seeding the target's six tables with a single column, so overwrites are detectable."""
    for table in MART_TABLES:
        target.replace(table, spark.range(1, numPartitions=1))
    return target


def create_namespace_without_table(spark, extract_dir: str, table: str) -> str:
    namespace = resolve_namespace(spark, extract_dir)
    spark.sql(f"DROP TABLE {qualify_table_name(namespace, table)}")
    return namespace


def get_overwritten_tables(target: Target) -> list[str]:
    return [table for table in MART_TABLES if target.read(table).columns != ["id"]]


def test_fact_fans_out_on_multiple_matches_and_has_nulls_for_unmatched_lookups(
    spark, tmp_path
):
    extract_dir = write_extract(
        tmp_path,
        sales_release=[
            make_release("1", " 01", "10", "4", ship="2023-01-02"),
            make_release("2", "2", "TBC", "1", ship="2023-02-01"),
            make_release("3", "1.0"),
        ],
        sales_po_line=[("1", "+5", "9"), ("2", "N/A", None), ("3", "5", "9")],
        sales_po=[make_order("05", customer=7), make_order("N/A", customer=7)],
        customer_address=[(7, "HQ"), (7, "HQ")],
        part_master=[("9", "PN-1", "Lever", "A")],
        sales_price=[("1", 2.0, None), ("1", 3.0, None)],
        sales_shipper=[("40", 8.0)],
        sales_shipper_line=[("040", "1"), ("41", "2")],
        fiscal_period=[("2023-01", 1, date(2023, 1, 2), date(2023, 2, 1))],
    )
    ship_date = datetime(2023, 1, 2)
    assert_same_rows(
        build_fact(Sources.of(spark, extract_dir)).collect(),
        [
            (
                "05",
                "9",
                7,
                "40",
                "1",
                10.0,
                4.0,
                6.0,
                2.0,
                20.0,
                ship_date,
                None,
                "2023-01",
                "Q1",
            ),
            (
                "05",
                "9",
                7,
                "40",
                "1",
                10.0,
                4.0,
                6.0,
                3.0,
                30.0,
                ship_date,
                None,
                "2023-01",
                "Q1",
            ),
            (
                None,
                None,
                None,
                None,
                "2",
                None,
                1.0,
                None,
                None,
                None,
                datetime(2023, 2, 1),
                None,
                None,
                None,
            ),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_fact_is_sorted_by_ship_date_and_hot_date_spans_multiple_files(spark, awkward):
    paths = sorted(fact_sales_release(spark, awkward).inputFiles())
    dates_per_file = [
        pq.read_table(urlparse(path).path)["ship_date"].to_pylist() for path in paths
    ]
    dates = [
        ship_date or datetime.min
        for file_dates in dates_per_file
        for ship_date in file_dates
    ]
    assert dates == sorted(dates)
    assert sum(datetime(2023, 12, 1) in file_dates for file_dates in dates_per_file) > 1


def test_dimension_failure_aborts_load_and_keeps_completed_dimensions(
    spark, awkward, old_mart
):
    with pytest.raises(AnalysisException, match="ERP_User") as exc_info:
        load_mart(
            spark, create_namespace_without_table(spark, awkward, "erp_user"), old_mart
        )
    assert exc_info.value.__notes__ == ["failed stage: dimensions"]
    assert get_overwritten_tables(old_mart) == ["dim_customer", "dim_shipper"]


def test_strict_load_writes_nothing_if_source_is_missing(spark, awkward, old_mart):
    with pytest.raises(MissingSourcesError, match="Sales_Price"):
        load_mart(
            spark,
            create_namespace_without_table(spark, awkward, "sales_price"),
            old_mart,
            strict=True,
        )
    assert get_overwritten_tables(old_mart) == []


def test_strict_load_writes_nothing_if_column_is_missing(spark, awkward, old_mart):
    namespace = create_namespace_without_table(spark, awkward, "sales_price")
    spark.sql(
        f"CREATE TABLE {qualify_table_name(namespace, 'sales_price')} (PO_Line_Key string, cost double) USING parquet"
    )
    with pytest.raises(LoadValidationError, match=r"\['sales_price.price'\]"):
        load_mart(spark, namespace, old_mart, strict=True)
    assert get_overwritten_tables(old_mart) == []


def test_extract_schema_is_inferred_from_parquet_files(spark, tmp_path, old_mart):
    extract_dir = write_extract(tmp_path)
    pq.write_table(
        pa.table({"po_line_key": ["1"], "a": [1], "b": [2], "c": [3]}),
        tmp_path / "sales_price.parquet",
    )
    assert (
        register_source_views(spark, extract_dir)
        .filter("source_table = 'sales_price'")
        .first()
        .column_count
        == 4
    )
    with pytest.raises(LoadValidationError, match=r"\['sales_price.price'\]"):
        load_mart(spark, resolve_namespace(spark, extract_dir), old_mart, strict=True)
    assert get_overwritten_tables(old_mart) == []


@pytest.mark.parametrize("large", [False, True])
def test_string_foreign_keys_match_numeric_keys_only_if_parseable(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    bigint_key = 2**40
    keys = list(map(str, range(24)))
    foreign_keys = [f" {bigint_key} ", f"+{bigint_key}", "N/A", f"{bigint_key}.0"] * 6
    extract_dir = write_extract(
        tmp_path,
        sales_po=[make_order(key) for key in keys],
        sales_po_line=[(key, key, None) for key in keys],
        sales_release=[make_release(key, key) for key in keys],
        erp_user=[(bigint_key, "Ada", "Park")],
        sales_po_type=[(bigint_key, "Spot")],
        customer_address=[(bigint_key, "HQ")],
    )
    orders = pq.read_table(tmp_path / "sales_po.parquet")
    for column in ("inside_sales", "po_type_key", "customer_address_no"):
        orders = orders.drop_columns(column).append_column(
            column, pa.array(foreign_keys)
        )
    pq.write_table(orders, tmp_path / "sales_po.parquet")

    sources = Sources.of(spark, extract_dir)
    parseable_by_key = {key: int(key) % 4 < 2 for key in keys}
    labels = [
        (key, "Ada Park", "Spot") if matched else (key, None, None)
        for key, matched in parseable_by_key.items()
    ]
    assert_same_rows(
        build_orders(sources).select("po_key", "Inside_Sales", "po_type").collect(),
        labels,
    )
    customers = [
        (key, bigint_key if matched else None)
        for key, matched in parseable_by_key.items()
    ]
    assert_same_rows(
        build_fact(sources).select("po_key", "customer_address_no").collect(), customers
    )


def test_truncated_extract_is_not_published(spark, tmp_path, old_mart):
    extract_dir = write_extract(tmp_path, customer_address=[(1, "HQ")])
    with pytest.raises(
        LoadValidationError, match="dim_shipper would shrink from 1 to 0 rows"
    ):
        publish_mart(spark, extract_dir, old_mart, max_shrink=0.1)
    assert get_overwritten_tables(old_mart) == []


def test_build_fact_accepts_numeric_key_and_quantity_columns(spark, tmp_path, frame):
    sources = Sources.of(
        spark, write_extract(tmp_path, part_master=[(" 9", "PN-1", "Lever", "A")])
    ).replacing(
        sales_release=frame(
            [(1, None, None, 7, Decimal("2.50"), 1)],
            "Release_Key bigint, Ship_Date date, Due_Date date, PO_Line_Key int, "
            "Quantity decimal(9, 2), Quantity_Shipped int",
        ),
        sales_po_line=frame(
            [(Decimal(7), None, 9)],
            "PO_Line_Key decimal(10, 0), PO_Key int, Part_Key int",
        ),
        sales_price=frame(
            [(7, Decimal("4.00"))], "PO_Line_Key int, Price decimal(9, 2)"
        ),
    )
    fact_df = build_fact(sources).select(
        "release_key", "part_key", "Quantity_Remaining", "amount"
    )
    assert_same_rows(fact_df.collect(), [(1, " 9", 1.5, 10.0)])


def test_publish_replaces_all_tables_or_none(spark, awkward, old_mart):
    with pytest.raises(AnalysisException, match="sales_price"):
        publish_mart(
            spark,
            create_namespace_without_table(spark, awkward, "sales_price"),
            old_mart,
        )
    assert get_overwritten_tables(old_mart) == []
    publish_mart(spark, awkward, old_mart)
    assert get_overwritten_tables(old_mart) == list(MART_TABLES)


def test_fact_is_not_written_if_dimension_is_missing(spark, awkward, target):
    sources = Sources.of(spark, awkward)
    load_dimensions(
        sources, target, [table for table in DIMENSIONS if table != "dim_part"]
    )
    with pytest.raises(AnalysisException, match="dim_part"):
        load_fact(sources, target)
    assert not target.exists(FACT_TABLE)


def test_reconciliation_detects_missing_duplicate_and_unexpected_rows(
    spark, tmp_path, target, frame
):
    extract_dir = write_extract(
        tmp_path,
        sales_release=[make_release(key) for key in "123"],
        sales_po_line=[("1", None, None)],
    )
    target.replace(
        FACT_TABLE, frame([("1",), ("2",), ("2",), ("4",)], "release_key string")
    )
    assert_same_rows(
        fact_reconciliation(spark, extract_dir, target).collect(),
        [
            ("agrees", 1, 1, 1),
            ("differs", 1, 1, 2),
            ("missing", 1, 1, 0),
            ("unexpected", 1, 0, 1),
        ],
    )
    mismatches_df = target.read(DISAGREEMENT_TABLE).select("release_key", "finding")
    assert_same_rows(
        mismatches_df.collect(),
        [("2", "differs"), ("3", "missing"), ("4", "unexpected")],
    )
