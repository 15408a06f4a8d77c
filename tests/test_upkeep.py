"""Tests for incremental loads and other jobs that update previously stored tables."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martwright.definitions import get_job_sql
from martwright.plans.fact import FACT_TABLE, build_fact
from martwright.plans.incremental import (
    REFRESHED_TABLES,
    backfill_periods,
    compare_loads,
    refresh_fact,
    store_fact_by_period,
)
from martwright.plans.part_keys import add_inferred_members, load_master_members
from martwright.plans.release_grain import EXPORT_TABLE, sales_wide_export
from martwright.plans.release_versions import upsert_releases
from martwright.quality.fan_out import fact_reconciliation
from martwright.quality.releases import CLEAN_TABLE, release_quarantine
from martwright.sources import Sources
from martwright.sources.schemas import SOURCE_SCHEMAS
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.extracts import make_order, make_release, write_extract

MONTHS = [
    (f"2024-0{month}", 1, date(2024, month, 1), date(2024, month + 1, 1))
    for month in (1, 2, 3)
]
JANUARY, FEBRUARY, MARCH = (
    make_release(str(month), str(month), ship=f"2024-0{month}-10")
    for month in (1, 2, 3)
)


@pytest.fixture
def extract(spark, tmp_path_factory):
    """Return a factory that builds Sources from the given rows, with three PO lines and monthly periods by default."""
    default_tables = {
        "sales_po_line": [(key, None, None) for key in "123"],
        "fiscal_period": MONTHS,
    }
    return lambda **tables: Sources.of(
        spark,
        write_extract(tmp_path_factory.mktemp("extract"), **default_tables | tables),
    )


def get_input_files(df, condition: str = "true") -> set[str]:
    return {
        row[0] for row in df.filter(condition).select(F.input_file_name()).collect()
    }


def test_incremental_refresh_matches_full_load_and_is_idempotent(
    spark, awkward, target
):
    sources = Sources.of(spark, awkward)
    releases_df = sources["sales_release"]
    prices_df = sources["sales_price"]
    is_new_release = F.year("update_date") > 2023
    is_new_price = F.year("effective_date").eqNullSafe(2024)
    initial_tables = {
        "sales_release": releases_df.filter(~is_new_release),
        "sales_price": prices_df.filter(~is_new_price),
    }
    store_fact_by_period(sources.replacing(**initial_tables), target)
    increment = {
        "sales_release": releases_df.filter(is_new_release),
        "sales_price": prices_df.filter(is_new_price),
    }
    for _ in range(2):
        assert_matches_sql(
            refresh_fact(sources, target, increment),
            awkward,
            get_job_sql("fact_sales_release"),
        )


def test_refresh_reads_only_affected_partitions_and_replay_writes_nothing(
    extract, target
):
    initial_df = store_fact_by_period(
        extract(sales_release=[JANUARY, FEBRUARY]), target
    )
    # Deliberately corrupt the January partition so that any read of it fails.
    Path(urlparse(*get_input_files(initial_df, "Period = '2024-01'")).path).write_text(
        "not to be read"
    )
    moved_release = make_release("2", "2", ship="2024-03-20")
    sources = extract(sales_release=[JANUARY, moved_release])
    increment = extract(sales_release=[FEBRUARY, moved_release])
    fact_df = refresh_fact(
        sources, target, {"sales_release": increment["sales_release"]}
    )
    assert fact_df.filter("Period > '2024-01'").select(
        "release_key", "Period"
    ).collect() == [("2", "2024-03")]
    files_before = set(fact_df.inputFiles())
    assert (
        set(
            refresh_fact(
                sources, target, {"sales_release": increment["sales_release"]}
            ).inputFiles()
        )
        == files_before
    )


def test_refresh_applies_late_arriving_rows_from_each_table(extract, target):
    def make_related_rows(index: int) -> dict[str, tuple]:
        key = str(index)
        return {
            "customer_address": (index, "DOCK"),
            "sales_po": make_order(key, customer=index),
            "part_master": (key, "P", None, "A"),
            "sales_shipper": (key, 5.0),
            "sales_po_line": (key, f"0{key}", f"+{key}"),
            "sales_price": (f" {key}", 2.0, None),
            "sales_shipper_line": (f"00{key}", f"{key} "),
            "sales_release": make_release(key, key),
        }

    # Each release has its own row in every table. In each table, the row for exactly one release arrives late.
    row_sets = {
        table: make_related_rows(index) for index, table in enumerate(REFRESHED_TABLES)
    }
    initial_sources = extract(
        **{
            table: [
                rows[table]
                for late_table, rows in row_sets.items()
                if late_table != table
            ]
            for table in row_sets
        }
    )
    full_sources = extract(
        **{table: [rows[table] for rows in row_sets.values()] for table in row_sets}
    )
    late_sources = extract(**{table: [rows[table]] for table, rows in row_sets.items()})
    joined_columns = [
        "po_key",
        "part_key",
        "customer_address_no",
        "shipper_key",
        "Price",
    ]
    assert (
        store_fact_by_period(initial_sources, target)
        .dropna(subset=joined_columns)
        .isEmpty()
    )
    fact_df = refresh_fact(
        full_sources, target, {table: late_sources[table] for table in row_sets}
    )
    assert_same_rows(
        fact_df.select(*joined_columns).collect(),
        [(str(n), str(n), n, str(n), 2.0) for n in range(len(row_sets))],
    )


def test_refresh_rejects_changes_to_unsupported_tables(extract, target):
    sources = extract()
    with pytest.raises(ValueError, match="fiscal_period"):
        refresh_fact(sources, target, {"fiscal_period": sources["fiscal_period"]})


def test_first_price_replaces_unpriced_rows_without_rewriting_other_partitions(
    extract, target
):
    january_files = get_input_files(
        store_fact_by_period(extract(sales_release=[JANUARY, FEBRUARY]), target),
        "Period = '2024-01'",
    )
    sources = extract(
        sales_release=[JANUARY, FEBRUARY], sales_price=[("02", 3.0, None)]
    )
    fact_df = refresh_fact(sources, target, {"sales_price": sources["sales_price"]})
    assert_same_rows(
        fact_df.select("release_key", "amount").collect(), [("1", None), ("2", 30.0)]
    )
    assert get_input_files(fact_df, "Period = '2024-01'") == january_files


def test_backfill_overwrites_or_clears_only_requested_periods(extract, target):
    initial_df = store_fact_by_period(
        extract(sales_release=[JANUARY, FEBRUARY, MARCH, make_release("4")]), target
    )
    other_periods_filter = "Period IS NULL OR Period = '2024-01'"
    files_before = get_input_files(initial_df, other_periods_filter)
    sources = extract(
        sales_release=[JANUARY, JANUARY, FEBRUARY, FEBRUARY],
        sales_price=[("2", 3.0, None)],
    )
    for _ in range(2):
        assert_same_rows(
            backfill_periods(sources, target, ["2024-02", "2024-03"]).collect(),
            [
                (None, False, 1, 0.0, 0.0),
                ("2024-01", False, 1, 0.0, 0.0),
                ("2024-02", True, 2, 0.0, 60.0),
            ],
        )
    assert (
        get_input_files(target.read(FACT_TABLE), other_periods_filter) == files_before
    )


def test_compare_loads_counts_each_duplicate_row(extract):
    old_df = build_fact(
        extract(
            sales_release=[JANUARY] * 3
            + [FEBRUARY] * 2
            + [make_release("4", quantity="5")]
        )
    )
    new_df = build_fact(
        extract(sales_release=[JANUARY] * 5 + [MARCH, make_release("4", quantity="6")])
    )
    assert_same_rows(
        compare_loads(old_df, new_df).collect(),
        [
            ("2024-01", 3, 2, 0),
            ("2024-02", 0, 0, 2),
            ("2024-03", 0, 1, 0),
            (None, 0, 1, 1),
        ],
    )


@pytest.mark.parametrize("years", [(2022, 2024, 2023, 2022), (2024, 2024, 2023, 2022)])
def test_upsert_keeps_latest_versions_regardless_of_batch_order(
    spark, awkward, target, years
):
    releases_df = Sources.of(spark, awkward)["sales_release"]
    for year in years:
        current_df = upsert_releases(
            target,
            releases_df.filter(F.least(F.year("update_date"), F.lit(2024)) == year),
        )
    assert_matches_sql(current_df, awkward, get_job_sql("current_releases"))


def test_upsert_rewrites_only_key_ranges_with_applied_changes(frame, target):
    schema = SOURCE_SCHEMAS["sales_release"]
    high_key = str(2**25)
    files_before = get_input_files(
        upsert_releases(
            target,
            frame(
                [make_release("1"), make_release(high_key, ship="2024-01-05")], schema
            ),
        )
    )
    stale_row = make_release("1", saved="2023-01-01")
    newer_row = make_release(high_key, saved="2024-02-01")
    current_df = upsert_releases(target, frame([stale_row, newer_row], schema))
    assert_same_rows(
        current_df.select("release_key", "ship_date", "update_date").collect(),
        [("1", None, datetime(2024, 1, 1)), (high_key, None, datetime(2024, 2, 1))],
    )
    assert get_input_files(current_df) & files_before == get_input_files(
        current_df, "release_key = '1'"
    )


def test_surrogate_keys_are_stable_across_loads(extract, target):
    def collect_members(df) -> dict:
        return {
            row.part_key: (row.part_sk, row.member_kind, row.item_no)
            for row in df.collect()
        }

    initial_sources = extract(
        part_master=[("5", "P", None, "A"), ("9", "Q", None, "A")],
        sales_po_line=[("1", None, "07")],
    )
    initial_members = collect_members(load_master_members(initial_sources, target))
    assert initial_members == {
        None: (0, "unknown", None),
        5: (1, "master", "P-A"),
        9: (2, "master", "Q-A"),
    }
    assert collect_members(
        add_inferred_members(initial_sources, target)
    ) == initial_members | {7: (3, "inferred", None)}

    updated_sources = extract(
        part_master=[
            ("1", "N", None, "A"),
            ("5", "P", None, "B"),
            ("7", "R", None, "A"),
        ]
    )
    expected_changes = {
        5: (1, "master", "P-B"),
        7: (3, "master", "R-A"),
        1: (4, "master", "N-A"),
    }
    assert (
        collect_members(load_master_members(updated_sources, target))
        == initial_members | expected_changes
    )


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, extract, target
):
    notes_path = Path(
        urlparse(spark.catalog.getDatabase(target.namespace).locationUri).path,
        "notes.txt",
    )
    notes_path.write_text("kept")
    sales_wide_export(spark, extract(sales_release=[JANUARY]), target)
    exported_df = sales_wide_export(
        spark, extract(sales_release=[MARCH, make_release("4")]), target
    )
    [export_dir] = {
        Path(urlparse(file).path).parents[1] for file in get_input_files(exported_df)
    }
    assert {path.name for path in export_dir.iterdir() if path.is_dir()} == {
        "ship_month=2024-03",
        "ship_month=undated",
    }
    assert_same_rows(
        target.read(EXPORT_TABLE).select("release_key").collect(), [("3",), ("4",)]
    )
    assert notes_path.read_text() == "kept"


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward, target):
    quarantined_df = release_quarantine(spark, awkward, target).drop("reason")
    combined_df = target.read(CLEAN_TABLE).unionByName(quarantined_df)
    assert_same_rows(
        combined_df.collect(), Sources.of(spark, awkward)["sales_release"].collect()
    )
