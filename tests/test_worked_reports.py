"""Edge-case tests for reports and audits, using small inputs with hand-calculated results."""

from datetime import date, datetime

import pytest

from martwright.plans.calendar import dim_date
from martwright.plans.release_grain import release_price_as_of
from martwright.quality.keys import key_cast_audit
from martwright.quality.orders import price_conflict_audit, ship_to_variant_audit
from martwright.quality.releases import sales_attribution_audit, shipment_reconciliation
from martwright.reports.backlog import (
    backlog_aging,
    backlog_at_period_end,
    order_fulfilment_status,
)
from martwright.reports.deliveries import schedule_stability
from martwright.reports.freight import customer_freight_burden, freight_allocation
from martwright.reports.products import part_abc_classes
from tests.comparison import assert_same_rows
from tests.extracts import make_order, make_release, write_extract

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
PERIODS = [("2024-01", 1, JANUARY, FEBRUARY), ("2024-02", 1, FEBRUARY, MARCH)]
ONE_LINE = {
    "sales_po_line": [("1", "1", "1")],
    "sales_po": [make_order("1", customer=7)],
}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on an extract of the given rows and collects the output."""
    return lambda job, **tables: job(spark, write_extract(tmp_path, **tables)).collect()


def test_backlog_assigns_ship_due_and_order_dates_at_cutoff_to_next_period(result):
    backlog = result(
        backlog_at_period_end,
        sales_release=[
            make_release("1", "1", "10", "10", ship="2024-02-01", due="2024-02-01"),
            make_release(
                "2", "1", "100", "40", ship="2024-01-31T23:59:59", due="2024-01-31"
            ),
            make_release("3", "2", "1000", "5"),
            make_release("4", "1", "TBC", "0"),
        ],
        sales_po_line=[("1", "1", None), ("2", "2", None)],
        sales_po=[
            make_order("1", placed="2024-01-05"),
            make_order("2", placed="2024-02-01"),
        ],
        fiscal_period=[
            *PERIODS,
            ("reversed", 1, MARCH, JANUARY),
            ("open", 1, MARCH, None),
        ],
    )
    assert_same_rows(
        backlog,
        [
            ("reversed", 0, 0.0, 0.0),
            ("2024-01", 2, 70.0, 60.0),
            ("2024-02", 2, 1060.0, 60.0),
        ],
    )


def test_aging_buckets_end_on_days_0_30_60_and_90(result):
    due_dates = [
        "2025-01-01",
        "2024-12-31T23:59",
        "2024-12-02",
        "2024-12-01",
        "2024-11-02",
        "2024-11-01",
    ]
    due_dates += ["2024-10-03", "2024-10-02", None]
    releases = [
        make_release(str(n), quantity=str(2**n), due=due_date)
        for n, due_date in enumerate(due_dates)
    ]
    buckets = {
        "not_due": (1, 1),
        "1-30": (2, 6),
        "31-60": (2, 24),
        "61-90": (2, 96),
        "over_90": (1, 128),
    }
    assert_same_rows(
        result(
            backlog_aging,
            sales_release=releases,
            sales_price=[("1", 0.5, None)],
            **ONE_LINE,
        ),
        [
            (7, bucket, count, float(units), units / 2)
            for bucket, (count, units) in (buckets | {"undated": (1, 256)}).items()
        ],
    )


def test_freight_is_prorated_split_evenly_or_left_unallocated(result):
    allocations = result(
        freight_allocation,
        sales_release=[
            make_release(key, shipped=units)
            for key, units in zip("12345", ["30", "10", "0", "-4", "TBC"])
        ],
        sales_shipper=[("1", 80.0), ("1", 80.0), ("02", -9.0), ("3", 5.0), ("4", None)],
        sales_shipper_line=[
            *(("1", key) for key in "11239"),
            *(("2", key) for key in "45"),
            ("3", "9"),
            ("4", "1"),
        ],
    )
    prorated_rows = [
        ("1", "1", 0.75, 60.0),
        ("1", "2", 0.25, 20.0),
        ("1", "3", 0.0, 0.0),
        ("4", "1", 1.0, None),
    ]
    assert_same_rows(
        allocations,
        [
            *prorated_rows,
            ("02", "4", 0.5, -4.5),
            ("02", "5", 0.5, -4.5),
            ("3", None, 1.0, 5.0),
        ],
    )


def test_as_of_price_applies_from_effective_date_and_breaks_ties_by_highest_price(
    result,
):
    priced_releases = result(
        release_price_as_of,
        sales_release=[
            make_release("1", ship="2024-02-01", due="2024-01-15"),
            make_release("2", ship="2024-01-31T23:59"),
            make_release("3", due="2023-12-31"),
            make_release("4"),
        ],
        sales_price=[
            ("1", 9.0, None),
            ("1", 5.0, JANUARY),
            *[("1", price, FEBRUARY) for price in (2.0, 3.0, None)],
        ],
    )
    assert_same_rows(
        priced_releases,
        [
            ("1", FEBRUARY, FEBRUARY, 3.0, 30.0),
            ("2", date(2024, 1, 31), JANUARY, 5.0, 50.0),
            ("3", date(2023, 12, 31), None, None, None),
            ("4", None, None, None, None),
        ],
    )


def test_abc_class_changes_when_preceding_cumulative_share_equals_threshold(result):
    quantities = {"1": "80", "2": "5", "3": "10", "4": "5", "5": "-3"}
    classes = result(
        part_abc_classes,
        sales_release=[
            make_release(key, key, quantity) for key, quantity in quantities.items()
        ],
        sales_po_line=[(key, None, key) for key in quantities],
        sales_price=[(key, 1.0, None) for key in quantities],
    )
    expected = [
        (1, 80.0, 1, 0.8, "A"),
        (3, 10.0, 2, 0.9, "B"),
        (2, 5.0, 3, 0.95, "B"),
        (4, 5.0, 4, 1.0, "C"),
    ]
    assert_same_rows(classes, expected)


def test_orders_are_classified_by_fulfilment_status(result):
    orders = result(
        order_fulfilment_status,
        sales_po=[make_order(key, status="1") for key in [*"12345", "N/A"]],
        sales_po_status=[("01", "Open")],
        sales_po_line=[(key, key, None) for key in [*"12345", "N/A"]],
        sales_release=[
            *[
                make_release("20", "2", "TBC"),
                make_release("21", "2", due="2024-03-01"),
            ],
            make_release("30", "3", "10", "12"),
            *[
                make_release("40", "4", "10", "10", due="2024-01-01"),
                make_release("41", "4", "6", due="2024-02-01"),
            ],
            make_release("50", "5", "10", "-1"),
        ],
    )
    assert_same_rows(
        orders,
        [
            ("N/A", "Open", 0, 0, 0, 0.0, None, "empty"),
            ("1", "Open", 1, 0, 0, 0.0, None, "empty"),
            ("2", "Open", 1, 2, 1, 10.0, datetime(2024, 3, 1), "unknown"),
            ("3", "Open", 1, 1, 0, 0.0, None, "complete"),
            ("4", "Open", 1, 2, 1, 6.0, datetime(2024, 2, 1), "partial"),
            ("5", "Open", 1, 1, 1, 11.0, None, "unshipped"),
        ],
    )


def test_key_cast_audit_classifies_key_strings(result):
    canonical_keys = ["7", "7", "-2147483648", "0"]
    noncanonical_keys = [" 7", "+7", "007", "-0", "\t8\x7f"]
    out_of_range_keys = ["2147483648", "9" * 40]
    malformed_keys = ["", "7.0", "７", "-", "1 2", "K-7"]
    keys = [
        None,
        *canonical_keys,
        *noncanonical_keys,
        *out_of_range_keys,
        *malformed_keys,
    ]
    audit_rows = result(key_cast_audit, sales_price=[(key, 1.0, None) for key in keys])
    assert len(audit_rows) == 13
    assert [tuple(row) for row in audit_rows if any(row[2:])] == [
        ("sales_price", "po_line_key", 1, 4, 5, 2, 6, 4)
    ]


def test_dim_date_has_one_row_per_referenced_date_with_min_period(result):
    date_rows = result(
        dim_date,
        sales_release=[
            make_release("1", ship="2024-01-31T23:00", due="2099-12-31"),
            make_release("2", ship="2024-01-31"),
        ],
        sales_po=[make_order("1", placed="2024-02-04")],
        fiscal_period=[*PERIODS, ("2023-13", 4, JANUARY, FEBRUARY)],
    )
    assert_same_rows(
        date_rows,
        [
            (date(2024, 1, 31), 2024, 1, 3, "2023", "Q4", "2023-13"),
            (date(2024, 2, 4), 2024, 2, 7, "2024", "Q1", "2024-02"),
            (date(2099, 12, 31), 2099, 12, 4, None, None, None),
        ],
    )


def test_ship_to_variants_are_grouped_by_customer_and_normalized_code(result):
    addresses = [
        (7, "Dock 1"),
        (7, "DOCK1"),
        (7, "DOCK1"),
        (7, "HQ"),
        (8, "hq"),
        (9, "a"),
        (9, "A "),
        (None, "A"),
    ]
    orders = [make_order("1", 7), make_order("1", 7), make_order("2", 7)]
    variants = result(
        ship_to_variant_audit, customer_address=addresses, sales_po=orders
    )
    assert_same_rows(variants, [(7, "DOCK1", 2, "DOCK1", 2), (9, "A", 2, "A ", 0)])


def test_price_conflicts_are_reported_only_for_latest_effective_date(result):
    resolved_prices = [
        ("2", 1.0, JANUARY),
        ("2", 2.0, JANUARY),
        ("2", 3.0, MARCH),
        ("2", 3.0, MARCH),
        ("2", None, MARCH),
    ]
    conflicting_prices = [
        ("1", 9.0, JANUARY),
        ("1", 2.0, MARCH),
        ("01", 2.5, MARCH),
        ("3", 1.0, None),
        ("3", 4.0, None),
    ]
    releases = [make_release("1"), make_release("2")]
    conflicts = result(
        price_conflict_audit,
        sales_price=resolved_prices + conflicting_prices,
        sales_release=releases,
    )
    assert_same_rows(
        conflicts,
        [(1, MARCH, 2, 2.0, 2.5, 20.0, 10.0), (3, None, 2, 1.0, 4.0, 0.0, 0.0)],
    )


def test_reconciliation_flags_undocumented_and_unbooked_shipments(result):
    findings = result(
        shipment_reconciliation,
        sales_release=[
            make_release(key, shipped=units)
            for key, units in zip("12345", ["5", "5", "0", "0", "TBC"])
        ],
        sales_shipper=[("1", None)],
        sales_shipper_line=[
            ("1", "1"),
            ("404", "2"),
            ("1", "3"),
            ("01", "3"),
            ("1", "5"),
        ],
    )
    assert_same_rows(
        findings,
        [("2", None, 5.0, 0, "undocumented"), ("3", None, 0.0, 1, "not_booked")],
    )


def test_attribution_audit_groups_sales_by_join_match_status(result):
    audit_rows = result(
        sales_attribution_audit,
        sales_release=[make_release(key, key, ship="2024-01-09") for key in "1234"]
        + [make_release("5", "1", "3")],
        sales_po_line=[("1", "1", "1"), ("2", "2", "404"), ("3", "404", "1")],
        sales_po=[make_order("1", customer=7), make_order("2", customer=404)],
        customer_address=[(7, "HQ"), (7, "DOCK")],
        part_master=[("1", "P", None, "A")],
        sales_price=[("1", 2.0, None), ("3", 5.0, None)],
        fiscal_period=PERIODS,
    )
    assert_same_rows(
        audit_rows,
        [
            ("2024-01", True, True, True, True, 1, 10.0, 20.0),
            ("2024-01", True, False, False, False, 1, 10.0, 0.0),
            ("2024-01", False, False, True, True, 1, 10.0, 50.0),
            (None, True, True, True, True, 1, 3.0, 6.0),
        ],
    )


def test_schedule_stability_sums_due_date_shifts_and_ignores_time_of_day(result):
    due_dates = ["2024-05-10", None, "2024-05-03", "2024-05-03T09:00", "2024-05-10"]
    versions = [
        make_release("1", due=due_date, saved=f"2024-01-0{day}")
        for day, due_date in enumerate(due_dates, start=1)
    ]
    unchanged_releases = [make_release(key, due="2024-05-01") for key in "2234"]
    stability = result(
        schedule_stability, sales_release=versions + unchanged_releases, **ONE_LINE
    )
    assert_same_rows(stability, [(7, 4, 1, 1, 1, 14, 0.75)])


def test_freight_burden_divides_freight_by_value_of_deliveries_with_freight(result):
    deliveries = [
        ("10", "2023-12-31"),
        ("30", "2024-01-01"),
        ("99", "2024-01-01"),
        ("0", "2022-01-01"),
    ]
    freight_burden = result(
        customer_freight_burden,
        sales_release=[
            make_release(key, shipped=units, ship=ship_date)
            for key, (units, ship_date) in zip("1234", deliveries)
        ],
        sales_shipper=[("1", 8.0), ("2", 9.0), ("3", 4.0)],
        sales_shipper_line=[("1", "1"), ("1", "2"), ("2", "2"), ("3", "4")],
        sales_price=[("1", 2.0, None)],
        **ONE_LINE,
    )
    expected = [
        (7, 2022, 1, 0.0, 4.0, None),
        (7, 2023, 1, 20.0, 2.0, 0.1),
        (7, 2024, 1, 60.0, 15.0, 0.25),
    ]
    assert_same_rows(freight_burden, expected)
