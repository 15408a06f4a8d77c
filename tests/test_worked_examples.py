"""Tests for tables and audits, using small inputs whose results can be verified by hand."""

from datetime import date, timedelta

from martwright.plans.customer_members import dim_customer_conformed
from martwright.plans.line_grain import dim_price_history, fact_line_milestones
from martwright.quality.timeliness import closed_period_changes, extract_volume_audit
from tests.comparison import assert_same_rows
from tests.extracts import make_order, make_release, write_extract

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_price_version_is_valid_until_next_price_change(spark, tmp_path):
    prices = [
        ("1", 9.0, None),
        ("1", 2.0, JANUARY),
        ("01", 2.0, FEBRUARY),
        ("1", 3.0, MARCH),
        ("1", 2.5, MARCH),
    ]
    assert_same_rows(
        dim_price_history(spark, write_extract(tmp_path, sales_price=prices)).collect(),
        [(1, 1, 2.0, JANUARY, MARCH, False), (1, 2, 3.0, MARCH, None, True)],
    )


def test_conformed_dimension_has_one_row_per_customer_with_most_frequent_code(
    spark, tmp_path
):
    addresses = [
        (1, "HQ"),
        (1, " HQ"),
        (1, "DOCK"),
        (2, "B"),
        (2, "A"),
        (3, " "),
        (None, "HQ"),
    ]
    extract_dir = write_extract(
        tmp_path,
        customer_address=addresses,
        sales_po=[make_order("1", 1), make_order("2", 4)],
    )
    assert_same_rows(
        dim_customer_conformed(spark, extract_dir).collect(),
        [
            (1, "master", "HQ", 2),
            (2, "master", "A", 2),
            (3, "master", None, 0),
            (4, "inferred", None, 0),
        ],
    )


def test_line_is_complete_only_when_all_releases_have_shipped(spark, tmp_path):
    first_releases = [
        make_release(line_key, line_key, shipped="10", ship="2024-01-01")
        for line_key in "123"
    ]
    second_releases = [
        make_release("11", "1", shipped="10", ship="2024-02-01"),
        make_release("12", "2", shipped="0", ship="2023-12-01"),
        make_release("13", "3", shipped="TBC", ship="2024-02-01"),
    ]
    lines = [(line_key, "1", None) for line_key in "1234"]
    orders = [make_order("1", placed="2023-12-22")]
    extract_dir = write_extract(
        tmp_path,
        sales_release=first_releases + second_releases,
        sales_po_line=lines,
        sales_po=orders,
    )
    columns = ["po_line_key", "open_releases", "first_ship_day", "days_to_completion"]
    assert_same_rows(
        fact_line_milestones(spark, extract_dir).select(*columns).collect(),
        [
            (1, 0, JANUARY, 41),
            (2, 1, JANUARY, None),
            (3, 0, JANUARY, None),
            (4, 0, None, None),
        ],
    )


def test_release_moved_after_period_close_restates_original_period(spark, tmp_path):
    releases = [
        make_release("1", shipped="10", ship="2024-01-20", saved="2024-02-05T23:59"),
        make_release("2", shipped="4", ship="2024-01-31", saved="2024-01-31"),
        make_release("2", shipped="4", ship="2024-02-01", saved="2024-02-06"),
    ]
    periods = [("2024-01", 1, JANUARY, FEBRUARY), ("2024-02", 1, FEBRUARY, MARCH)]
    assert_same_rows(
        closed_period_changes(
            spark,
            write_extract(tmp_path, sales_release=releases, fiscal_period=periods),
        ).collect(),
        [
            ("2024-01", date(2024, 2, 6), 0, 1, date(2024, 2, 6), 14.0, 10.0),
            ("2024-02", date(2024, 3, 6), 0, 0, None, 4.0, 4.0),
        ],
    )


def test_volume_audit_flags_anomalies_but_not_empty_weekends(spark, tmp_path):
    rows_per_day = [4, 4, 4, 4, 4, 0, 0] * 2 + [5, 0, 8, 2]
    releases = [
        make_release(f"{day}{row_index}", saved=str(JANUARY + timedelta(day)))
        for day, row_count in enumerate(rows_per_day)
        for row_index in range(row_count)
    ]
    extract_dir = write_extract(tmp_path, sales_release=releases)
    audit_rows = sorted(
        extract_volume_audit(spark, extract_dir, through_day=JANUARY).collect()
    )
    assert [row.finding for row in audit_rows[-6:]] == [
        "unjudged",
        "unjudged",
        "usual",
        "missing",
        "high",
        "low",
    ]


def test_volume_audit_flags_weekdays_of_empty_final_week_as_missing(spark, tmp_path):
    releases = [
        make_release(str(day), saved=str(JANUARY + timedelta(day)))
        for day in range(14)
        if day % 7 < 5
    ]
    extract_dir = write_extract(tmp_path, sales_release=releases)
    audit_rows = sorted(
        extract_volume_audit(
            spark, extract_dir, through_day=date(2024, 1, 21)
        ).collect()
    )
    assert [row.finding for row in audit_rows[-7:]] == ["missing"] * 5 + [
        "unjudged"
    ] * 2
