"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from martwright.quality.keys import approx_hot_join_keys
from martwright.reports.estimates import (
    REACH_TABLE,
    approx_period_reach,
    approx_release_amount_quantiles,
    estimate_reach_from_sketches,
)
from tests.comparison import query


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward, data_dir) -> str:
    """Return the path to the edge-case extract, or to one large enough for the sketches to lose precision."""
    return awkward if request.param == "awkward" else str(data_dir / request.param)


def test_approx_reach_is_within_five_percent_of_exact_counts(spark, folder):
    exact = query(
        folder,
        """
        SELECT label, count(DISTINCT order_id), count(DISTINCT part_id), count(DISTINCT customer_address_no)
        FROM (
            SELECT unnest([period_display, left(period_display, 4), 'all']) AS label,
                order_id, part_id, customer_address_no
            FROM release_rows JOIN line_rows USING (line_id) JOIN order_rows USING (order_id)
            JOIN fiscal_period ON begin_date <= ship_date AND ship_date < end_date
        )
        GROUP BY 1
        """,
    )
    estimates = {
        row.label: row[2:] for row in approx_period_reach(spark, folder).collect()
    }
    assert estimates.keys() == {label for label, *_ in exact}
    for label, *counts in exact:
        assert list(estimates[label]) == pytest.approx(counts, rel=0.05, abs=2)


def test_stored_sketches_estimate_reach_for_subset_of_periods(spark, awkward, target):
    reach_by_label = {
        row.label: row[2:]
        for row in approx_period_reach(spark, awkward, target).collect()
    }
    subset_reach_df = estimate_reach_from_sketches(
        target.read(REACH_TABLE).filter(F.col("period").startswith("2023"))
    )
    assert (
        subset_reach_df.filter(F.col("level") == "total").first()[2:]
        == reach_by_label["2023"]
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    amounts_sql = "SELECT period, list(amount ORDER BY amount) FROM sales WHERE amount NOTNULL GROUP BY period"
    exact = dict(query(folder, amounts_sql))
    rows = approx_release_amount_quantiles(spark, folder).collect()
    assert {row.period: row.release_count for row in rows} == {
        period: len(values) for period, values in exact.items()
    }
    for row in rows:
        amounts = exact[row.period]
        assert amounts[0] <= row.p50 <= row.p90 <= row.p99 <= amounts[-1]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.005) * len(amounts) - 1
            )


def test_reports_all_hot_keys_and_no_rare_keys(spark, folder):
    key_counts = query(
        folder,
        """
        SELECT name, number, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM (
            SELECT 'sales_release' AS name, line_id AS number FROM release_rows
            UNION ALL SELECT 'sales_po_line', part_id FROM line_rows
            UNION ALL SELECT 'sales_po', customer_address_no FROM sales_po
        )
        GROUP BY name, number
        """,
    )
    exact = {
        (table, join_key): (row_count, total_rows)
        for table, join_key, row_count, total_rows in key_counts
    }
    estimates = {
        (table, join_key): row_count
        for table, _, join_key, row_count in approx_hot_join_keys(
            spark, folder
        ).collect()
    }
    hot_keys = {
        key
        for key, (row_count, total_rows) in exact.items()
        if row_count >= 0.01 * total_rows
    }
    assert hot_keys and hot_keys <= estimates.keys()
    for key, estimate in estimates.items():
        row_count, total_rows = exact[key]
        assert abs(estimate - row_count) <= 0.005 * total_rows <= row_count
