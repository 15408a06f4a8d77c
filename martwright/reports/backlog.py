"""Backlog reports. A release is open while its ordered quantity exceeds its shipped quantity."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import key_number, known, total
from martwright.operators.joins import lookup_join, join_code_table
from martwright.plans.order_book import OrderBook, open_quantity
from martwright.reports import REPORT_DAY
from martwright.sources import Source, Target

SNAPSHOT_TABLE = "backlog_at_period_end"


def backlog_aging(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate open quantity and amount per customer, bucketed by days overdue as of ``report_day``."""
    book = OrderBook.of(spark, source)
    days_overdue = F.datediff(F.lit(report_day), "due_date")
    age_band = (
        F.when(days_overdue.isNull(), "undated")
        .when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 30, "1-30")
        .when(days_overdue <= 60, "31-60")
        .when(days_overdue <= 90, "61-90")
        .otherwise("over_90")
    )
    lines = book.with_price(book.lines_with_order("customer_address_no", how="left"))
    return (
        book.with_line(book.open_releases, lines)
        .groupBy("customer_address_no", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_releases"),
            total("open_quantity").alias("open_quantity"),
            total(F.col("open_quantity") * F.col("price")).alias("open_amount"),
        )
    )


def part_weekly_ship_schedule(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Pivot each product's open quantity by due week relative to ``report_day``, for planning."""
    book = OrderBook.of(spark, source)
    due_week = F.floor(F.datediff("due_date", F.lit(report_day)) / 7) + 1
    buckets = {
        "past_due": due_week < 1,
        **{f"week_{week}": due_week == week for week in (1, 2, 3, 4)},
        "later": due_week > 4,
        "undated": due_week.isNull(),
    }
    line_totals = book.open_releases.groupBy("line_id").agg(
        *[
            total(F.when(condition, F.col("open_quantity"))).alias(name)
            for name, condition in buckets.items()
        ]
    )
    return _sum_per_part(book, line_totals)


def superseded_revision_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return open demand for products with a newer drawing revision. Revisions sort A to Z, then AA."""
    book = OrderBook.of(spark, source)
    parts = (
        book.sources["part_master"]
        .select(
            key_number("part_key").alias("part_key"),
            _normalize_name("part_no"),
            _normalize_name("revision"),
        )
        .filter((F.col("part_no") != "") & (F.col("revision") != ""))
    )
    latest_revision = F.max(F.struct(F.length("revision"), "revision"))[
        "revision"
    ].alias("newest_revision")
    superseded_parts = lookup_join(
        parts, parts.groupBy("part_no").agg(latest_revision), "part_no", "inner"
    ).filter(F.col("revision") != F.col("newest_revision"))
    line_totals = book.open_releases.groupBy("line_id").agg(
        F.count("*").alias("open_releases"),
        F.sum("open_quantity").alias("open_quantity"),
    )
    return superseded_parts.join(_sum_per_part(book, line_totals), "part_key")


def order_fulfilment_status(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each order's fulfilment status from its releases, alongside the source system's status."""
    book = OrderBook.of(spark, source)
    remaining_quantity = open_quantity()
    line_totals = book.releases.groupBy("line_id").agg(
        F.count("*").alias("release_count"),
        F.count(remaining_quantity).alias("open_releases"),
        F.sum(remaining_quantity).alias("open_quantity"),
        F.count_if(
            F.col("quantity_ordered").isNull() | F.col("quantity_shipped").isNull()
        ).alias("unreadable"),
        F.count_if(F.col("quantity_shipped") > 0).alias("started"),
        F.min(F.when(remaining_quantity.isNotNull(), F.col("due_date"))).alias(
            "next_due_date"
        ),
    )
    sum_columns = [
        "release_count",
        "open_releases",
        "open_quantity",
        "unreadable",
        "started",
    ]
    order_totals = (
        lookup_join(book.all_lines, line_totals, "line_id", like=book.line_rows)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("next_due_date").alias("next_due_date"),
        )
    )
    order_rows = book.sources["sales_po"].select(
        "po_key",
        key_number("po_key").alias("order_id"),
        key_number("po_status_key").alias("status_id"),
    )
    statuses = book.sources["sales_po_status"].select(
        key_number("po_status_key").alias("status_id"), "po_status"
    )
    orders = join_code_table(order_rows.distinct(), statuses, "status_id")
    fulfilment = (
        F.when(F.col("release_count") == 0, "empty")
        .when(F.col("unreadable") > 0, "unknown")
        .when(F.col("open_releases") == 0, "complete")
        .when(F.col("started") > 0, "partial")
        .otherwise("unshipped")
    )
    return (
        lookup_join(orders, order_totals, "order_id", like=order_rows)
        .fillna(0, ["line_count", *sum_columns])
        .select(
            "po_key",
            "po_status",
            "line_count",
            "release_count",
            "open_releases",
            "open_quantity",
            "next_due_date",
            fulfilment.alias("fulfilment"),
        )
    )


def backlog_at_period_end(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the snapshot of open and overdue quantity at the end of every accounting period.

    A release's balance is its full quantity from order date to ship date, and any shortfall after that.
    These date intervals are aggregated before being matched to periods, so a long-open release is not
    exploded into one row per period.
    """
    book = OrderBook.of(spark, source)
    lines = book.lines_with_order("po_date").filter(known("po_date"))
    releases = book.with_line(
        book.releases.filter(known("quantity_ordered", "quantity_shipped")), lines
    )
    intervals = (
        _get_open_balance_intervals(releases)
        .groupBy("after", "through", "is_overdue")
        .agg(F.count("*").alias("releases"), F.sum("balance").alias("balance"))
    )
    period_ends = (
        book.sources["fiscal_period"]
        .select(F.col("period_display").alias("period"), "end_date")
        .dropna()
    )
    period_ends_array = period_ends.agg(
        F.collect_list(F.struct("period", "end_date"))
    ).scalar()

    def is_in_interval(period_end: Column) -> Column:
        return (F.col("after") < period_end["end_date"]) & (
            period_end["end_date"] <= F.col("through")
        )

    is_overdue = F.col("is_overdue")
    snapshot = (
        intervals.withColumn("ends", period_ends_array)
        .select(
            F.inline(F.filter("ends", is_in_interval)),
            is_overdue,
            "releases",
            "balance",
        )
        .unionByName(period_ends, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.coalesce(F.sum(F.when(~is_overdue, F.col("releases"))), F.lit(0)).alias(
                "open_releases"
            ),
            total(F.when(~is_overdue, F.col("balance"))).alias("open_quantity"),
            total(F.when(is_overdue, F.col("balance"))).alias("overdue_quantity"),
        )
    )
    return Target.of(spark, target).replace(SNAPSHOT_TABLE, snapshot)


def _get_open_balance_intervals(releases: DataFrame) -> DataFrame:
    """Return the intervals ``after < day <= through`` in which a release has a positive start-of-day balance.

    The overdue portion of an interval is emitted as an additional row, flagged ``is_overdue``.
    """
    max_date = F.lit(date.max)
    order_day = F.to_date("po_date")
    ship_day = F.coalesce(F.to_date("ship_date"), max_date)
    due_day = F.coalesce(F.to_date("due_date"), max_date)
    ordered = F.col("quantity_ordered")
    balance_phases = [
        (order_day, ship_day, ordered),
        (
            F.greatest(order_day, ship_day),
            max_date,
            ordered - F.col("quantity_shipped"),
        ),
    ]
    intervals = [
        F.struct(
            (F.greatest(start, due_day) if is_overdue else start).alias("after"),
            end.alias("through"),
            F.lit(is_overdue).alias("is_overdue"),
            balance.alias("balance"),
        )
        for start, end, balance in balance_phases
        for is_overdue in (False, True)
    ]
    return releases.select(F.inline(F.array(*intervals))).filter(
        (F.col("balance") > 0) & (F.col("after") < F.col("through"))
    )


def _sum_per_part(book: OrderBook, line_totals: DataFrame) -> DataFrame:
    return (
        line_totals.join(book.lines.filter(known("part_id")), "line_id")
        .groupBy(F.col("part_id").alias("part_key"))
        .agg(*[F.sum(name).alias(name) for name in line_totals.drop("line_id").columns])
    )


def _normalize_name(column_name: str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return F.translate(
        F.trim(column_name), string.ascii_lowercase, string.ascii_uppercase
    ).alias(column_name)
