"""Delivery performance reports on the timeliness and completeness of release shipments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.operators.joins import join_code_table
from martwright.operators.ordered import OrderedGroups, lag, row_number, running_sum
from martwright.operators.quantiles import percentile, value_counts
from martwright.plans.order_book import OrderBook
from martwright.reports import REPORT_DAY
from martwright.sources import Source


def on_time_in_full(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compute the on-time in-full (OTIF) rate per customer and due year for releases due before ``report_day``."""
    book = OrderBook.of(spark, source)
    ordered = F.col("quantity_ordered")
    shipped = F.col("quantity_shipped")
    releases = book.releases.filter(
        (F.to_date("due_date") < F.lit(report_day))
        & (ordered > 0)
        & shipped.isNotNull()
    )
    lines = book.lines_with_order("customer_address_no").filter(
        known("customer_address_no")
    )
    is_on_time = (shipped > 0) & (F.to_date("ship_date") <= F.to_date("due_date"))
    is_in_full = shipped >= ordered
    return (
        book.with_line(releases, lines)
        .groupBy("customer_address_no", F.year("due_date").alias("due_year"))
        .agg(
            F.count("*").alias("due_releases"),
            F.count_if(is_on_time).alias("on_time"),
            F.count_if(is_in_full).alias("in_full"),
            F.count_if(is_on_time & is_in_full).alias("on_time_in_full"),
        )
        .withColumn("rate", F.col("on_time_in_full") / F.col("due_releases"))
    )


def order_lead_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of order-to-ship lead time in days, by order type and ship year."""
    book = OrderBook.of(spark, source)
    group_keys = ["po_type", "ship_year"]
    order_types = book.sources["sales_po_type"].select("po_type_key", "po_type")
    lines = book.lines_with_order("po_date", "po_type_key")
    shipped_releases = book.with_line(
        book.releases.filter(F.col("quantity_shipped") > 0), lines
    )
    lead_times = (
        join_code_table(shipped_releases, order_types, "po_type_key")
        .select(
            "po_type",
            F.year("ship_date").alias("ship_year"),
            F.datediff("ship_date", "po_date").alias("days"),
        )
        .filter(F.col("days") >= 0)
    )
    return (
        value_counts(lead_times, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_at").alias("release_count"),
            (F.sum(F.col("days") * F.col("rows_at")) / F.sum("rows_at")).alias(
                "mean_days"
            ),
            *[
                percentile("days", percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ],
            F.max("days").alias("max_days"),
        )
    )


def line_cumulative_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute running totals of ordered and shipped quantity per line, sorted by due date with nulls last."""
    book = OrderBook.of(spark, source)
    releases = (
        book.releases.filter(known("line_id"))
        .select(
            "release_key", "line_id", "due_date", "quantity_ordered", "quantity_shipped"
        )
        .fillna(0.0, ["quantity_ordered", "quantity_shipped"])
        .withColumn("is_undated", F.col("due_date").isNull())
    )
    sort_keys = ["is_undated", "due_date", "release_key"]
    schedules = OrderedGroups.of(
        releases, ["line_id"], sort_keys, like=book.release_rows
    )
    return schedules.scan(
        sequence_no=row_number(),
        cum_ordered=running_sum(F.col("quantity_ordered")),
        cum_shipped=running_sum(F.col("quantity_shipped")),
    ).rows.select(
        "release_key",
        F.col("line_id").alias("po_line_key"),
        "sequence_no",
        "cum_ordered",
        "cum_shipped",
        (F.col("cum_ordered") - F.col("cum_shipped")).alias("cum_behind"),
    )


def schedule_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the frequency and size of due date changes per customer from the release version history.

    Each release is attributed to the customer of its current line. Versions with a null due date are ignored.
    """
    book = OrderBook.of(spark, source)
    versions = book.release_rows.select(
        "release_key", "update_date", F.to_date("due_date").alias("due_day")
    )
    shift_days = F.datediff("due_day", "due_before")
    due_date_changes = (
        OrderedGroups.of(
            versions.dropna().distinct(),
            ["release_key"],
            ["update_date"],
            like=versions,
        )
        .scan(due_before=lag(F.col("due_day")))
        .rows.filter(shift_days != 0)
        .groupBy("release_key")
        .agg(
            F.count_if(shift_days < 0).alias("pull_ins"),
            F.count_if(shift_days > 0).alias("push_outs"),
            F.sum(F.abs(shift_days)).alias("days_moved"),
        )
    )
    lines = book.lines_with_order("customer_address_no").filter(
        known("customer_address_no")
    )
    return (
        book.with_line(
            book.releases.join(due_date_changes, "release_key", "left"), lines
        )
        .groupBy("customer_address_no")
        .agg(
            F.count("*").alias("release_count"),
            F.count("days_moved").alias("moved_releases"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("pull_ins", "push_outs", "days_moved")
            ],
        )
        .withColumn(
            "stable_share", 1 - F.col("moved_releases") / F.col("release_count")
        )
    )
