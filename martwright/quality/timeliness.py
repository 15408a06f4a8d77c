"""Timeliness audits for release updates: daily volume anomalies and late changes to closed periods."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import total
from martwright.operators.intervals import interval_join
from martwright.operators.ordered import OrderedGroups, lead
from martwright.plans.order_book import OrderBook
from martwright.reports import REPORT_DAY
from martwright.sources import Source, Sources


def extract_volume_audit(
    spark: SparkSession,
    source: Source,
    weeks: int = 8,
    factor: float = 2.0,
    through_day: date = REPORT_DAY - timedelta(days=1),
) -> DataFrame:
    """Compare release row counts per update day with a baseline to detect missing or duplicated extracts.

    The baseline is the median for the same weekday over the preceding ``weeks``. A day is ``missing`` if
    it has no rows, and ``low`` or ``high`` if it deviates by ``factor`` or more. Rows are expected at
    least up to ``through_day``, so a missing latest extract is also detected. The window runs over daily
    counts, so its size is bounded by the number of days.
    """
    daily_counts = (
        Sources.of(spark, source)["sales_release"]
        .groupBy(F.to_date("update_date").alias("update_day"))
        .count()
    )
    last_day = F.greatest(F.max("update_day"), F.lit(through_day))
    date_spine = daily_counts.select(
        F.explode(F.sequence(F.min("update_day"), last_day)).alias("update_day")
    )
    weekday_window = (
        Window.partitionBy(F.weekday("update_day"))
        .orderBy("update_day")
        .rowsBetween(-weeks, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    finding = (
        F.when(baseline.isNull() | (baseline == 0), "unjudged")
        .when(row_count == 0, "missing")
        .when(row_count * factor <= baseline, "low")
        .when(row_count >= baseline * factor, "high")
        .otherwise("usual")
    )
    return (
        daily_counts.unionByName(date_spine.withColumn("count", F.lit(0)))
        .groupBy("update_day")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("usual_rows", F.percentile(row_count, 0.5).over(weekday_window))
        .withColumn("finding", finding)
    )


def closed_period_changes(
    spark: SparkSession, source: Source, grace_days: int = 5
) -> DataFrame:
    """Report changes to each period's shipped quantity since it closed, to identify periods to backfill.

    A period closes ``grace_days`` after its end date. Each release version is valid from its update day
    until the next version's, and counts in every period that contains its ship date.
    """
    book = OrderBook.of(spark, source)
    releases = book.release_rows.select(
        "release_key", "update_date", "ship_date", "quantity_shipped"
    )
    valid_from = F.to_date("update_date")
    valid_to = F.col("replaced_day")
    close_day = F.col("close_day")
    versions = OrderedGroups.of(
        releases.distinct(), ["release_key"], ["update_date"], like=releases
    )
    versions = versions.scan(replaced_day=lead(valid_from)).rows
    periods = book.sources["fiscal_period"].withColumn(
        "close_day", F.date_add("end_date", grace_days)
    )
    added_late = valid_from >= close_day
    superseded_late = valid_to >= close_day
    is_current = valid_to.isNull()
    shipped_qty = F.col("quantity_shipped")
    return (
        interval_join(versions, periods, "ship_date", "begin_date", "end_date", "inner")
        .groupBy(F.col("period_display").alias("period"), "close_day")
        .agg(
            F.count_if(added_late).alias("versions_added"),
            F.count_if(superseded_late).alias("versions_withdrawn"),
            F.max(F.when(superseded_late, valid_to).when(added_late, valid_from)).alias(
                "last_change_day"
            ),
            total(
                F.when(~added_late & (is_current | superseded_late), shipped_qty)
            ).alias("shipped_at_close"),
            total(F.when(is_current, shipped_qty)).alias("shipped_now"),
        )
    )
