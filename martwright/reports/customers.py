"""Customer order trend and retention reports.

Window functions run over monthly or quarterly aggregates, so window partition size is bounded by the
number of periods regardless of a customer's order volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import known, total
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source, Sources


def customer_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Sum amount per customer and ship month, with year-to-date, trailing three-month and prior-year amounts."""
    book = OrderBook.of(spark, source)
    lines = book.with_price(book.lines_with_order("customer_address_no")).filter(
        known("customer_address_no")
    )
    monthly_totals = (
        book.with_line(book.releases.filter(known("ship_date")), lines)
        .groupBy(
            "customer_address_no", F.trunc("ship_date", "month").alias("ship_month")
        )
        .agg(total(amount()).alias("amount"))
    )
    month_window = Window.partitionBy("customer_address_no").orderBy(
        F.year("ship_month") * 12 + F.month("ship_month")
    )
    trends = monthly_totals.withColumns(
        {
            "trailing_three": F.sum("amount").over(month_window.rangeBetween(-2, 0)),
            "prior_year_amount": F.sum("amount").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )
    # Apply the finer-grained window second so that it reuses the partitioning by customer.
    ytd_window = Window.partitionBy(
        "customer_address_no", F.year("ship_month")
    ).orderBy("ship_month")
    year_to_date = F.sum("amount").over(ytd_window).alias("year_to_date")
    return trends.select(
        *monthly_totals.columns, year_to_date, "trailing_three", "prior_year_amount"
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first-order quarter."""
    orders = Sources.of(spark, source)["sales_po"].select(
        "po_key", "customer_address_no", "po_date"
    )
    quarterly_activity = (
        orders.dropna()
        .groupBy("customer_address_no", F.trunc("po_date", "quarter").alias("quarter"))
        .agg(F.count_distinct("po_key").alias("orders"))
        .withColumn(
            "cohort_quarter",
            F.min("quarter").over(Window.partitionBy("customer_address_no")),
        )
    )
    quarters_since = (
        (F.months_between("quarter", "cohort_quarter") / 3)
        .cast("int")
        .alias("quarters_since")
    )
    cohort_window = Window.partitionBy("cohort_quarter").orderBy("quarters_since")
    return (
        quarterly_activity.groupBy("cohort_quarter", quarters_since)
        .agg(
            F.sum("orders").alias("order_count"), F.count("*").alias("active_customers")
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
