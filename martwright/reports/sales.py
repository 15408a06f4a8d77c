"""Sales by accounting period, order type and salesperson."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import fiscal_year, known, total
from martwright.operators.joins import join_code_table
from martwright.plans.calendar import join_periods
from martwright.plans.dimensions import salespeople, with_order_labels
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source


def sales_period_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate quantities and amount per accounting period, with quarter, fiscal year and grand totals.

    Releases with no matching period are grouped under null keys, so the grand total covers the whole order book.
    """
    book = OrderBook.of(spark, source)
    measures = {
        "quantity_ordered": F.col("quantity_ordered"),
        "quantity_shipped": F.col("quantity_shipped"),
        "quantity_remaining": F.col("quantity_ordered") - F.col("quantity_shipped"),
        "amount": amount(),
    }
    # Pre-aggregate by period so that the rollup does not expand every release into four rows.
    period_totals = (
        book.with_period(book.with_line(book.releases, book.priced_lines))
        .groupBy("quarter", "period")
        .agg(
            F.count("*").alias("release_count"),
            *[total(value).alias(name) for name, value in measures.items()],
        )
        .withColumn("fiscal_year", fiscal_year("period"))
    )
    return (
        period_totals.rollup("fiscal_year", "quarter", "period")
        .agg(
            _grouping_set_label(
                {0b000: "period", 0b001: "quarter", 0b011: "year", 0b111: "total"}
            ),
            *[F.sum(name).alias(name) for name in ("release_count", *measures)],
        )
        .select("level", "fiscal_year", "quarter", "period", "release_count", *measures)
    )


def order_mix_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count releases, orders and customers and sum amount by order type and status, with all subtotals."""
    book = OrderBook.of(spark, source)
    customer_totals = (
        with_order_labels(book.order_totals(), book.sources)
        .groupBy("po_type", "po_status", "customer_address_no")
        .agg(
            F.sum("release_count").alias("releases"),
            F.count("*").alias("orders"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        customer_totals.cube("po_type", "po_status")
        .agg(
            _grouping_set_label(
                {0b00: "both", 0b01: "type", 0b10: "status", 0b11: "total"}
            ),
            F.sum("releases").alias("release_count"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("customer_address_no").alias("customer_count"),
            total("amount").alias("amount"),
        )
        .select(
            "level",
            "po_type",
            "po_status",
            "release_count",
            "order_count",
            "customer_count",
            "amount",
        )
    )


def inside_sales_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank salespeople by total order amount within each calendar year; ties share a rank."""
    book = OrderBook.of(spark, source)
    yearly_totals = (
        book.order_totals()
        .filter(known("po_date"))
        .groupBy(F.year("po_date").alias("order_year"), "inside_sales")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_address_no").alias("customer_count"),
            F.round(total("amount"), 4).alias("amount"),
        )
    )
    return join_code_table(
        yearly_totals, salespeople(book.sources), "inside_sales", "inner"
    ).select(
        "order_year",
        F.col("inside_sales").alias("user_no"),
        "salesperson",
        "order_count",
        "customer_count",
        "amount",
        F.rank()
        .over(Window.partitionBy("order_year").orderBy(F.desc("amount")))
        .alias("sales_rank"),
    )


def book_to_bill(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratio of ordered (booked) to shipped (billed) amount per accounting period.

    A ratio above 1 means that the backlog grew. Days in overlapping periods count fully toward each period.
    """
    book = OrderBook.of(spark, source)
    calendar = book.sources["fiscal_period"]
    lines = book.with_price(book.lines_with_order("po_date", how="left"))
    null = F.lit(None).cast("double")

    def make_entry(date_column: str, booked: Column, billed: Column) -> Column:
        return F.struct(
            F.to_date(date_column).alias("day"),
            booked.alias("booked"),
            billed.alias("billed"),
        )

    entries = F.array(
        make_entry("po_date", amount(), null),
        make_entry("ship_date", null, F.col("quantity_shipped") * F.col("price")),
    )
    daily_totals = (
        book.with_line(book.releases, lines)
        .select(F.inline(entries))
        .groupBy("day")
        .agg(F.sum("booked").alias("booked"), F.sum("billed").alias("billed"))
    )
    all_periods = calendar.select(F.col("period_display").alias("period"))
    return (
        join_periods(daily_totals, calendar, "day", "inner")
        .unionByName(all_periods, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("booked").alias("booked_amount"),
            total("billed").alias("billed_amount"),
        )
        .withColumn("ratio", F.try_divide("booked_amount", "billed_amount"))
    )


def _grouping_set_label(labels: dict[int, str]) -> Column:
    """Map ``grouping_id()`` to a level label. Each set bit in the ID marks a rolled-up column."""
    label_map = F.create_map(
        *[F.lit(element) for pair in labels.items() for element in pair]
    )
    return label_map[F.grouping_id().cast("int")].alias("level")
