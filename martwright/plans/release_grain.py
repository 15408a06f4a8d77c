"""Tables with one row per release, so quantities and amounts can be summed without double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import item_number, key_number
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import OrderedGroups, last_non_null
from martwright.operators.sizing import materialize_if_large
from martwright.plans.dimensions import with_order_labels
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source, Target

RELEASE_GRAIN_TABLE = "fact_release_grain"
EXPORT_TABLE = "sales_wide"


def fact_release_grain(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the release-grain fact table, using each release's latest version, latest price and one period."""
    book = OrderBook.of(spark, source)
    lines = book.with_price(book.lines_with_order("customer_address_no", how="left"))
    releases = book.releases_with_shipper_count(book.carriage_rows)
    fact = book.with_period(book.with_line(releases, lines)).select(
        "release_key",
        F.col("line_id").alias("po_line_key"),
        F.col("order_id").alias("po_key"),
        F.col("part_id").alias("part_key"),
        "customer_address_no",
        "ship_date",
        "period",
        "quantity_ordered",
        "quantity_shipped",
        (F.col("quantity_ordered") - F.col("quantity_shipped")).alias(
            "quantity_remaining"
        ),
        "price",
        amount().alias("amount"),
        "shipper_count",
    )
    return Target.of(spark, target).replace(RELEASE_GRAIN_TABLE, fact)


def release_price_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Price each release as of its ship date, falling back to its due date.

    The as-of join unions prices and releases into one timeline per line and forward-fills the price,
    so it needs only one sort regardless of how many prices and releases a line has.
    """
    book = OrderBook.of(spark, source)
    prices = book.dated_prices.select(
        "line_id",
        F.col("effective_date").alias("day"),
        F.struct("effective_date", "price").alias("offer"),
    )
    releases = book.releases.select(
        "line_id",
        F.to_date(F.coalesce("ship_date", "due_date")).alias("day"),
        "release_key",
        "quantity_ordered",
    )
    # Nulls sort first, so prices precede same-day releases and undated releases precede all prices.
    timeline = OrderedGroups.of(
        releases.unionByName(prices, allowMissingColumns=True),
        ["line_id"],
        ["day", "release_key"],
        like=book.release_rows,
    )
    return (
        timeline.scan(in_force=last_non_null(F.col("offer")))
        .rows.filter(F.col("release_key").isNotNull())
        .select(
            "release_key",
            F.col("day").alias("price_date"),
            "in_force.*",
            "quantity_ordered",
        )
        .withColumn("amount", amount())
        .drop("quantity_ordered")
    )


def sales_wide_export(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the export with one denormalized row per release, partitioned by ship month, and read it back.

    The export is a target table, so reporting tools see the previous version until the write completes.
    Unlike CSV, its format preserves line breaks and distinguishes empty strings from nulls.
    """
    export = _denormalize_releases(OrderBook.of(spark, source))
    return (
        Target.of(spark, target)
        .replace(EXPORT_TABLE, export, partition_by="ship_month")
        .select(*export.columns)
    )


def _denormalize_releases(book: OrderBook) -> DataFrame:
    sources = book.sources
    ship_tos = (
        sources["customer_address"]
        .groupBy("customer_address_no")
        .agg(F.min("customer_address_code").alias("ship_to"))
    )
    orders = lookup_join(
        with_order_labels(book.orders, sources),
        ship_tos,
        "customer_address_no",
        like=sources["sales_po"],
    ).select(
        "order_id", "order_no", "note", "po_status", "po_type", "salesperson", "ship_to"
    )
    parts = sources["part_master"].select(
        key_number("part_key").alias("part_id"),
        item_number("part_no", "revision").alias("item_no"),
    )
    lines = lookup_join(book.lines, parts, "part_id", like=book.line_rows)
    releases = materialize_if_large(
        book.with_line(book.releases, lines).drop("due_date", "update_date", "part_id"),
        "releases",
    )
    # Notes can be long, so join them last: until then they are shuffled once per order, not per line or release.
    return lookup_join(releases, orders, "order_id").select(
        "release_key",
        F.coalesce(
            F.date_format(F.to_date("ship_date"), "yyyy-MM"), F.lit("undated")
        ).alias("ship_month"),
        "quantity_ordered",
        "quantity_shipped",
        "order_no",
        "note",
        "po_status",
        "po_type",
        F.col("salesperson").alias("inside_sales"),
        "ship_to",
        "item_no",
    )
