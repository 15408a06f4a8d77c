"""Data quality checks for orders and their master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import total
from martwright.operators.joins import lookup_join
from martwright.plans.dimensions import build_customers
from martwright.plans.order_book import OrderBook
from martwright.sources import Source, Sources


def duplicate_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate orders: those with the same customer and normalized customer order number.

    Order numbers are compared case-insensitively on ASCII letters and digits only. Those without a digit
    are placeholders such as ``TBD`` and are skipped. Each result row references its group's earliest order.
    """
    group_keys = ["customer_address_no", "normal_no"]
    normalized = (
        Sources.of(spark, source)["sales_po"]
        .withColumn(
            "normal_no", F.upper(F.regexp_replace("po_no", "[^A-Za-z0-9]+", ""))
        )
        .filter(
            F.col("customer_address_no").isNotNull() & F.col("normal_no").rlike("[0-9]")
        )
        .select("po_key", *group_keys, "po_date")
    )
    orders = normalized.distinct()
    earliest = F.min(F.struct(F.col("po_date").isNull(), "po_date", "po_key"))
    duplicate_groups = (
        orders.groupBy(*group_keys)
        .agg(F.count("*").alias("group_size"), earliest["po_key"].alias("first_po_key"))
        .filter(F.col("group_size") > 1)
    )
    return lookup_join(
        orders, duplicate_groups, group_keys, "inner", like=normalized
    ).drop("po_date")


def ship_to_variant_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find ship-to codes with multiple spellings for the same customer, and count the affected orders.

    The customer dimension keeps every spelling, so the customer's releases fan out in the fact table.
    Codes that differ only in case or whitespace can be merged at the source without data loss.
    """
    book = OrderBook.of(spark, source)
    normalized_code = F.upper(F.regexp_replace("ship_to", r"\s+", "")).alias(
        "normal_code"
    )
    variants = (
        build_customers(book.sources)
        .dropna()
        .groupBy(F.col("customer_key").alias("customer_address_no"), normalized_code)
        .agg(F.count("*").alias("spellings"), F.min("ship_to").alias("first_spelling"))
        .filter(F.col("spellings") > 1)
    )
    order_counts = book.orders.groupBy("customer_address_no").agg(
        F.count("*").alias("order_count")
    )
    return lookup_join(
        variants,
        order_counts,
        "customer_address_no",
        like=book.sources["customer_address"],
    ).fillna(0)


def price_conflict_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines with conflicting latest prices, and calculate the impact on their amount.

    When different prices share a line's latest effective date, the reports use the highest.
    ``amount_at_stake`` is how much the line's amount would decrease at the lowest price.
    """
    book = OrderBook.of(spark, source)
    per_date = book.price_rows.groupBy("line_id", "effective_date").agg(
        F.count_distinct("price").alias("price_count"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    conflicts = (
        per_date.groupBy("line_id")
        .agg(F.max(F.struct(*per_date.drop("line_id").columns)).alias("newest"))
        .select("line_id", "newest.*")
        .filter(F.col("price_count") > 1)
    )
    quantities = book.releases.groupBy("line_id").agg(
        total("quantity_ordered").alias("quantity_ordered")
    )
    return (
        conflicts.join(quantities, "line_id", "left")
        .fillna(0.0, ["quantity_ordered"])
        .withColumn(
            "amount_at_stake",
            F.col("quantity_ordered")
            * (F.col("highest_price") - F.col("lowest_price")),
        )
        .withColumnRenamed("line_id", "po_line_key")
    )
