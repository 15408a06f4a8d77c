"""Pre-load data quality checks for release rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import key_number, known, quantity, total
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import median, value_counts
from martwright.operators.sizing import materialize_if_large
from martwright.plans.calendar import with_periods
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source, Sources, Target

CLEAN_TABLE = "sales_release_clean"
QUARANTINE_TABLE = "sales_release_quarantine"


def release_quarantine(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Split release rows into a clean table and a quarantine table, and return the latter.

    A row is quarantined, with the first applicable reason, if the fact load would drop it or leave it
    incomplete. Every input row is written to exactly one of the two tables.
    """
    book = OrderBook.of(spark, source)
    target = Target.of(spark, target)
    releases = book.sources["sales_release"]
    known_lines = book.lines.select("line_id", F.lit(True).alias("line_exists"))
    enriched = book.with_line(
        releases.withColumn("line_id", key_number("po_line_key")), known_lines, "left"
    )
    reason = (
        F.when(key_number("release_key").isNull(), "bad_release_key")
        .when(F.col("line_id").isNull(), "bad_line_key")
        .when(F.col("line_exists").isNull(), "unknown_line")
        .when(
            quantity("quantity").isNull() | quantity("quantity_shipped").isNull(),
            "bad_quantity",
        )
        .when(
            F.col("ship_date").isNotNull() & (F.col("period_count") == 0), "no_period"
        )
    )
    enriched = with_periods(enriched, book.sources["fiscal_period"], "ship_date")
    classified = materialize_if_large(
        enriched.select(*releases.columns, reason.alias("reason")), "judged"
    )
    target.replace(
        CLEAN_TABLE, classified.filter(F.col("reason").isNull()).drop("reason")
    )
    return target.replace(
        QUARANTINE_TABLE, classified.filter(F.col("reason").isNotNull())
    )


def period_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the ship dates that fall in fiscal calendar gaps or overlaps, with counts of the affected releases."""
    sources = Sources.of(spark, source)
    shipped = sources["sales_release"].select(
        "release_key", F.to_date("ship_date").alias("ship_day")
    )
    return (
        with_periods(
            shipped.filter(known("ship_day")), sources["fiscal_period"], "ship_day"
        )
        .filter(F.col("period_count") != 1)
        .groupBy(
            "ship_day",
            "period_count",
            F.array_join("periods.period", ",").alias("periods"),
        )
        .agg(
            F.count("*").alias("release_rows"),
            F.count_distinct("release_key").alias("release_count"),
        )
    )


def release_quantity_outliers(
    spark: SparkSession, source: Source, factor: float = 10.0, min_releases: int = 20
) -> DataFrame:
    """Flag likely data entry errors: quantities more than ``factor`` times above or below the product's median.

    Products with fewer than ``min_releases`` releases have no reliable baseline and are skipped.
    """
    book = OrderBook.of(spark, source)
    ordered_qty = F.col("quantity_ordered")
    median_qty = F.col("median_quantity")
    releases = book.with_line(
        book.releases.filter(ordered_qty > 0), book.lines.filter(known("part_id"))
    )
    releases = materialize_if_large(
        releases.select("release_key", F.col("part_id").alias("part_key"), ordered_qty),
        "quantities",
    )
    medians = (
        value_counts(releases, ["part_key"], "quantity_ordered")
        .filter(F.col("rows_in_group") >= min_releases)
        .groupBy("part_key")
        .agg(median("quantity_ordered").alias("median_quantity"))
    )
    return (
        lookup_join(releases, medians, "part_key", "inner")
        .filter(
            (ordered_qty > median_qty * factor) | (ordered_qty * factor < median_qty)
        )
        .withColumn("ratio", ordered_qty / median_qty)
    )


def shipment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List the releases with a mismatch between the order system and the shipping documents.

    ``undocumented``: the shipped quantity is positive, but no known shipment references the release, so no
    freight can be allocated to it. ``not_booked``: a shipment references it, but its shipped quantity is 0.
    """
    book = OrderBook.of(spark, source)
    documented = lookup_join(
        book.carriage_rows,
        book.shipper_rows.select("shipper_id").distinct(),
        "shipper_id",
        "semi",
    )
    shipped_qty = F.col("quantity_shipped")
    has_shipment = F.col("shipper_count") > 0
    finding = F.when((shipped_qty > 0) & ~has_shipment, "undocumented").when(
        (shipped_qty == 0) & has_shipment, "not_booked"
    )
    return (
        book.releases_with_shipper_count(documented)
        .select(
            "release_key",
            "ship_date",
            shipped_qty,
            "shipper_count",
            finding.alias("finding"),
        )
        .filter(known("finding"))
    )


def sales_attribution_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each period's releases and amount by whether the order, customer, product and price lookups match.

    This quantifies the impact of broken foreign keys: an unmatched release is missing from every report by
    that dimension. Each release that matches a line counts in exactly one row, so the rows sum to total sales.
    """
    book = OrderBook.of(spark, source)
    sources, match_flag = book.sources, F.lit(True)
    customers = (
        sources["customer_address"]
        .select("customer_address_no", match_flag.alias("has_customer"))
        .distinct()
    )
    orders = book.orders.select(
        "order_id", "customer_address_no", match_flag.alias("has_order")
    )
    orders = lookup_join(
        orders, customers, "customer_address_no", like=sources["sales_po"]
    )
    parts = sources["part_master"].select(
        key_number("part_key").alias("part_id"), match_flag.alias("has_product")
    )
    lines = lookup_join(
        lookup_join(book.line_rows, parts, "part_id"),
        orders,
        "order_id",
        like=book.line_rows,
    )
    lines = book.with_price(lines.filter(known("line_id")).dropDuplicates(["line_id"]))
    flag_columns = ["has_order", "has_customer", "has_product"]
    return (
        book.with_period(
            book.with_line(book.releases, lines.fillna(False, flag_columns))
        )
        .groupBy("period", *flag_columns, known("price").alias("has_price"))
        .agg(
            F.count("*").alias("release_count"),
            total("quantity_ordered").alias("quantity_ordered"),
            total(amount()).alias("amount"),
        )
    )
