"""Reports that allocate freight, which is billed per shipment, to releases and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known, total
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.operators.sizing import materialize_if_large
from martwright.plans.order_book import OrderBook
from martwright.sources import Source
from martwright.workspace import materialize


def freight_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each shipment's freight across its releases by shipped quantity, so it can be summed by release.

    Freight is split evenly when no shipped quantity is recorded. A shipment without releases keeps its
    freight on one row, so the total always equals the freight billed.
    """
    return _allocate_freight(OrderBook.of(spark, source))


def customer_freight_burden(spark: SparkSession, source: Source) -> DataFrame:
    """Compute allocated freight as a share of shipped amount (cost to serve) per customer and ship year.

    Only releases matched to a known shipment are included, so both sums cover the same deliveries.
    """
    book = OrderBook.of(spark, source)
    release_freight = (
        _allocate_freight(book)
        .groupBy("release_key")
        .agg(F.sum("freight").alias("freight"))
    )
    lines = book.with_price(book.lines_with_order("customer_address_no")).filter(
        known("customer_address_no")
    )
    shipped_amount = F.col("shipped_amount")
    return (
        book.with_line(
            book.releases.filter(known("ship_date")).join(
                release_freight, "release_key"
            ),
            lines,
        )
        .groupBy("customer_address_no", F.year("ship_date").alias("ship_year"))
        .agg(
            F.count("*").alias("release_count"),
            total(F.col("quantity_shipped") * F.col("price")).alias("shipped_amount"),
            total("freight").alias("freight"),
        )
        .withColumn(
            "freight_share",
            F.when(F.round(shipped_amount, 4) > 0, F.col("freight") / shipped_amount),
        )
    )


def shipment_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders connected by shared shipments, since their freight is settled together.

    Each group is a connected component identified by its minimum order ID. Orders are linked to their
    shipment's minimum order ID (the anchor), so even a very large shipment adds only one edge per order.
    """
    book = OrderBook.of(spark, source)
    releases = book.with_line(book.numbered_releases, book.lines_with_order()).select(
        "release_id", "order_id"
    )
    links = (
        lookup_join(book.carriage_rows, releases, "release_id", "inner")
        .select("shipper_id", "order_id")
        .distinct()
    )
    links = materialize(links, "links")
    anchors = links.groupBy("shipper_id").agg(F.min("order_id").alias("anchor"))
    edges = (
        lookup_join(links, anchors, "shipper_id", "inner")
        .select("order_id", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges)

    # A shipment's orders are all in one group, so count it only on its anchor order to avoid double counting.
    shipper_counts = anchors.groupBy(F.col("anchor").alias("order_id")).agg(
        F.count("*").alias("shippers")
    )
    orders = materialize(
        book.orders.select("order_id")
        .join(components.withColumnRenamed("node", "order_id"), "order_id", "left")
        .join(shipper_counts, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("component", "order_id").alias("component"),
            "shippers",
        ),
        "orders",
    )
    groups = orders.groupBy("component").agg(
        F.min("order_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("shippers"), F.lit(0)).alias("shipper_count"),
    )
    return lookup_join(orders, groups, "component", "inner").select(
        F.col("order_id").alias("po_key"), "group_id", "group_size", "shipper_count"
    )


def _allocate_freight(book: OrderBook) -> DataFrame:
    weight = F.greatest("quantity_shipped", F.lit(0.0)).alias("weight")
    releases = materialize_if_large(
        book.carried_releases("release_key", weight).drop("release_id"), "carried"
    )
    shipper_totals = releases.groupBy("shipper_id").agg(
        F.count("*").alias("releases"), F.sum("weight").alias("load")
    )
    shippers = lookup_join(
        book.shippers, shipper_totals, "shipper_id", like=book.shipper_rows
    )
    share = F.coalesce(
        F.try_divide("weight", "load"), 1 / F.col("releases"), F.lit(1.0)
    )
    return (
        lookup_join(releases, shippers, "shipper_id", "inner")
        .unionByName(
            shippers.filter(F.col("releases").isNull()), allowMissingColumns=True
        )
        .select(
            "shipper_key",
            "release_key",
            share.alias("share"),
            (share * F.col("freight_amount")).alias("freight"),
        )
    )
