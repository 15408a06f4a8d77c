"""The customer, shipper, order, product and release dimensions.

Natural keys and source strings are preserved unchanged. Only the customer dimension is deduplicated,
so the others propagate duplicates and older versions from the extracts into the fact table.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import full_name, item_number, key_number, quantity
from martwright.operators.joins import many_to_many_join, join_code_table
from martwright.operators.spellings import restore_key_text, compact_key_text
from martwright.sources import Source, Sources, Target
from martwright.sources.target import StagedWrite


def build_customers(sources: Sources) -> DataFrame:
    """Return the distinct pairs of address number and ship-to code; a customer with two codes has two rows."""
    return (
        sources["customer_address"]
        .select(
            F.col("customer_address_no").alias("customer_key"),
            F.col("customer_address_code").alias("ship_to"),
        )
        .distinct()
    )


def build_shippers(sources: Sources) -> DataFrame:
    """Return one row per shipment line, repeating the full freight; a shipment without lines has a null release."""
    shipper_id = key_number("shipper_key").alias("shipper_id")
    shippers = sources["sales_shipper"].select(
        shipper_id, "shipper_key", "freight_amount"
    )
    lines = sources["sales_shipper_line"].select(shipper_id, "release_key")
    joined = many_to_many_join(
        compact_key_text(shippers, "shipper_key", "shipper_id"), lines, "shipper_id"
    )
    return restore_key_text(joined, "shipper_key", "shipper_id").drop("shipper_id")


def build_orders(sources: Sources) -> DataFrame:
    """Return each order row with its status, salesperson and type labels."""
    return with_order_labels(sources["sales_po"], sources).select(
        "po_key",
        "order_no",
        F.col("po_date").alias("Order_Date"),
        F.col("po_no").alias("customer_po"),
        "note",
        F.col("po_status").alias("PO_Status"),
        F.col("salesperson").alias("Inside_Sales"),
        "po_type",
    )


def build_parts(sources: Sources) -> DataFrame:
    """Return each product with its item number."""
    return sources["part_master"].select(
        "part_key",
        "part_no",
        "name",
        "revision",
        item_number("part_no", "revision").alias("Item_No"),
    )


def build_releases(sources: Sources, *more: Column | str) -> DataFrame:
    """Return all release rows, including older versions, with numeric or null quantities and any ``more`` columns."""
    return sources["sales_release"].select(
        "release_key",
        "ship_date",
        "due_date",
        "po_line_key",
        quantity("quantity").alias("Quantity_Ordered"),
        quantity("quantity_shipped").alias("Quantity_Shipped"),
        *more,
    )


def with_order_labels(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add ``po_status``, ``salesperson`` and ``po_type`` to order rows; an unknown code gives null."""
    statuses = sources["sales_po_status"].select(
        key_number("po_status_key").alias("status_id"), "po_status"
    )
    orders = join_code_table(
        orders.withColumn("status_id", key_number("po_status_key")),
        statuses,
        "status_id",
    )
    orders = join_code_table(
        orders.drop("status_id"), salespeople(sources), "inside_sales"
    )
    return join_code_table(
        orders, sources["sales_po_type"].select("po_type_key", "po_type"), "po_type_key"
    )


def salespeople(sources: Sources) -> DataFrame:
    """Return a lookup table of staff names, keyed by the ``inside_sales`` user number that orders reference."""
    return sources["erp_user"].select(
        F.col("user_no").alias("inside_sales"),
        full_name("first_name", "last_name").alias("salesperson"),
    )


class Dimension(NamedTuple):
    build: Callable[[Sources], DataFrame]
    natural_key: str
    source: str


# The dimensions in load order.
DIMENSIONS = {
    "dim_customer": Dimension(build_customers, "customer_key", "customer_address"),
    "dim_shipper": Dimension(build_shippers, "shipper_key", "sales_shipper"),
    "dim_po": Dimension(build_orders, "po_key", "sales_po"),
    "dim_part": Dimension(build_parts, "part_key", "part_master"),
    "dim_release": Dimension(build_releases, "release_key", "sales_release"),
}


def load_dimension(table: str, sources: Sources, target: Target) -> DataFrame:
    """Overwrite one dimension table and return it as stored."""
    return target.replace(table, DIMENSIONS[table].build(sources))


def load_dimensions(
    sources: Sources, target: Target, tables: Sequence[str] = tuple(DIMENSIONS)
) -> None:
    """Overwrite the tables in order. If one fails, earlier tables are not rolled back and later ones are unchanged."""
    if target.is_transactional:
        # Staging would write these tables twice.
        for table in tables:
            load_dimension(table, sources, target)
    else:
        for _, staged in stage_dimensions(sources, target, tables):
            staged.publish()


def stage_dimensions(
    sources: Sources, target: Target, tables: Sequence[str] = tuple(DIMENSIONS)
) -> Iterator[tuple[str, StagedWrite]]:
    """Stage the tables without publishing them and yield the staged writes in order, up to the first failure.

    The dimensions are independent, so they are written concurrently and small ones do not leave executors idle.
    """

    def stage(table: str) -> StagedWrite:
        return target.stage(table, DIMENSIONS[table].build(sources))

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(target.spark)(stage), table)
            for table in tables
        }
        for table, future in futures.items():
            yield table, future.result()


def dim_customer(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the customer dimension: the distinct pairs of address number and ship-to code."""
    return load_dimension(
        "dim_customer", Sources.of(spark, source), Target.of(spark, target)
    )


def dim_shipper(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the shipper dimension: shipments with their freight amounts and release keys."""
    return load_dimension(
        "dim_shipper", Sources.of(spark, source), Target.of(spark, target)
    )


def dim_po(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the order dimension: orders with status, salesperson and type."""
    return load_dimension("dim_po", Sources.of(spark, source), Target.of(spark, target))


def dim_part(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the product dimension: products with their item numbers."""
    return load_dimension(
        "dim_part", Sources.of(spark, source), Target.of(spark, target)
    )


def dim_release(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the release dimension: release rows with numeric quantities."""
    return load_dimension(
        "dim_release", Sources.of(spark, source), Target.of(spark, target)
    )
