"""The current state of the order book, with releases, lines and orders deduplicated.

The extracts contain duplicates and old versions, which fan out in the sales fact. Reports and models start
from here instead. Columns named ``*_id`` are numeric keys, null where the key is missing or malformed.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import key_number, known, quantity
from martwright.operators.joins import lookup_join
from martwright.operators.latest import get_latest_rows
from martwright.plans.calendar import with_period
from martwright.sources import Source, Sources
from martwright.workspace import materialize


def parse_releases(sales_release: DataFrame) -> DataFrame:
    """Parse the line key and quantities of release rows as numbers. Also supports streaming DataFrames."""
    return sales_release.select(
        "release_key",
        key_number("po_line_key").alias("line_id"),
        "ship_date",
        "due_date",
        quantity("quantity").alias("quantity_ordered"),
        quantity("quantity_shipped").alias("quantity_shipped"),
        "update_date",
    )


def open_quantity() -> Column:
    """Return a release's unshipped quantity, or null if it is fully shipped or a quantity could not be parsed."""
    ordered = F.col("quantity_ordered")
    shipped = F.col("quantity_shipped")
    return F.when(ordered > shipped, ordered - shipped)


def amount() -> Column:
    """Return the ordered quantity multiplied by the line's price."""
    return F.col("quantity_ordered") * F.col("price")


class OrderBook:
    """Lazy DataFrames of the current releases, lines and orders, and the joins between them."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "OrderBook":
        """Return the order book for a job's source. Jobs using :class:`SharedSources` share one instance."""
        return (
            source.book
            if isinstance(source, SharedSources)
            else cls(Sources.of(spark, source))
        )

    @cached_property
    def release_rows(self) -> DataFrame:
        """All extracted release rows. Used for hot key detection because reading them needs no shuffle."""
        return parse_releases(self.sources["sales_release"]).withColumn(
            "release_id", key_number("release_key")
        )

    @cached_property
    def releases(self) -> DataFrame:
        """The latest version of each release."""
        return get_latest_rows(
            self.release_rows.drop("release_id"), "release_key", "update_date"
        )

    @cached_property
    def numbered_releases(self) -> DataFrame:
        """The ``releases`` with a valid ``release_id`` for shipper lines to join on. That join reuses their shuffle."""
        return get_latest_rows(
            self.release_rows.filter(known("release_id")), "release_id", "update_date"
        )

    @cached_property
    def open_releases(self) -> DataFrame:
        """The releases with a non-null ``open_quantity``."""
        return self.releases.withColumn("open_quantity", open_quantity()).filter(
            known("open_quantity")
        )

    @cached_property
    def line_rows(self) -> DataFrame:
        """All extracted line rows, including duplicates."""
        return self.sources["sales_po_line"].select(
            "po_line_key",
            key_number("po_line_key").alias("line_id"),
            key_number("po_key").alias("order_id"),
            key_number("part_key").alias("part_id"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Deduplicated lines with a valid join key for releases and prices: ``line_id``, ``order_id``, ``part_id``."""
        return (
            self.line_rows.drop("po_line_key")
            .filter(known("line_id"))
            .dropDuplicates(["line_id"])
        )

    @cached_property
    def all_lines(self) -> DataFrame:
        """Like ``lines``, but including lines with a malformed ``po_line_key``."""
        return self.line_rows.dropDuplicates(["po_line_key"]).drop("po_line_key")

    @cached_property
    def price_rows(self) -> DataFrame:
        """The price rows with a non-null ``line_id`` and ``price``."""
        prices = self.sources["sales_price"]
        prices = prices.select(
            key_number("po_line_key").alias("line_id"), "effective_date", "price"
        )
        return prices.filter(known("line_id", "price"))

    @cached_property
    def dated_prices(self) -> DataFrame:
        """The highest ``price`` per line and non-null ``effective_date``."""
        dated_df = self.price_rows.filter(known("effective_date"))
        return dated_df.groupBy("line_id", "effective_date").agg(
            F.max("price").alias("price")
        )

    @cached_property
    def newest_prices(self) -> DataFrame:
        """The latest ``price`` per line. Undated prices sort as oldest; ties go to the highest price."""
        latest_price = F.max(F.struct("effective_date", "price"))["price"].alias(
            "price"
        )
        return self.price_rows.groupBy("line_id").agg(latest_price)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The ``lines`` with their latest ``price``."""
        return self.with_price(self.lines)

    @cached_property
    def orders(self) -> DataFrame:
        """Deduplicated orders with a valid join key for lines: ``order_id`` and the source columns."""
        orders = self.sources["sales_po"].withColumn("order_id", key_number("po_key"))
        return orders.filter(known("order_id")).dropDuplicates(["order_id"])

    @cached_property
    def carriage_rows(self) -> DataFrame:
        """The shipper lines with a non-null ``shipper_id`` and ``release_id``, including duplicates."""
        return (
            self.sources["sales_shipper_line"]
            .select(
                key_number("shipper_key").alias("shipper_id"),
                key_number("release_key").alias("release_id"),
            )
            .filter(known("shipper_id", "release_id"))
        )

    @cached_property
    def shippers(self) -> DataFrame:
        """Deduplicated shipments, including those with a malformed key."""
        return self.shipper_rows.dropDuplicates(["shipper_key"])

    @cached_property
    def shipper_rows(self) -> DataFrame:
        """All extracted shipment rows: ``shipper_key``, ``shipper_id``, ``freight_amount``."""
        shipper_id = key_number("shipper_key").alias("shipper_id")
        return self.sources["sales_shipper"].select(
            "shipper_key", shipper_id, "freight_amount"
        )

    def with_line(
        self, releases: DataFrame, lines: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join releases to a DataFrame with one row per line. Blanket order lines can heavily skew this join."""
        return lookup_join(releases, lines, "line_id", how, like=self.release_rows)

    def line_rows_with_order(
        self, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join ``line_rows`` to the given ``columns`` of their order."""
        return lookup_join(
            self.line_rows.drop("po_line_key"),
            self.orders.select("order_id", *columns),
            "order_id",
            how,
        )

    def lines_with_order(self, *columns: Column | str, how: str = "inner") -> DataFrame:
        """Return ``lines`` with the given ``columns`` of their order.

        Deduplicating after the join leaves the rows partitioned by line for the next join.
        """
        return (
            self.line_rows_with_order(*columns, how=how)
            .filter(known("line_id"))
            .dropDuplicates(["line_id"])
        )

    def with_price(self, lines: DataFrame) -> DataFrame:
        """Add each line's latest ``price``, or null if it has none."""
        return lines.join(self.newest_prices, "line_id", "left")

    def with_period(self, releases: DataFrame) -> DataFrame:
        """Add a single reporting ``period`` and ``quarter`` to each release, based on its ship date."""
        return with_period(releases, self.sources["fiscal_period"], "ship_date")

    def carried_releases(self, *columns: Column | str) -> DataFrame:
        """Return one row per ``shipper_id`` and existing release in that shipment, with the release's ``columns``."""
        releases = self.numbered_releases.select("release_id", *columns)
        return lookup_join(
            self.carriage_rows, releases, "release_id", "inner"
        ).distinct()

    def releases_with_shipper_count(self, shipper_lines: DataFrame) -> DataFrame:
        """Return ``releases`` with the count of distinct shipments that reference each in ``shipper_lines``.

        Versions are grouped by the numeric release key, falling back to the raw key. The join then
        reuses that shuffle, and malformed keys do not cause null-key skew.
        """
        release_id_str = F.col("release_id").cast("string")
        versions = self.release_rows.withColumn(
            "identity", F.coalesce(release_id_str, "release_key")
        )
        shipper_counts = shipper_lines.groupBy(release_id_str.alias("identity")).agg(
            F.count_distinct("shipper_id").alias("shipper_count")
        )
        releases = get_latest_rows(versions, "identity", "update_date")
        return (
            releases.join(shipper_counts, "identity", "left")
            .drop("identity")
            .fillna(0, ["shipper_count"])
        )

    def line_totals(self) -> DataFrame:
        """Return each line that has releases, with its ``release_count`` and ``amount``.

        Releases are pre-aggregated per line, so a blanket order line enters the join as a single row.
        """
        per_line = self.releases.groupBy("line_id").agg(
            F.count("*").alias("release_count"),
            F.sum("quantity_ordered").alias("quantity_ordered"),
        )
        return per_line.join(self.priced_lines, "line_id").withColumn(
            "amount", amount()
        )

    def order_totals(self) -> DataFrame:
        """Return each order that has releases, with its ``release_count`` and nullable ``amount``."""
        per_order = (
            self.line_totals()
            .groupBy("order_id")
            .agg(
                F.sum("release_count").alias("release_count"),
                F.sum("amount").alias("amount"),
            )
        )
        return per_order.join(self.orders, "order_id")


class MaterializedOrderBook(OrderBook):
    """An order book that materializes its DataFrames to the shared directory on first access."""

    @cached_property
    def releases(self) -> DataFrame:
        return materialize(super().releases, "current-releases")

    @cached_property
    def numbered_releases(self) -> DataFrame:
        return self.releases.withColumn("release_id", key_number("release_key")).filter(
            known("release_id")
        )

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(super().lines, "current-lines")

    @cached_property
    def newest_prices(self) -> DataFrame:
        return materialize(super().newest_prices, "current-prices")

    @cached_property
    def orders(self) -> DataFrame:
        return materialize(super().orders, "current-orders")

    def lines_with_order(self, *columns: Column | str, how: str = "inner") -> DataFrame:
        return lookup_join(
            self.lines, self.orders.select("order_id", *columns), "order_id", how
        )


class SharedSources(Sources):
    """Sources shared by consecutive jobs, so that parsing and deduplication run once rather than per job."""

    def __init__(self, spark: SparkSession, source: Source):
        sources = Sources.of(spark, source)
        super().__init__(lambda table: sources[table])
        self.book = MaterializedOrderBook(sources)
