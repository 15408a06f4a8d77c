"""Build the sales fact: releases with their dimension keys, quantities, price, amount and accounting period.

The fact has one row per combination of join matches. Release versions, duplicate rows and multiple prices,
ship-to codes, shipments or periods all fan out a release, and each resulting row carries the full amount, so
plain sums overstate sales; aggregate ``fact_release_grain`` instead.

Everything that depends only on the order line is joined at line grain first. The releases, by
far the largest input, then pass through two joins rather than seven.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import key_number, known
from martwright.operators.joins import FanOutTable, many_to_many_join
from martwright.operators.ranges import TimeRanges
from martwright.operators.sizing import register_join_keys
from martwright.operators.spellings import restore_key_text, compact_key_text
from martwright.plans.calendar import join_periods
from martwright.plans.dimensions import DIMENSIONS, load_dimensions
from martwright.sources import Source, Sources, Target
from martwright.sources.catalog import quoted
from martwright.sources.target import Layout
from martwright.workspace import materialize

FACT_TABLE = "fact_sales_release"
FACT_COLUMNS = (
    "po_key",
    "part_key",
    "customer_address_no",
    "shipper_key",
    "release_key",
    "Quantity_Ordered",
    "Quantity_Shipped",
    "Quantity_Remaining",
    "Price",
    "amount",
    "ship_date",
    "customer_due_date",
    "Period",
    "Quarter",
)


def derived_measures() -> dict[str, Column]:
    """Return expressions for the measures computed from other columns of the same fact row."""
    return {
        "Quantity_Remaining": F.col("Quantity_Ordered") - F.col("Quantity_Shipped"),
        "amount": F.col("Quantity_Ordered") * F.col("Price"),
    }


@dataclass(frozen=True)
class FactLookups:
    """Lookup tables for enriching releases, prepared once and reusable across batches."""

    lines: FanOutTable
    shipments: FanOutTable
    fiscal_period: DataFrame

    @classmethod
    def prepare(
        cls, sources: Sources, dimensions: Mapping[str, DataFrame]
    ) -> "FactLookups":
        """Build the lookups. The line joins fan out, so their result is materialized to determine its size."""
        shipments = dimensions["dim_shipper"].select(
            key_number("release_key").alias("release_id"), "shipper_key"
        )
        lines = materialize(_join_line_dimensions(sources, dimensions), "fact-lines")
        return cls(
            FanOutTable(lines, "line_id"),
            FanOutTable(shipments, "release_id"),
            sources["fiscal_period"],
        )

    def narrowed_to(self, releases: DataFrame) -> "FactLookups":
        """Return lookups filtered to the lines and shipments of a batch of ``releases``."""
        lines = self.lines.narrowed_to(
            releases.select(key_number("po_line_key").alias("line_id"))
        )
        shipments = self.shipments.narrowed_to(
            releases.select(key_number("release_key").alias("release_id"))
        )
        return FactLookups(lines, shipments, self.fiscal_period)

    def enrich(self, releases: DataFrame, *extra_columns: str) -> DataFrame:
        """Build fact rows, plus ``extra_columns``, from release dimension rows. Drop those with no matching line."""
        keyed_df = releases.withColumns(
            {
                "release_id": key_number("release_key"),
                "line_id": key_number("po_line_key"),
            }
        )
        keyed_df = compact_key_text(keyed_df, "release_key", "release_id")
        # A release with very many shipments makes its line a hot key, which sampling only the releases would miss.
        skew_reference = None if self.shipments.has_hot_keys else keyed_df
        joined_df = self.lines.join(
            self.shipments.join(register_join_keys(keyed_df, "release_id", "line_id")),
            "inner",
            like=skew_reference,
        )
        derived = derived_measures() | {
            "customer_due_date": F.col("due_date"),
            "Period": F.col("period"),
            "Quarter": F.col("quarter"),
        }
        joined_df = join_periods(
            restore_key_text(joined_df, "release_key", "release_id"),
            self.fiscal_period,
            "ship_date",
        )
        return joined_df.select(
            *[
                derived[name].alias(name) if name in derived else name
                for name in FACT_COLUMNS
            ],
            *extra_columns,
        )


def _join_line_dimensions(
    sources: Sources, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each order line row to every combination of its order, customer, product and price rows."""
    line_id = key_number("po_line_key").alias("line_id")
    order_id = key_number("po_key").alias("order_id")
    part_id = key_number("part_key").alias("part_id")
    lines = register_join_keys(
        sources["sales_po_line"].select(line_id, order_id, part_id),
        "line_id",
        "order_id",
        "part_id",
    )

    # The order dimension has no customer key, so take it from the source orders.
    order_customers = sources["sales_po"].select(
        order_id, F.col("customer_address_no").alias("buyer")
    )
    customers = dimensions["dim_customer"].select(
        F.col("customer_key").alias("buyer"),
        F.col("customer_key").alias("customer_address_no"),
    )
    # Join customers to orders rather than to lines, which shuffles far fewer rows.
    order_customers = materialize(
        many_to_many_join(order_customers, customers, "buyer").drop("buyer"),
        "order-customers",
    )
    prices = sources["sales_price"].select(line_id, F.col("price").alias("Price"))

    # Run the joins with the highest fan-out last.
    joined_df = many_to_many_join(
        lines, dimensions["dim_part"].select(part_id, "part_key"), "part_id"
    )
    joined_df = many_to_many_join(
        joined_df,
        dimensions["dim_po"].select(order_id, "po_key"),
        "order_id",
        like=lines,
    )
    joined_df = many_to_many_join(joined_df, order_customers, "order_id", like=lines)
    joined_df = many_to_many_join(joined_df, prices, "line_id", like=lines)
    return joined_df.select(
        "line_id", "po_key", "part_key", "customer_address_no", "Price"
    )


def build_fact(
    sources: Sources, dimensions: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Build the unsorted fact rows. If ``dimensions`` is omitted, derive them from the sources."""
    dimensions = dimensions or derive_dimensions(sources)
    return FactLookups.prepare(sources, dimensions).enrich(dimensions["dim_release"])


def derive_dimensions(sources: Sources) -> dict[str, DataFrame]:
    """Build the fact's dimension inputs without storing any table. Shipments with no release key are excluded."""
    dimensions = {
        table: dimension.build(sources) for table, dimension in DIMENSIONS.items()
    }
    shipments = (
        dimensions["dim_shipper"].filter(known("release_key")).drop("freight_amount")
    )
    return dimensions | {"dim_shipper": materialize(shipments, "shipments")}


def fact_storage(
    target: Target,
    releases: DataFrame,
    by_period: bool = False,
    *,
    as_stored: bool = False,
) -> tuple[str | None, Layout]:
    """Return the partition column and layout for a full rewrite of the fact from ``releases``.

    Rows are sorted by ship date, nulls first, so that date range queries can skip most files. A fact
    already partitioned by period for maintenance stays partitioned. Derived measures are recomputed after
    the shuffle to reduce its size, unless ``as_stored`` is set to preserve their stored values.
    """
    by_period = (
        by_period
        or target.exists(FACT_TABLE)
        and target.partition_column(FACT_TABLE) == "Period"
    )
    ranges = TimeRanges.dividing(releases, "ship_date")

    def sort_by_ship_date(fact: DataFrame) -> DataFrame:
        measures = {} if as_stored else derived_measures()
        partitioned_df = (
            ranges.distribute(fact.drop(*measures))
            .withColumns(measures)
            .select(*map(quoted, fact.columns))
        )
        return partitioned_df.sortWithinPartitions(
            ["Period", "ship_date"] if by_period else ["ship_date"]
        )

    return "Period" if by_period else None, sort_by_ship_date


def fact_with_storage(
    sources: Sources,
    dimensions: Mapping[str, DataFrame],
    target: Target,
    by_period: bool = False,
) -> tuple[DataFrame, str | None, Layout]:
    """Run :func:`build_fact` and :func:`fact_storage` concurrently, scanning ship dates while lines are joined."""
    with ThreadPoolExecutor(1) as pool:
        plan_storage = inheritable_thread_target(target.spark)(fact_storage)
        storage_future = pool.submit(
            plan_storage, target, dimensions["dim_release"], by_period
        )
        return build_fact(sources, dimensions), *storage_future.result()


def load_fact(sources: Sources, target: Target, by_period: bool = False) -> DataFrame:
    """Rebuild and overwrite the fact from the stored dimensions. Nothing is written if a dimension is missing."""
    dimensions = {table: target.read(table) for table in DIMENSIONS}
    return target.replace(
        FACT_TABLE, *fact_with_storage(sources, dimensions, target, by_period)
    )


def fact_sales_release(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the dimensions, then the sales fact, and return the stored fact."""
    sources = Sources.of(spark, source)
    target = Target.of(spark, target)
    load_dimensions(sources, target)
    return load_fact(sources, target)
