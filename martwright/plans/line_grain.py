"""Order line lifecycle tables: price history and milestones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.operators.history import version_history
from martwright.plans.order_book import OrderBook, open_quantity
from martwright.sources import Source, Target

PRICE_HISTORY_TABLE = "dim_price_history"
MILESTONE_TABLE = "fact_line_milestones"


def dim_price_history(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the price history (SCD Type 2), with one row per order line and price validity interval.

    A line's intervals never overlap, so a join on line and day matches at most one price, whereas a join
    with the source matches all of them. Undated prices are excluded; an unchanged price starts no new interval.
    """
    order_book = OrderBook.of(spark, source)
    versions = version_history(
        order_book.dated_prices,
        "line_id",
        "effective_date",
        ["price"],
        like=order_book.price_rows,
    )
    return Target.of(spark, target).replace(
        PRICE_HISTORY_TABLE, versions.withColumnRenamed("line_id", "po_line_key")
    )


def fact_line_milestones(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the accumulating snapshot of when each order line was ordered, due, first shipped and completed.

    A milestone is null until it is reached. A ship date counts only once some quantity has shipped; until
    then it is a planned date. A line is complete when all its releases have valid quantities and none is open.
    """
    order_book = OrderBook.of(spark, source)
    due_day = F.to_date("due_date")
    ship_day = F.when(F.col("quantity_shipped") > 0, F.to_date("ship_date"))
    is_fulfilled = (
        known("quantity_ordered", "quantity_shipped") & open_quantity().isNull()
    )
    milestones = order_book.releases.groupBy("line_id").agg(
        F.count("*").alias("release_count"),
        F.count(open_quantity()).alias("open_releases"),
        F.min(due_day).alias("first_due_day"),
        F.max(due_day).alias("last_due_day"),
        F.min(ship_day).alias("first_ship_day"),
        F.when(F.bool_and(is_fulfilled), F.max(ship_day)).alias("completed_day"),
    )
    lines = order_book.lines_with_order(
        "customer_address_no", F.to_date("po_date").alias("order_day"), how="left"
    )
    fact = lines.join(milestones, "line_id", "left").select(
        F.col("line_id").alias("po_line_key"),
        F.col("order_id").alias("po_key"),
        F.col("part_id").alias("part_key"),
        "customer_address_no",
        "order_day",
        *milestones.drop("line_id").columns,
        F.datediff("first_ship_day", "order_day").alias("days_to_first_shipment"),
        F.datediff("completed_day", "order_day").alias("days_to_completion"),
    )
    return Target.of(spark, target).replace(
        MILESTONE_TABLE, fact.fillna(0, ["release_count", "open_releases"])
    )
