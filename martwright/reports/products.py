"""Product reports: sales rankings, pricing and market basket analysis."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import item_number, key_number, known, total
from martwright.operators.cooccurrence import frequent_pairs
from martwright.operators.joins import lookup_join
from martwright.operators.ordered import (
    OrderedGroups,
    group_sum,
    row_number,
    running_sum,
)
from martwright.operators.quantiles import median, value_counts
from martwright.operators.sizing import materialize_if_large
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source
from martwright.workspace import materialize


def top_parts_per_period(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by amount per accounting period, ranking only those in the part master."""
    book = OrderBook.of(spark, source)
    parts = book.sources["part_master"].select(
        key_number("part_key").alias("part_key"),
        item_number("part_no", "revision").alias("item_no"),
    )
    releases_with_period = book.with_period(book.releases).filter(known("period"))
    part_totals = (
        book.with_line(releases_with_period, book.priced_lines)
        .groupBy("period", F.col("part_id").alias("part_key"))
        .agg(
            total("quantity_ordered").alias("quantity_ordered"),
            F.round(total(amount()), 4).alias("amount"),
        )
    )
    # Spark applies the rank limit in each task before the shuffle, so no task sorts an entire period.
    rank_window = Window.partitionBy("period").orderBy(F.desc("amount"), "part_key")
    return (
        part_totals.join(parts, "part_key")
        .withColumn("part_rank", F.row_number().over(rank_window))
        .filter(F.col("part_rank") <= top)
        .select(
            "period", "part_rank", "part_key", "item_no", "quantity_ordered", "amount"
        )
    )


def part_abc_classes(
    spark: SparkSession, source: Source, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by amount and classify by cumulative share: A up to ``a_share``, B up to ``b_share``, else C.

    The product that crosses a threshold stays in the higher class. Amounts are summed as decimals,
    so the classification does not depend on summation order.
    """
    part_totals = (
        OrderBook.of(spark, source)
        .line_totals()
        .filter(known("part_id"))
        .groupBy(F.col("part_id").alias("part_key"))
        .agg(F.round(F.sum("amount"), 4).alias("amount"))
        .filter(F.col("amount") > 0)
        .withColumn("descending", -F.col("amount"))
    )
    decimal_amount = F.col("amount").cast("decimal(34, 4)")
    ranked = OrderedGroups.of(part_totals, [], ["descending", "part_key"]).scan(
        part_rank=row_number(),
        so_far=running_sum(decimal_amount),
        overall=group_sum(decimal_amount),
    )
    preceding_total = F.col("so_far") - decimal_amount
    grand_total = F.col("overall")
    return ranked.rows.select(
        "part_key",
        "amount",
        "part_rank",
        (F.col("so_far").cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_total < grand_total * F.lit(Decimal(str(a_share))), "A")
        .when(preceding_total < grand_total * F.lit(Decimal(str(b_share))), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each product's change in amount between consecutive ship years into volume and price effects.

    Returns and free samples are excluded. ``volume_index * price_index`` equals ``amount / prior_amount``.
    """
    book = OrderBook.of(spark, source)
    sold_releases = book.releases.filter(
        F.col("ship_date").isNotNull() & (F.col("quantity_ordered") > 0)
    )
    lines = book.priced_lines.filter(
        F.col("part_id").isNotNull() & (F.col("price") > 0)
    )
    yearly_totals = (
        book.with_line(sold_releases, lines)
        .groupBy(
            F.col("part_id").alias("part_key"), F.year("ship_date").alias("ship_year")
        )
        .agg(
            F.sum("quantity_ordered").alias("quantity"), F.sum(amount()).alias("amount")
        )
    )
    yoy_window = (
        Window.partitionBy("part_key").orderBy("ship_year").rangeBetween(-1, -1)
    )
    volume_index = F.col("quantity") / F.col("prior_quantity")
    amount_at_prior_price = F.col("prior_amount") * volume_index
    return (
        yearly_totals.withColumns(
            {
                f"prior_{name}": F.sum(name).over(yoy_window)
                for name in ("quantity", "amount")
            }
        )
        .filter(known("prior_quantity"))
        .select(
            "part_key",
            "ship_year",
            "prior_amount",
            amount_at_prior_price.alias("amount_at_prior_price"),
            "amount",
            volume_index.alias("volume_index"),
            F.try_divide("amount", amount_at_prior_price).alias("price_index"),
        )
    )


def part_price_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the min, median and max price for each product and order year with more than one customer."""
    book = OrderBook.of(spark, source)
    group_keys = ["part_key", "order_year"]
    lines = (
        book.with_price(
            book.lines_with_order(
                F.year("po_date").alias("order_year"), "customer_address_no"
            )
        )
        .select(
            F.col("part_id").alias("part_key"),
            "order_year",
            "customer_address_no",
            "price",
        )
        .filter(F.col("price") > 0)
        .dropna()
    )
    lines = materialize_if_large(lines, "prices")
    price_stats = lines.groupBy(*group_keys).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_address_no").alias("customer_count"),
        F.min(F.struct("price", "customer_address_no")).alias("cheapest"),
        F.max("price").alias("max_price"),
    )
    medians = (
        value_counts(lines, group_keys, "price")
        .groupBy(*group_keys)
        .agg(median("price").alias("median_price"))
    )
    return (
        price_stats.filter(F.col("customer_count") > 1)
        .join(medians, group_keys)
        .select(
            *group_keys,
            "line_count",
            "customer_count",
            F.col("cheapest.price").alias("min_price"),
            "median_price",
            "max_price",
            F.col("cheapest.customer_address_no").alias("cheapest_customer"),
        )
    )


def parts_ordered_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs sharing at least ``min_orders`` orders; ``lift`` is observed over expected co-occurrence."""
    lines = (
        OrderBook.of(spark, source)
        .line_rows.select("order_id", "part_id")
        .toDF("basket", "item")
    )
    basket_items = materialize(lines.dropna().distinct(), "baskets")
    order_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "part_a", "part_b", "pair_orders"
    )
    pairs = materialize_if_large(pairs, "pairs")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            order_counts.toDF(f"part_{side}", f"orders_{side}"),
            f"part_{side}",
            "inner",
        )
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("pair_orders").cast("double") * total_orders / lift_denominator
    )
