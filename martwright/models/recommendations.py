"""Recommend products that a customer is likely to order for the first time.

Customers tend to buy within a few product families. Families are detected by label propagation on the
product-customer graph, which costs one join per pass and avoids both generating product pairs and scoring
every product for every customer. A product's score is the higher of two values: its share of family
sales times the customer's purchases in that family, and its share of all sales times a smaller
general-interest weight. Both decrease with the product's rank in a best-seller list, so reading each
list to a depth of ``top`` plus the customer's purchase count gives the exact top products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.ordered import OrderedGroups, group_sum, row_number
from martwright.operators.sizing import shuffle_partitions
from martwright.plans.order_book import OrderBook
from martwright.sources import Source
from martwright.workspace import materialize

TRAIN_BEFORE = date(2024, 1, 1)
PROPAGATION_PASSES = 2

# A product with this multiple of the mean buyer count is a weak signal of individual preference.
POPULARITY_THRESHOLD = 8.0
# A customer's weight for the overall best-seller list: a base value plus a fraction of their purchase count.
GENERAL_BASE, GENERAL_SHARE = 3.0, 0.3

# Sentinel ID for the list of all products; family IDs are 32-bit product keys, so they cannot collide with it.
_ALL_PRODUCTS = 1 << 32
_RANKS_PER_ROW = 10_000


def customer_part_recommendations(
    spark: SparkSession,
    source: Source,
    top: int = 10,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Recommend ``top`` new products per customer, based on orders placed before ``train_before``."""
    book = OrderBook.of(spark, source)
    purchases = materialize(
        book.line_rows_with_order("po_date", "customer_address_no")
        .filter(F.to_date("po_date") < F.lit(train_before))
        .select("customer_address_no", F.col("part_id").alias("part_key"))
        .dropna()
        .distinct(),
        "purchases",
    )
    products = materialize(_product_families(purchases), "families")
    product_lists = products.withColumn(
        "list", F.explode(F.array("family", F.lit(_ALL_PRODUCTS)))
    ).drop("family")
    purchase_counts = (
        lookup_join(purchases, product_lists, "part_key", "inner")
        .groupBy("customer_address_no", "list")
        .agg(F.count("*").alias("owned"))
    )
    candidate_ranks = _candidate_rank_ranges(purchase_counts, top)
    candidates = (
        lookup_join(
            candidate_ranks,
            _rank_products(product_lists),
            ["list", "position"],
            "inner",
        )
        .groupBy("customer_address_no", "part_key")
        .agg(F.max(F.col("interest") * F.col("share")).alias("score"))
        .join(purchases, ["customer_address_no", "part_key"], "anti")
    )
    rank_window = Window.partitionBy("customer_address_no").orderBy(
        F.desc("score"), "part_key"
    )
    return candidates.select(
        "customer_address_no",
        F.row_number().over(rank_window).alias("suggestion_rank"),
        "part_key",
    ).filter(F.col("suggestion_rank") <= top)


def _product_families(purchases: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and assign its ``family`` by alternating customer-product label propagation."""
    buyers = F.col("buyers")
    products = (
        purchases.groupBy("part_key")
        .agg(F.count("*").alias("buyers"))
        .withColumn("family", F.col("part_key"))
    )
    mean_buyers = (
        purchases.agg(F.try_divide(F.count("*"), F.count_distinct("part_key"))).first()[
            0
        ]
        or 1.0
    )
    product_weight = F.sqrt(buyers) / (
        1 + F.pow(buyers / (POPULARITY_THRESHOLD * mean_buyers), 2)
    )
    for _ in range(PROPAGATION_PASSES):
        customers = _majority_vote(
            lookup_join(purchases, products, "part_key", "inner"),
            "customer_address_no",
            product_weight,
        )
        votes = lookup_join(purchases, customers, "customer_address_no", "inner")
        products = _majority_vote(
            votes, "part_key", 1 / F.sqrt("voters")
        ).withColumnRenamed("voters", "buyers")
    return products


def _majority_vote(votes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Pick a ``family`` per ``key`` by weighted vote. Weights are summed as integers to keep ties deterministic."""
    vote_totals = votes.groupBy(key, "family").agg(
        F.sum(F.ceil(weight * 1_000_000)).alias("votes"), F.count("*").alias("voters")
    )
    return vote_totals.groupBy(key).agg(
        F.max_by("family", F.struct("votes", -F.col("family").cast("bigint"))).alias(
            "family"
        ),
        F.sum("voters").alias("voters"),
    )


def _rank_products(product_lists: DataFrame) -> DataFrame:
    """Rank each list's products by buyer count, returning their ``position`` and ``share`` of the list's buyers."""
    groups = OrderedGroups.of(
        product_lists.withColumn("descending", -F.col("buyers")),
        ["list"],
        ["descending", "part_key"],
    )
    return groups.scan(
        position=row_number(), list_buyers=group_sum(F.col("buyers"))
    ).rows.select(
        "list",
        "position",
        "part_key",
        (F.col("buyers") / F.col("list_buyers")).alias("share"),
    )


def _candidate_rank_ranges(purchase_counts: DataFrame, top: int) -> DataFrame:
    """Generate enough positions per customer and list to cover ``top`` unpurchased products, if that many exist.

    Positions are repartitioned in chunks to avoid skew from customers who have bought most of the catalogue.
    """
    max_rank = F.col("owned") + top
    chunk_start = F.col("first")
    general_interest = GENERAL_BASE + GENERAL_SHARE * F.col("owned")
    interest = F.when(F.col("list") == _ALL_PRODUCTS, general_interest).otherwise(
        F.col("owned")
    )
    return (
        purchase_counts.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition(
            shuffle_partitions(purchase_counts.sparkSession),
            "customer_address_no",
            "list",
            "first",
        )
        .select(
            "customer_address_no",
            "list",
            interest.alias("interest"),
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _RANKS_PER_ROW - 1, max_rank)
                )
            ).alias("position"),
        )
    )
