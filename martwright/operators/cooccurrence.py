"""Compute exact co-occurrence counts for frequent item pairs without self-joining the largest baskets.

If two items share at least ``n`` baskets, the smallest of those is not among the ``n - 1`` largest
baskets of either item. Each item's ``n - 1`` largest baskets are therefore excluded from candidate
generation (prefix filtering; Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
joins in data cleaning", 2006). A basket containing most of the catalogue generates no pairs, and
items in fewer than ``n`` baskets are pruned. The excluded baskets are then probed by key for each
candidate pair, so every count is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.workspace import materialize

BLOCK_ITEMS = 1_000


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that share at least ``min_baskets`` baskets, with the count in ``baskets``.

    ``basket_items`` must contain distinct, non-null ``basket`` and ``item`` rows and is scanned several times.
    """
    if min_baskets < 2:
        raise ValueError(
            "min_baskets must be at least 2; below that every pair in a basket qualifies"
        )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    items_with_size = lookup_join(
        basket_items, basket_sizes, "basket", "inner"
    ).withColumn("rank", F.struct("size", "basket"))

    # The row number limit is also applied before the shuffle, so hot items do not cause skew.
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    excluded_baskets = materialize(
        items_with_size.withColumn("position", F.row_number().over(size_window))
        .filter(F.col("position") < min_baskets)
        .groupBy("item")
        .agg(F.min("rank").alias("cut"), F.collect_list("basket").alias("set_aside")),
        "set-aside",
    )
    prefix_items = lookup_join(
        items_with_size,
        excluded_baskets.select("item", "cut"),
        "item",
        "inner",
        like=basket_items,
    )
    prefix_items = materialize(
        prefix_items.filter(F.col("rank") < F.col("cut")).select("basket", "item"),
        "paired",
    )
    candidates = pairs = materialize(
        _count_pairs(prefix_items, block_size), "candidates"
    )

    # Shared baskets below both cutoffs are already counted. The rest were excluded for the item with the lower cutoff.
    for side in ("a", "b"):
        side_exclusions = excluded_baskets.toDF(
            f"item_{side}", f"cut_{side}", f"set_aside_{side}"
        )
        candidates = lookup_join(
            candidates, side_exclusions, f"item_{side}", "inner", like=pairs
        )
    a_has_lower_cutoff = F.col("cut_a") <= F.col("cut_b")
    probes = candidates.select(
        "item_a",
        "item_b",
        "counted",
        F.when(a_has_lower_cutoff, F.col("item_b"))
        .otherwise(F.col("item_a"))
        .alias("item"),
        F.explode(
            F.when(a_has_lower_cutoff, F.col("set_aside_a")).otherwise(
                F.col("set_aside_b")
            )
        ).alias("basket"),
    )
    return (
        lookup_join(probes, basket_items, ["basket", "item"], "semi", like=basket_items)
        .select("item_a", "item_b", F.lit(1).alias("counted"))
        .unionByName(candidates.select("item_a", "item_b", "counted"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("counted").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count shared baskets per item pair. Large baskets are split into blocks, with one join key per block pair."""
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    replicated_items = lookup_join(
        basket_items, block_counts, "basket", "inner"
    ).select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    left = replicated_items.toDF("basket", "item_a", "block_a", "block_b")
    right = replicated_items.toDF("basket", "item_b", "block_b", "block_a")
    return (
        left.join(right.hint("merge"), ["basket", "block_a", "block_b"])
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("counted"))
    )
