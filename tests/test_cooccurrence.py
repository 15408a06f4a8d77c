"""Tests for frequent item pairs against a brute-force count of every pair in every basket."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martwright.operators.cooccurrence import frequent_pairs
from tests.comparison import assert_same_rows

SCHEMA = "basket int, item int"


@pytest.mark.parametrize(("min_baskets", "block_items"), [(2, 1000), (3, 4), (5, 7)])
def test_pair_counts_match_brute_force(frame, min_baskets, block_items):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 3, 5, 8])))
        for _ in range(120)
    ]
    baskets += [list(range(40)), list(range(0, 40, 2)), list(range(10, 35))]
    basket_items_df = frame(
        [(basket, item) for basket, items in enumerate(baskets) for item in items],
        SCHEMA,
    )
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        frequent_pairs(basket_items_df, min_baskets, block_items).collect(), expected
    )


def test_counts_large_basket_without_generating_all_pairs(spark, frame):
    """Generating all pairs for a 300,000-item basket would produce 45 billion rows."""
    large_basket_df = spark.range(300_000).select(
        F.lit(0).alias("basket"), F.col("id").cast("int").alias("item")
    )
    small_baskets_df = frame([(1, 5), (1, 6), (1, 7), (2, 5), (2, 6), (3, 7)], SCHEMA)
    assert_same_rows(
        frequent_pairs(large_basket_df.unionByName(small_baskets_df), 3).collect(),
        [(5, 6, 3)],
    )


def test_rejects_min_baskets_below_two(frame):
    with pytest.raises(ValueError, match="at least 2"):
        frequent_pairs(frame([], SCHEMA), 1)
