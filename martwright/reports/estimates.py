"""Approximate metrics from mergeable sketches, which use a single pass and fixed memory instead of a sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import fiscal_year, known
from martwright.operators.stacking import union_all
from martwright.plans.calendar import join_periods
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source, Target

REACH_TABLE = "period_reach_sketches"

# 2^14 registers: at most 8 kB per sketch and a standard error of 0.8 percent.
HLL_LG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_DISTINCT_COUNT_COLUMNS = {
    "order": "order_id",
    "part": "part_id",
    "customer": "customer_address_no",
}


def approx_period_reach(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Estimate the distinct orders, products and customers per period, fiscal year and overall.

    Distinct counts are not additive, so HyperLogLog sketches are stored per period and merged for each
    rollup level. Every version of a release is counted in each period that contains its ship date.
    """
    book = OrderBook.of(spark, source)
    releases_with_period = join_periods(
        book.release_rows, book.sources["fiscal_period"], "ship_date", "inner"
    )
    sketches = (
        book.with_line(
            releases_with_period, book.lines_with_order("customer_address_no")
        )
        .groupBy("period")
        .agg(
            *[
                F.hll_sketch_agg(column, HLL_LG_REGISTERS).alias(f"{name}_sketch")
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ]
        )
    )
    return estimate_reach_from_sketches(
        Target.of(spark, target).replace(REACH_TABLE, sketches)
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from any subset of the stored period sketches."""
    labels = {
        "period": F.col("period"),
        "year": fiscal_year("period"),
        "total": F.lit("all"),
    }
    return (
        union_all(
            sketches.withColumns({"level": F.lit(level), "label": label})
            for level, label in labels.items()
        )
        .groupBy("level", "label")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
                    f"{name}_estimate"
                )
                for name in _DISTINCT_COUNT_COLUMNS
            ]
        )
    )


def approx_release_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of release amounts in each accounting period."""
    book = OrderBook.of(spark, source)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        book.with_period(book.with_line(book.releases, book.priced_lines))
        .select("period", amount().alias("amount"))
        .filter(known("amount"))
        .groupBy("period")
        .agg(F.count("*").alias("release_count"), quantiles.alias("quantiles"))
        .select(
            "period",
            "release_count",
            *[F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )
