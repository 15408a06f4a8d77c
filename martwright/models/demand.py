"""Forecast monthly demand per product with exponential smoothing.

A product with thousands of releases has a clear monthly trend, while one with only a few needs heavier
smoothing. Products are therefore grouped into size classes by release count, and each class uses the
smoothing factor with the lowest backtest error over the last four quarters.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import known, total
from martwright.plans.order_book import OrderBook
from martwright.sources import Source
from martwright.workspace import materialize

FIRST_MONTH = date(2024, 10, 1)
HORIZON_MONTHS = 3
NUM_BACKTESTS = 4

# Candidate weights for the most recent month; the first is the default for classes without a backtest.
SMOOTHING_FACTORS = (0.2, 0.1, 0.3, 0.5)


def part_demand_forecast(
    spark: SparkSession, source: Source, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Return three months of forecast and actual demand from ``first_month`` for each product with prior demand."""
    book = OrderBook.of(spark, source)
    valid_releases = book.releases.filter(
        F.col("due_date").isNotNull() & (F.col("quantity_ordered") > 0)
    )
    month_offset = F.months_between(
        F.trunc("due_date", "month"), F.lit(first_month)
    ).cast("int")
    demand = (
        book.with_line(valid_releases, book.lines.filter(known("part_id")))
        .groupBy(F.col("part_id").alias("part_key"), month_offset.alias("month"))
        .agg(
            F.sum("quantity_ordered").alias("quantity"), F.count("*").alias("releases")
        )
    )
    backtests = materialize(_build_backtests(demand), "trials")

    def sum_squared_errors(level: Column) -> Column:
        return F.aggregate(
            "actuals", F.lit(0.0), lambda acc, actual: acc + F.pow(actual - level, 2)
        )

    # At most 19 rows, because a size class is the order of magnitude of a count.
    best_candidates = (
        backtests.filter(F.col("origin") < 0)
        .select(
            "size_class", "actuals", F.posexplode("levels").alias("candidate", "level")
        )
        .groupBy("size_class", "candidate")
        .agg(F.sum(sum_squared_errors(F.col("level"))).alias("error"))
        .groupBy("size_class")
        .agg(F.min_by("candidate", F.struct("error", "candidate")).alias("candidate"))
    )
    return (
        backtests.filter(F.col("origin") == 0)
        .join(F.broadcast(best_candidates), "size_class", "left")
        .select("*", F.posexplode("actuals").alias("ahead", "actual_quantity"))
        .select(
            "part_key",
            F.add_months(F.lit(first_month), "ahead").alias("forecast_month"),
            "actual_quantity",
            F.get("levels", F.coalesce("candidate", F.lit(0))).alias(
                "forecast_quantity"
            ),
        )
    )


def _build_backtests(demand: DataFrame) -> DataFrame:
    """Compute each candidate's smoothed level of prior demand and the later actuals, per product and origin month.

    Origin 0 is the live forecast. Backtest origins are whole horizons earlier and use only data before month 0.
    """
    origins = F.array(
        *[F.lit(-HORIZON_MONTHS * fold) for fold in range(NUM_BACKTESTS + 1)]
    )
    months_ahead = F.col("month") - F.col("origin")
    quantity = F.col("quantity")
    levels = [
        total(
            F.when(
                months_ahead < 0, quantity * alpha * F.pow(1 - alpha, -months_ahead - 1)
            )
        )
        for alpha in SMOOTHING_FACTORS
    ]
    actuals = [
        total(F.when(months_ahead == step, quantity)) for step in range(HORIZON_MONTHS)
    ]
    return (
        demand.withColumn("origin", F.explode(origins))
        .groupBy("part_key", "origin")
        .agg(
            F.floor(F.log10(F.sum(F.when(months_ahead < 0, F.col("releases"))))).alias(
                "size_class"
            ),
            F.array(*levels).alias("levels"),
            F.array(*actuals).alias("actuals"),
        )
        .filter(known("size_class"))
    )
