"""Audits that measure join fan-out in the sales fact table and identify its causes."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from martwright.functions import key_number, known, total
from martwright.operators.joins import lookup_join
from martwright.operators.sizing import materialize_if_large
from martwright.plans.calendar import join_periods, with_periods
from martwright.plans.dimensions import build_customers
from martwright.plans.fact import FACT_TABLE, fact_sales_release
from martwright.plans.order_book import OrderBook, amount
from martwright.sources import Source, Target

DISAGREEMENT_TABLE = "fact_disagreements"
FAN_OUT_COLUMNS = (
    "release_rows",
    "line_rows",
    "order_rows",
    "ship_to_rows",
    "price_rows",
    "period_rows",
    "shipper_rows",
)


def fact_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the release versions that fan out to multiple fact rows, with the match count for each join."""
    return count_join_matches(OrderBook.of(spark, source)).filter(
        F.col("fact_rows") > 1
    )


def count_join_matches(book: OrderBook) -> DataFrame:
    """Return the match count of each join, and their product, per release version that matches a line.

    Tables are pre-aggregated to counts before joining, so the fan-out is never materialized. A join
    without a match keeps the row and counts as 1. Orders count twice because the fact joins them twice.
    """
    versions = (
        book.release_rows.groupBy(
            "release_key", "update_date", "release_id", "line_id", "ship_date"
        )
        .count()
        .withColumnRenamed("count", "release_rows")
    )
    match_counts = with_periods(
        _add_match_counts(book, versions), book.sources["fiscal_period"], "ship_date"
    )
    fact_rows = (
        F.col("release_rows")
        * F.col("period_rows")
        * F.col("price_rows")
        * _copies_per_price()
    )
    return match_counts.withColumn(
        "period_rows", F.greatest("period_count", F.lit(1))
    ).select(
        "release_key", "update_date", *FAN_OUT_COLUMNS, fact_rows.alias("fact_rows")
    )


def fact_overcount_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compare fact table totals per period with totals that count each release once.

    Fact totals are derived from join match counts, so the cost does not grow with the fan-out.
    """
    book = OrderBook.of(spark, source)
    fan_out = _copies_per_price()
    matched = join_periods(
        _add_match_counts(book, book.release_rows),
        book.sources["fiscal_period"],
        "ship_date",
    )
    fact_measures = matched.select(
        "period",
        (fan_out * F.col("price_rows")).alias("fact_rows"),
        (fan_out * F.col("quantity_ordered") * F.col("price_sum")).alias("fact_amount"),
    )
    release_measures = book.with_period(
        book.with_line(book.releases, book.priced_lines)
    ).select(
        "period", F.lit(True).alias("is_release"), amount().alias("release_amount")
    )
    return (
        fact_measures.unionByName(release_measures, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
            total("fact_amount").alias("fact_amount"),
            F.count("is_release").alias("release_count"),
            total("release_amount").alias("release_amount"),
        )
        .withColumn("overcount_factor", F.try_divide("fact_amount", "release_amount"))
    )


def fact_reconciliation(
    spark: SparkSession,
    source: Source,
    target: Target | str | None = None,
    table: str = FACT_TABLE,
) -> DataFrame:
    """Reconcile the stored fact table's row count per release with the count expected from the sources.

    Expected counts come from match counts, independently of the load's joins, so they detect a stale table
    as well as missing or duplicated rows. Returns one row per ``finding``: ``agrees``, ``missing``,
    ``unexpected`` or ``differs``. Mismatched releases are written to ``DISAGREEMENT_TABLE``. ``table`` may
    name another fact table, such as the streaming one; the default table is loaded first if it does not exist.
    """
    book = OrderBook.of(spark, source)
    target = Target.of(spark, target)
    if table == FACT_TABLE and not target.exists(table):
        fact_sales_release(spark, book.sources, target)
    fact = target.read(table)
    expected = _count_expected_rows(book).withColumn("stored", F.lit(0))
    per_release = (
        expected.unionByName(
            fact.select(
                "release_key", F.lit(0).alias("expected"), F.lit(1).alias("stored")
            )
        )
        .groupBy("release_key")
        .agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    )
    finding = (
        F.when(F.col("stored") == F.col("expected"), "agrees")
        .when(F.col("stored") == 0, "missing")
        .when(F.col("expected") == 0, "unexpected")
        .otherwise("differs")
    )
    reconciled = materialize_if_large(
        per_release.withColumn("finding", finding), "reconciled"
    )
    target.replace(DISAGREEMENT_TABLE, reconciled.filter(F.col("finding") != "agrees"))
    return reconciled.groupBy("finding").agg(
        F.count("*").alias("release_count"),
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
    )


def _count_expected_rows(book: OrderBook) -> DataFrame:
    """Count the ``expected`` fact rows per release row. Periods are counted first, so only keys are shuffled."""
    releases = with_periods(
        book.release_rows, book.sources["fiscal_period"], "ship_date"
    )
    match_counts = _add_match_counts(
        book, releases.select("release_key", "release_id", "line_id", "period_count")
    )
    expected = (
        F.greatest("period_count", F.lit(1)) * F.col("price_rows") * _copies_per_price()
    )
    return match_counts.select("release_key", expected.alias("expected"))


def _add_match_counts(book: OrderBook, releases: DataFrame) -> DataFrame:
    """Add each equi-join's match count (at least 1) to the release rows that match a line."""
    joined = lookup_join(
        releases, _count_shipment_matches(book), "release_id", like=book.release_rows
    )
    nullable_columns = ("order_rows", "ship_to_rows", "price_rows", "shipper_rows")
    return book.with_line(joined, _count_line_matches(book)).fillna(1, nullable_columns)


def _copies_per_price() -> Column:
    """Return the number of fact rows that a release row produces per price and period."""
    order_rows = F.col("order_rows")
    return (
        F.col("line_rows")
        * order_rows
        * order_rows
        * F.col("ship_to_rows")
        * F.col("shipper_rows")
    )


def _count_line_matches(book: OrderBook) -> DataFrame:
    sources = book.sources
    ship_tos = (
        build_customers(sources)
        .groupBy(F.col("customer_key").alias("customer_address_no"))
        .agg(F.count("*").alias("ship_to_rows"))
    )
    orders = _group_by_numeric_key(sources["sales_po"], "po_key", "order_id").agg(
        F.count("*").alias("order_rows"),
        F.first("customer_address_no").alias("customer_address_no"),
    )
    orders = lookup_join(
        orders, ship_tos, "customer_address_no", like=sources["sales_po"]
    )
    prices = _group_by_numeric_key(
        sources["sales_price"], "po_line_key", "line_id"
    ).agg(F.count("*").alias("price_rows"), F.sum("price").alias("price_sum"))
    return (
        lookup_join(book.line_rows.filter(known("line_id")), orders, "order_id")
        .groupBy("line_id")
        .agg(
            F.count("*").alias("line_rows"),
            *[F.first(name).alias(name) for name in ("order_rows", "ship_to_rows")]
        )
        .join(prices, "line_id", "left")
    )


def _count_shipment_matches(book: OrderBook) -> DataFrame:
    shipper_counts = _group_by_numeric_key(
        book.sources["sales_shipper"], "shipper_key", "shipper_id"
    ).count()
    matched = lookup_join(book.carriage_rows, shipper_counts, "shipper_id", "inner")
    return matched.groupBy("release_id").agg(F.sum("count").alias("shipper_rows"))


def _group_by_numeric_key(table: DataFrame, key: str, key_alias: str) -> GroupedData:
    return (
        table.withColumn(key_alias, key_number(key))
        .filter(known(key_alias))
        .groupBy(key_alias)
    )
