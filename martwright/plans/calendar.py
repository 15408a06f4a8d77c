"""The fiscal calendar. Periods are half-open intervals and may overlap, leave gaps, be empty or lack a bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import fiscal_year, quarter_label
from martwright.operators.intervals import interval_join, with_covering_intervals
from martwright.sources import Source, Sources, Target

DATE_TABLE = "dim_date"


def join_periods(
    df: DataFrame, fiscal_period: DataFrame, time_col: str, how: str = "left"
) -> DataFrame:
    """Add ``period`` and ``quarter``, producing one row for each period that contains ``time_col``."""
    joined = interval_join(
        df, _select_periods(fiscal_period), time_col, "begin_date", "end_date", how
    )
    return joined.drop("begin_date", "end_date")


def with_periods(df: DataFrame, fiscal_period: DataFrame, time_col: str) -> DataFrame:
    """Add ``periods`` (all periods containing ``time_col``, sorted by label, or null if none) and ``period_count``."""
    return with_covering_intervals(
        df,
        _select_periods(fiscal_period),
        time_col,
        "begin_date",
        "end_date",
        "periods",
    ).withColumn(
        "period_count", F.coalesce(F.array_size("periods"), F.lit(0)).cast("bigint")
    )


def with_period(df: DataFrame, fiscal_period: DataFrame, time_col: str) -> DataFrame:
    """Add ``period`` and ``quarter`` without fan-out. If periods overlap, use the one whose label sorts first."""
    first_period = F.get("periods", 0)
    return (
        with_periods(df, fiscal_period, time_col)
        .withColumns(
            {"period": first_period["period"], "quarter": first_period["quarter"]}
        )
        .drop("periods", "period_count")
    )


def release_period_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each release row once per fiscal period containing its ship date, or once with a null period."""
    sources = Sources.of(spark, source)
    releases = sources["sales_release"].select(
        "release_key", "update_date", "ship_date"
    )
    return join_periods(releases, sources["fiscal_period"], "ship_date")


def dim_date(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the date dimension with every distinct order, due and ship date and its fiscal period.

    Placeholder dates are included, so that every date in the mart has a matching dimension row.
    """
    sources = Sources.of(spark, source)
    timestamps = sources["sales_release"].select(
        F.explode(F.array("ship_date", "due_date")).alias("moment")
    )
    timestamps = timestamps.unionByName(
        sources["sales_po"].select(F.col("po_date").alias("moment"))
    )
    days = (
        timestamps.select(F.to_date("moment").alias("calendar_day")).dropna().distinct()
    )
    dimension = with_period(days, sources["fiscal_period"], "calendar_day").select(
        "calendar_day",
        F.year("calendar_day").alias("calendar_year"),
        F.month("calendar_day").alias("calendar_month"),
        (F.weekday("calendar_day") + 1).alias("iso_weekday"),
        fiscal_year("period").alias("fiscal_year"),
        "quarter",
        "period",
    )
    return Target.of(spark, target).replace(DATE_TABLE, dimension)


def _select_periods(fiscal_period: DataFrame) -> DataFrame:
    return fiscal_period.select(
        F.col("period_display").alias("period"),
        quarter_label("quarter_group").alias("quarter"),
        "begin_date",
        "end_date",
    )
