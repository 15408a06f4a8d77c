"""Streaming aggregation of release changes by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import is_among, total
from martwright.operators.joins import join_code_table
from martwright.plans.order_book import parse_releases
from martwright.sources import Target
from martwright.sources.target import get_partition_values
from martwright.streaming.feed import Feed
from martwright.workspace import materialize

CHANGE_TABLE = "release_changes"
ACTIVITY_TABLE = "daily_release_activity"


def track_daily_activity(feed: Feed, target: Target) -> DataFrame:
    """Count each change once on its update date, however late it arrives, and return the activity table.

    Distinct changes are stored in a table partitioned by month. Each micro-batch is deduplicated map-side
    before any shuffle, its new changes are appended, and only the affected days are recomputed.
    """
    quantity_shipped = F.col("quantity_shipped")
    changes_df = parse_releases(feed.read("sales_release")).select(
        "release_key",
        "update_date",
        F.when(quantity_shipped > 0, quantity_shipped).alias("shipped"),
        (F.col("quantity_ordered").isNull() | quantity_shipped.isNull()).alias(
            "is_unreadable"
        ),
        F.to_date("update_date").alias("update_day"),
        F.trunc(F.to_date("update_date"), "month").alias("update_month"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct(), "arrived", feed.spark)
        month_filter = is_among(
            "update_month", get_partition_values(incoming_df, "update_month")
        )
        existing_df = (
            target.read_for_update(CHANGE_TABLE).filter(month_filter).hint("merge")
        )
        target.append(
            CHANGE_TABLE,
            incoming_df.join(existing_df, ["release_key", "update_date"], "anti"),
            "update_month",
        )
        affected_days_df = materialize(
            incoming_df.select("update_day").distinct(), "days"
        )
        day_changes_df = join_code_table(
            target.read(CHANGE_TABLE).filter(month_filter),
            affected_days_df,
            "update_day",
            "semi",
        )
        target.replace_keys(
            ACTIVITY_TABLE,
            affected_days_df,
            materialize(_aggregate_by_day(day_changes_df), "activity"),
            "update_day",
        )

    target.create_if_missing(
        CHANGE_TABLE, changes_df.schema, partition_by="update_month"
    )
    target.create_if_missing(ACTIVITY_TABLE, _aggregate_by_day(changes_df).schema)
    feed.catch_up(changes_df, write_batch, target, ACTIVITY_TABLE)
    return target.read(ACTIVITY_TABLE)


def _aggregate_by_day(changes_df: DataFrame) -> DataFrame:
    return changes_df.groupBy("update_day").agg(
        F.count("*").alias("change_count"),
        F.count("shipped").alias("shipped_changes"),
        total("shipped").alias("quantity_shipped"),
        F.count_if("is_unreadable").alias("unreadable_changes"),
    )
