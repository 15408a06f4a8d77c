"""Maintain the open (unshipped) quantity per part as new release versions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import is_among, known
from martwright.operators.joins import filter_by_keys_null_safe, lookup_join
from martwright.operators.latest import get_latest_rows
from martwright.plans.order_book import OrderBook, open_quantity, parse_releases
from martwright.sources import Sources, Target
from martwright.sources.target import get_partition_values
from martwright.streaming.feed import Feed
from martwright.workspace import materialize

OPEN_RELEASES_TABLE = "open_releases"
OPEN_RELEASES_SCHEMA = "release_key string, part_key int, due_date timestamp_ntz, open_quantity double, part_block int"
OPEN_QUANTITY_TABLE = "open_quantity_by_part"

# Both tables are partitioned by the part ID modulo this value.
_PART_BLOCKS = 32


def track_open_quantity(feed: Feed, sources: Sources, target: Target) -> DataFrame:
    """Update the open releases and their per-part totals for each micro-batch, and return the totals.

    The state store holds the latest version of every release, so stale rows have no effect. Only open
    releases are stored, and each batch rewrites only the affected ``part_block`` partitions. Totals for
    affected parts are recomputed because a minimum due date cannot be retracted incrementally.
    """
    spark = feed.spark
    partition_expr = F.pmod("part_id", F.lit(_PART_BLOCKS)).alias("part_block")
    lines_df = OrderBook.of(spark, sources).lines.filter(known("part_id"))
    lines_df = materialize(
        lines_df.select("line_id", F.col("part_id").alias("part_key"), partition_expr),
        "lines",
    )
    versions_df = parse_releases(feed.read("sales_release")).select(
        "release_key",
        "line_id",
        "due_date",
        open_quantity().alias("open_quantity"),
        "update_date",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "touched", spark)
        backlog_df = target.read_for_update(OPEN_RELEASES_TABLE)
        current_open_df = lookup_join(
            batch_df.filter(known("open_quantity")), lines_df, "line_id", "inner"
        ).select(*backlog_df.columns)
        previous_open_df = filter_by_keys_null_safe(
            backlog_df, batch_df, "release_key"
        ).withColumn("is_current", F.lit(False))
        changes_df = materialize(
            previous_open_df.unionByName(
                current_open_df.withColumn("is_current", F.lit(True))
            ),
            "moves",
        )
        current_open_df = changes_df.filter("is_current").drop("is_current")

        pruned_df = backlog_df.filter(
            is_among("part_block", get_partition_values(changes_df, "part_block"))
        )
        unchanged_df = filter_by_keys_null_safe(
            filter_by_keys_null_safe(pruned_df, changes_df, "part_key"),
            changes_df,
            "release_key",
            "anti",
        )
        # Write the totals first: once the backlog is updated, a replay cannot recover a release's previous parts.
        totals_df = materialize(
            _aggregate_by_part(unchanged_df.unionByName(current_open_df)), "totals"
        )
        target.replace_keys(
            OPEN_QUANTITY_TABLE, changes_df, totals_df, "part_key", "part_block"
        )
        target.replace_keys(
            OPEN_RELEASES_TABLE,
            changes_df,
            current_open_df,
            "release_key",
            "part_block",
        )

    target.create_if_missing(OPEN_RELEASES_TABLE, OPEN_RELEASES_SCHEMA, "part_block")
    target.create_if_missing(
        OPEN_QUANTITY_TABLE,
        _aggregate_by_part(target.read(OPEN_RELEASES_TABLE)).schema,
        "part_block",
    )
    latest_df = get_latest_rows(versions_df, "release_key", "update_date")
    feed.catch_up(
        latest_df, write_batch, target, OPEN_QUANTITY_TABLE, output_mode="update"
    )
    return target.read(OPEN_QUANTITY_TABLE).drop("part_block")


def _aggregate_by_part(backlog_df: DataFrame) -> DataFrame:
    return backlog_df.groupBy("part_key", "part_block").agg(
        F.count("*").alias("open_releases"),
        F.sum("open_quantity").alias("open_quantity"),
        F.min("due_date").alias("next_due_date"),
    )
