"""Maintain the SCD Type 2 history of releases from updates that may arrive out of order."""

from pyspark.sql import DataFrame

from martwright.functions import key_block, key_number
from martwright.operators.history import version_history
from martwright.plans.order_book import parse_releases
from martwright.plans.release_versions import TRACKED_COLUMNS
from martwright.sources import Target
from martwright.streaming.feed import Feed
from martwright.streaming.journal import append_and_read_history
from martwright.workspace import materialize

STATE_TABLE = "release_states"
STREAMED_HISTORY_TABLE = "dim_release_history_streamed"
HISTORY_SCHEMA = (
    "release_key string, version_no int, ship_date timestamp_ntz, due_date timestamp_ntz, "
    "quantity_ordered double, quantity_shipped double, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean, key_block int"
)


def track_release_history(feed: Feed, target: Target) -> DataFrame:
    """Recompute the validity intervals of the releases in each micro-batch and return the history table.

    No-op updates are retained too: one can become a new version if a late-arriving row precedes it.
    """
    partition_expr = key_block(key_number("release_key")).alias("key_block")
    updates_df = parse_releases(feed.read("sales_release")).select(
        "release_key", "update_date", *TRACKED_COLUMNS, partition_expr
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        all_updates_df = append_and_read_history(
            target, STATE_TABLE, batch_df, batch_id, "release_key"
        )
        versions_df = version_history(
            all_updates_df,
            "release_key",
            "update_date",
            TRACKED_COLUMNS,
            like=all_updates_df,
        )
        versions_df = materialize(versions_df.select("*", partition_expr), "versions")
        affected_keys_df = versions_df.filter("is_current").select(
            "release_key", "key_block"
        )
        target.replace_keys(
            STREAMED_HISTORY_TABLE,
            affected_keys_df,
            versions_df,
            "release_key",
            partition_by="key_block",
        )

    target.create_if_missing(
        STREAMED_HISTORY_TABLE, HISTORY_SCHEMA, partition_by="key_block"
    )
    feed.catch_up(updates_df, write_batch, target, STREAMED_HISTORY_TABLE)
    return target.read(STREAMED_HISTORY_TABLE).drop("key_block")
