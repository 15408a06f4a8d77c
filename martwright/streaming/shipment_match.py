"""Confirm shipments by joining shipped releases to shipper lines, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import key_block, key_number, quantity
from martwright.operators.joins import many_to_many_join
from martwright.sources import Target
from martwright.streaming.feed import Feed
from martwright.streaming.journal import append_and_read_history

SEEN_TABLE = "shipment_match_seen"
CONFIRMATION_TABLE = "shipment_confirmations"
CONFIRMATION_COLUMNS = (
    "release_key",
    "update_date",
    "shipper_key",
    "ship_date",
    "quantity_shipped",
)


def match_shipments(feed: Feed, target: Target) -> DataFrame:
    """Append each new (release version, shipper) match exactly once and return the confirmation table.

    A matching row may arrive any number of batches later, so all candidate rows are retained.
    A match is emitted in the batch where the later of its two rows first appears.
    """
    release_id = key_number("release_key").alias("release_id")
    shipped_releases = (
        feed.read("sales_release")
        .withColumn("quantity_shipped", quantity("quantity_shipped"))
        .select(
            release_id, "release_key", "update_date", "ship_date", "quantity_shipped"
        )
        .filter(F.col("release_id").isNotNull() & (F.col("quantity_shipped") > 0))
    )
    shipper_lines = feed.read("sales_shipper_line").select(
        release_id, key_number("shipper_key").alias("shipper_key")
    )
    events = shipped_releases.unionByName(
        shipper_lines.dropna(), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = append_and_read_history(
            target, SEEN_TABLE, batch_df, batch_id, "release_id"
        )
        target.replace_batch(
            CONFIRMATION_TABLE, _find_new_confirmations(history), batch_id
        )

    target.create_batched(
        CONFIRMATION_TABLE, events.select(*CONFIRMATION_COLUMNS).schema
    )
    feed.catch_up(
        events.withColumn("key_block", key_block("release_id")),
        write_batch,
        target,
        CONFIRMATION_TABLE,
    )
    return target.read(CONFIRMATION_TABLE).select(*CONFIRMATION_COLUMNS)


def _find_new_confirmations(history: DataFrame) -> DataFrame:
    is_line = F.col("shipper_key").isNotNull()
    releases = history.filter(~is_line).drop("shipper_key")
    lines = history.filter(is_line).select(
        "release_id", "shipper_key", F.col("is_new").alias("line_is_new")
    )
    return many_to_many_join(releases, lines, "release_id", "inner").filter(
        F.col("is_new") | F.col("line_is_new")
    )
