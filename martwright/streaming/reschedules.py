"""Alerts for releases whose due date changes between consecutive versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import key_block, key_number, known
from martwright.operators.ordered import OrderedGroups, lag
from martwright.sources import Target
from martwright.streaming.feed import Feed
from martwright.streaming.journal import append_and_read_history
from martwright.workspace import materialize

DUE_DAY_TABLE = "release_due_days"
ALERT_TABLE = "reschedule_alerts"
ALERT_SCHEMA = "release_key string, update_date timestamp_ntz, old_due_day date, new_due_day date, days_moved int, key_block int"


def track_reschedules(feed: Feed, target: Target) -> DataFrame:
    """Update the reschedule alerts after each micro-batch and return the alert table.

    A late-arriving version can fall between existing versions, which can change or retract an alert.
    The full version history is therefore stored, and alerts are recomputed for each release in a batch.
    """
    due_days = (
        feed.read("sales_release")
        .filter(known("due_date"))
        .select("release_key", "update_date", F.to_date("due_date").alias("due_day"))
        .withColumn("key_block", key_block(key_number("release_key")))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = append_and_read_history(
            target, DUE_DAY_TABLE, batch_df, batch_id, "release_key"
        )
        alerts = materialize(_build_alerts(versions), "alerts")
        # A release with two distinct due dates always has an alert, so only these keys can have stale alerts.
        rescheduled_keys = alerts.select("release_key", "key_block").distinct()
        target.replace_keys(
            ALERT_TABLE,
            rescheduled_keys,
            alerts,
            "release_key",
            partition_by="key_block",
        )

    target.create_if_missing(ALERT_TABLE, ALERT_SCHEMA, partition_by="key_block")
    feed.catch_up(due_days, write_batch, target, ALERT_TABLE)
    return target.read(ALERT_TABLE).drop("key_block")


def _build_alerts(versions: DataFrame) -> DataFrame:
    return (
        OrderedGroups.of(versions, ["release_key"], ["update_date"], like=versions)
        .scan(old_due_day=lag(F.col("due_day")))
        .rows.filter(F.col("old_due_day") != F.col("due_day"))
        .select(
            "release_key",
            "update_date",
            "old_due_day",
            F.col("due_day").alias("new_due_day"),
            F.datediff("due_day", "old_due_day").alias("days_moved"),
            "key_block",
        )
    )
