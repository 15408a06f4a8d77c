"""Release dimensions built from the versioned extract: current state (SCD Type 1) and history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import is_among, key_block, key_number, quantity
from martwright.operators.history import version_history
from martwright.operators.latest import get_latest_rows
from martwright.plans.order_book import parse_releases
from martwright.sources import Source, Sources, Target
from martwright.sources.target import get_partition_values
from martwright.workspace import materialize

CURRENT_TABLE = "dim_release_current"
HISTORY_TABLE = "dim_release_history"

# A change in any of these columns creates a new version in the history table.
TRACKED_COLUMNS = ("ship_date", "due_date", "quantity_ordered", "quantity_shipped")


def upsert_releases(target: Target, batch: DataFrame) -> DataFrame:
    """Upsert a batch of release rows into the current releases table, and return the table.

    A row is applied only if its release is new or its ``update_date`` is later than the stored one, so
    batches can be replayed or arrive out of order. The table is partitioned by key range; only
    partitions with changes are rewritten, and a stale batch writes nothing.
    """
    incoming = batch.select(
        "release_key",
        "ship_date",
        "due_date",
        "po_line_key",
        quantity("quantity").alias("quantity_ordered"),
        quantity("quantity_shipped").alias("quantity_shipped"),
        "update_date",
    )
    partition_col = key_block(key_number("release_key")).alias("key_block")
    latest = get_latest_rows(incoming, "release_key", "update_date").select(
        "*", partition_col
    )
    if not target.exists(CURRENT_TABLE):
        return target.replace(CURRENT_TABLE, latest, partition_by="key_block").drop(
            "key_block"
        )

    def read_partitions(partitions: list[int]) -> DataFrame:
        return target.read_for_update(CURRENT_TABLE).filter(
            is_among("key_block", partitions)
        )

    batch_partitions = get_partition_values(batch.select(partition_col), "key_block")
    stored_dates = read_partitions(batch_partitions).select(
        "release_key", F.col("update_date").alias("stored_date")
    )
    upserts = materialize(
        latest.join(stored_dates, "release_key", "left")
        .filter(
            F.col("stored_date").isNull()
            | (F.col("update_date") > F.col("stored_date"))
        )
        .drop("stored_date"),
        "taken",
    )
    if changed_partitions := get_partition_values(upserts, "key_block"):
        unchanged = read_partitions(changed_partitions).join(
            upserts, "release_key", "anti"
        )
        target.replace_partitions(
            CURRENT_TABLE, unchanged.unionByName(upserts), "key_block"
        )
    return target.read(CURRENT_TABLE).drop("key_block")


def dim_release_history(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Overwrite the release history table with one row per version, valid from its update until the next.

    An update that leaves the tracked values unchanged, such as ``12`` to ``12.000``, creates no new version.
    """
    releases = parse_releases(Sources.of(spark, source)["sales_release"])
    updates = releases.dropDuplicates(["release_key", "update_date"])
    versions = version_history(
        updates, "release_key", "update_date", TRACKED_COLUMNS, like=releases
    )
    return Target.of(spark, target).replace(HISTORY_TABLE, versions)
