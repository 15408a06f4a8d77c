"""A product dimension with surrogate keys and a matching member for every order line.

Besides the ``master`` members, it has one ``unknown`` member for lines without a valid product key
and an ``inferred`` member for each product referenced before its master data arrives. Surrogate keys
are stable, even when a member is promoted from inferred to master or removed from the master data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import item_number, key_number, known
from martwright.operators.ordered import OrderedGroups, row_number
from martwright.operators.sizing import local_table
from martwright.plans.order_book import OrderBook
from martwright.sources import Source, Sources, Target

MEMBER_TABLE = "dim_part_members"
MEMBER_SCHEMA = "part_key int, part_sk bigint, member_kind string, item_no string"
UNKNOWN_MEMBER = (None, 0, "unknown", None)


def load_master_members(sources: Sources, target: Target) -> DataFrame:
    """Upsert a dimension member for each product in the master data."""
    masters = sources["part_master"].select(
        key_number("part_key").alias("part_key"),
        F.lit("master").alias("member_kind"),
        item_number("part_no", "revision").alias("item_no"),
    )
    masters = masters.filter(known("part_key"))
    if not target.exists(MEMBER_TABLE):
        target.replace(
            MEMBER_TABLE, local_table(target.spark, [UNKNOWN_MEMBER], MEMBER_SCHEMA)
        )
    existing = target.read(MEMBER_TABLE)
    updated = existing.select("part_key", "part_sk").join(masters, "part_key")
    members = existing.join(masters, "part_key", "anti").unionByName(updated)
    return target.replace(
        MEMBER_TABLE, members.unionByName(_assign_surrogate_keys(existing, masters))
    )


def add_inferred_members(sources: Sources, target: Target) -> DataFrame:
    """Insert an inferred member for each product referenced by order lines but missing from the dimension."""
    referenced_keys = (
        sources["sales_po_line"]
        .select(key_number("part_key").alias("part_key"))
        .dropna()
        .distinct()
    )
    inferred = referenced_keys.withColumns(
        {"member_kind": F.lit("inferred"), "item_no": F.lit(None).cast("string")}
    )
    existing = target.read(MEMBER_TABLE)
    return target.replace(
        MEMBER_TABLE, existing.unionByName(_assign_surrogate_keys(existing, inferred))
    )


def dim_part_surrogate_keys(
    spark: SparkSession, source: Source, target: Target | str | None = None
) -> DataFrame:
    """Load master and then inferred product members, and count the order lines that reference each."""
    book = OrderBook.of(spark, source)
    target = Target.of(spark, target)
    load_master_members(book.sources, target)
    members = add_inferred_members(book.sources, target)
    line_counts = book.all_lines.groupBy("part_id").agg(
        F.count("*").alias("line_count")
    )
    return members.join(
        line_counts, F.col("part_key").eqNullSafe(F.col("part_id")), "left"
    ).select(*members.columns, F.coalesce("line_count", F.lit(0)).alias("line_count"))


def _assign_surrogate_keys(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return only the new candidates, with sequential surrogate keys starting after the current maximum."""
    new_members = OrderedGroups.of(
        candidates.join(existing, "part_key", "anti"), [], ["part_key"]
    )
    max_key = existing.agg(F.max("part_sk")).scalar()
    return new_members.scan(part_sk=row_number()).rows.withColumn(
        "part_sk", F.col("part_sk") + max_key
    )
