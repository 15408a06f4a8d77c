"""Audits that detect malformed, duplicate, orphaned and hot join keys.

No audit joins two source tables. Each pre-aggregates by key before the shuffle, so hot keys cause no skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.functions import is_integer_text, key_number
from martwright.operators.sizing import compute_in_small_splits, local_table
from martwright.operators.stacking import union_all
from martwright.sources import Source, Sources

# The primary key column of each table.
PRIMARY_KEYS = {
    "customer_address": "customer_address_no",
    "erp_user": "user_no",
    "part_master": "part_key",
    "sales_po": "po_key",
    "sales_po_line": "po_line_key",
    "sales_po_status": "po_status_key",
    "sales_po_type": "po_type_key",
    "sales_price": "po_line_key",
    "sales_release": "release_key",
    "sales_shipper": "shipper_key",
    "sales_shipper_line": "shipper_key",
}

# The mart's foreign keys: child table, child column, parent table.
FOREIGN_KEYS = (
    ("sales_release", "po_line_key", "sales_po_line"),
    ("sales_price", "po_line_key", "sales_po_line"),
    ("sales_po_line", "po_key", "sales_po"),
    ("sales_po_line", "part_key", "part_master"),
    ("sales_shipper_line", "shipper_key", "sales_shipper"),
    ("sales_shipper_line", "release_key", "sales_release"),
    ("sales_po", "po_status_key", "sales_po_status"),
    ("sales_po", "po_type_key", "sales_po_type"),
    ("sales_po", "inside_sales", "erp_user"),
    ("sales_po", "customer_address_no", "customer_address"),
)

# Tables where duplicate keys cause fan-out in the fact table.
DUPLICATE_KEY_TABLES = (
    "sales_release",
    "sales_po_line",
    "sales_po",
    "sales_price",
    "sales_shipper",
    "customer_address",
)

# Join keys known to be skewed toward a few values.
SKEW_PRONE_KEYS = (
    ("sales_release", "po_line_key"),
    ("sales_po_line", "part_key"),
    ("sales_po", "customer_address_no"),
)


def key_cast_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each string key column, count the values that are null, cast cleanly, need normalizing or fail to cast."""
    sources = Sources.of(spark, source)
    key_columns = [
        (table, name)
        for table in PRIMARY_KEYS
        for name, dtype in sources[table].dtypes
        if name.lower().endswith("_key") and dtype == "string"
    ]
    values = union_all(
        sources[table].select(
            F.lit(position).alias("position"), F.col(name).alias("text")
        )
        for position, (table, name) in enumerate(key_columns)
    )
    raw_key = F.col("text")
    parsed_key = F.col("number")
    classified = values.withColumn("number", key_number(raw_key)).withColumn(
        "kind",
        F.when(raw_key.isNull(), "null_rows")
        .when(parsed_key.cast("string") == raw_key, "plain_rows")
        .when(parsed_key.isNotNull(), "respelled_rows")
        .when(is_integer_text(raw_key), "out_of_range_rows")
        .otherwise("other_rows"),
    )
    kinds = (
        "null_rows",
        "plain_rows",
        "respelled_rows",
        "out_of_range_rows",
        "other_rows",
    )
    # Count distinct keys with bitmaps, so that 64 consecutive values share one group.
    bit_mask = F.expr("shiftleft(1L, number & 63)")
    bitmaps = classified.groupBy("position", F.shiftright(parsed_key, 6)).agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds],
        F.bit_or(bit_mask).alias("bits"),
    )
    counts = bitmaps.groupBy("position").agg(
        *[F.sum(kind).alias(kind) for kind in kinds],
        F.sum(F.bit_count("bits")).alias("distinct_numbers"),
    )
    return _attach_labels(
        spark,
        key_columns,
        "table_name string, column_name string",
        compute_in_small_splits(counts, "key-kinds"),
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the child rows whose key is null or malformed, matched, or orphaned."""
    sources = Sources.of(spark, source)

    def select_keys(
        position: int, table: str, column: str, is_parent: bool
    ) -> DataFrame:
        df = sources[table]
        parsed_key = _key_as_bigint(df, column).alias("number")
        return df.select(
            F.lit(position).alias("position"),
            parsed_key,
            F.lit(is_parent).alias("is_parent"),
        )

    all_keys = union_all(
        select_keys(position, *side)
        for position, (child, column, parent) in enumerate(FOREIGN_KEYS)
        for side in ((child, column, False), (parent, PRIMARY_KEYS[parent], True))
    )
    per_key = all_keys.groupBy("position", "number").agg(
        F.count_if(~F.col("is_parent")).alias("children"),
        F.bool_or("is_parent").alias("has_parent"),
    )
    is_valid = F.col("number").isNotNull()
    has_parent = F.col("has_parent")

    def count_child_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("children")))

    counts = per_key.groupBy("position").agg(
        count_child_rows(~is_valid).alias("unusable_rows"),
        count_child_rows(is_valid & has_parent).alias("matched_rows"),
        count_child_rows(is_valid & ~has_parent).alias("orphan_rows"),
        F.count_if(is_valid & ~has_parent).alias("orphan_keys"),
    )
    counts = compute_in_small_splits(counts, "orphans")
    return _attach_labels(
        spark,
        [key[:2] for key in FOREIGN_KEYS],
        "child_table string, child_column string",
        counts,
    )


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting rows."""
    sources = Sources.of(spark, source)

    def count_rows_per_variant(table: str) -> DataFrame:
        df, key = sources[table], PRIMARY_KEYS[table]
        return (
            df.groupBy(
                _key_as_bigint(df, key).alias("key_number"), *df.drop(key).columns
            )
            .agg(F.count("*").alias("copies"))
            .select(F.lit(table).alias("table_name"), "key_number", "copies")
        )

    return (
        union_all(count_rows_per_variant(table) for table in DUPLICATE_KEY_TABLES)
        .filter(F.col("key_number").isNotNull())
        .groupBy("table_name", "key_number")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("variant_count") > 1)
    )


def approx_hot_join_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find the line, product and customer keys that account for at least ``min_share`` of their table's rows.

    This is a cheap pre-load skew check: one pass with a fixed-size frequent-items sketch per task.
    The estimation error is below a quarter of ``min_share``, so no key with that share is missed
    and none with under half of it is reported. Null and malformed keys count as one null key.
    """
    sources = Sources.of(spark, source)
    sketch_size = round(16 / min_share)

    def find_hot_keys(table: str, column: str) -> DataFrame:
        df = sources[table]
        top_k = F.call_function(
            "approx_top_k",
            _key_as_bigint(df, column),
            F.lit(sketch_size),
            F.lit(sketch_size),
        )
        return (
            df.agg(F.count("*").alias("table_rows"), top_k.alias("top"))
            .select("table_rows", F.inline("top"))
            .filter(F.col("count") >= F.col("table_rows") * 0.75 * min_share)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("item").alias("key_number"),
                F.col("count").alias("estimated_rows"),
            )
        )

    return union_all(find_hot_keys(table, column) for table, column in SKEW_PRONE_KEYS)


def _key_as_bigint(df: DataFrame, column: str) -> Column:
    """Cast a key column to bigint, parsing it first if it is a string."""
    is_string = isinstance(df.select(column).schema[0].dataType, StringType)
    return (key_number(column) if is_string else F.col(column)).cast("bigint")


def _attach_labels(
    spark: SparkSession, labels: list[tuple], schema: str, counts: DataFrame
) -> DataFrame:
    """Replace ``position`` with its label columns. Missing counts, such as for an empty table, default to zero."""
    label_lookup = local_table(
        spark,
        [(i, *label) for i, label in enumerate(labels)],
        f"position int, {schema}",
    )
    return label_lookup.join(counts, "position", "left").drop("position").fillna(0)
