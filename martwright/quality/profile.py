"""An exact profile of every source column, since the extracts declare no constraints."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.sizing import local_table
from martwright.operators.stacking import union_all
from martwright.sources import Source, Sources
from martwright.sources.schemas import SOURCE_SCHEMAS


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row, null, distinct and top-value counts per column, plus blank count and max length for strings.

    Columns of the same data type are unpivoted and counted by value, so each column is read once, no
    casts are needed, and skewed values are pre-aggregated before the shuffle.
    """
    sources = Sources.of(spark, source)
    columns = [
        (table, name, dtype)
        for table in SOURCE_SCHEMAS
        for name, dtype in sources[table].dtypes
    ]
    exprs_by_type = defaultdict(lambda: defaultdict(list))
    for position, (table, name, dtype) in enumerate(columns):
        exprs_by_type[dtype][table].append(
            F.struct(F.lit(position).alias("position"), F.col(name).alias("value"))
        )
    value_counts = union_all(
        _count_values(
            union_all(
                sources[table].select(F.inline(F.array(*exprs)))
                for table, exprs in tables.items()
            ),
            dtype,
        )
        for dtype, tables in exprs_by_type.items()
    )

    frequency = F.col("count")
    is_null = F.col("is_null")
    stats = value_counts.groupBy("position").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency)).alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(~is_null, frequency)).alias("top_value_rows"),
        F.sum(F.when(F.trim("text") == "", frequency)).alias("blank_rows"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_metadata = local_table(
        spark,
        [
            (position, table, name.lower(), dtype == "string")
            for position, (table, name, dtype) in enumerate(columns)
        ],
        "position int, table_name string, column_name string, is_text boolean",
    )
    count_columns = ["row_count", "null_rows", "distinct_values", "top_value_rows"]
    blank_rows = F.when(F.col("is_text"), F.coalesce("blank_rows", F.lit(0)))
    return (
        column_metadata.join(stats, "position", "left")
        .fillna(0, count_columns)
        .select(
            "table_name",
            "column_name",
            *count_columns,
            blank_rows.alias("blank_rows"),
            "max_length"
        )
    )


def _count_values(unpivoted: DataFrame, dtype: str) -> DataFrame:
    """Return one row per column and value, with its ``count``. The value itself is kept only for strings."""
    text = F.col("value") if dtype == "string" else F.lit(None).cast("string")
    counts = unpivoted.groupBy("position", "value").count()
    return counts.select(
        "position", "count", F.isnull("value").alias("is_null"), text.alias("text")
    )
