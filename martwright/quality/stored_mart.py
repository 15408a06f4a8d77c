"""Post-load checks that show how source schema drift affects the stored mart."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import total
from martwright.operators.sizing import local_table
from martwright.operators.stacking import union_all
from martwright.plans.fact import FACT_TABLE
from martwright.plans.load import read_mart
from martwright.sources import Target
from martwright.sources.catalog import quoted
from martwright.workspace import setting

log = logging.getLogger(__name__)


def get_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's lowercase ``column_names``, ``row_count`` and ``null_cells``, for comparing loads."""

    def compute_stats(table: str, df: DataFrame) -> DataFrame:
        non_null_count = sum(F.count(quoted(column)) for column in df.columns)
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(df.columns).lower()).alias("column_names"),
            F.count("*").alias("row_count"),
            (F.count("*") * len(df.columns) - non_null_count).alias("null_cells"),
        )

    return union_all(compute_stats(table, df) for table, df in tables.items())


def get_mart_stats(target: Target) -> DataFrame:
    """Eagerly compute :func:`get_table_stats` for the stored mart, using aggregate pushdown to avoid decoding rows.

    Spark reads exact row and null counts from the Parquet footers. It resolves footer columns by position,
    so pushdown is used only for files guaranteed to match their table's schema; others are scanned.
    """
    spark, tables = target.spark, read_mart(target)
    paths = {table: path for table in tables if (path := target.parquet_folder(table))}
    # Only the DataSource V2 reader supports aggregate pushdown, and it reads paths rather than catalog tables.
    with (
        setting(spark, "spark.sql.sources.useV1SourceList", ""),
        setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        parquet_tables = {
            table: spark.read.schema(tables[table].schema).parquet(path)
            for table, path in paths.items()
        }
        stats = get_table_stats(tables | parquet_tables)
        try:
            # Pushed-down counts are null for an empty table.
            rows = [
                row if row.row_count else (row.table_name, row.column_names, 0, 0)
                for row in stats.collect()
            ]
            return local_table(spark, rows, stats.schema)
        except (PySparkException, Py4JJavaError) as error:
            # Parquet omits statistics for a column whose min or max value is very long.
            log.warning(
                "scanning %s, whose footers give no counts: %s", target.namespace, error
            )
    return get_table_stats(tables)


def count_order_dimension_matches(target: Target) -> DataFrame:
    """Return each stored order's labels and the counts of its fact rows that matched a customer and a product.

    A change in a source key's data type shows up here as null labels and unmatched rows. Fact rows
    without an order are counted under a null ``po_key``.
    """
    labels = ("PO_Status", "Inside_Sales", "po_type")
    fact = target.read(FACT_TABLE).withColumn("in_fact", F.lit(True))
    return (
        fact.unionByName(
            target.read("dim_po").select("po_key", *labels), allowMissingColumns=True
        )
        .groupBy("po_key")
        .agg(
            *[F.max(label).alias(label) for label in labels],
            F.count("in_fact").alias("fact_rows"),
            F.count("customer_address_no").alias("rows_with_customer"),
            F.count("part_key").alias("rows_with_part"),
            total("amount").alias("amount"),
        )
    )
