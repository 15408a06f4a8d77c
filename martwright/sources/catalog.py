"""SQL helpers for catalog operations that the DataFrame API does not expose."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from martwright.workspace import new_scratch_path

_scratch_namespaces: list[str] = []


def qualify_table_name(namespace: str, table: str | None = None) -> str:
    """Return a quoted, qualified SQL identifier; ``namespace`` is ``database`` or ``catalog.database``."""
    parts = namespace.split(".") + ([table] if table else [])
    return ".".join(quoted(part) for part in parts)


def sql_literal(value: object) -> str:
    """Format a path or partition value as an escaped SQL literal."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named namespace in this run's scratch directory on shared storage."""
    namespace = f"{prefix}_{uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {qualify_table_name(namespace)} LOCATION {sql_literal(new_scratch_path(spark, prefix))}"
    )
    _scratch_namespaces.append(namespace)
    return namespace


def drop_scratch_namespaces(spark: SparkSession) -> None:
    """Drop the scratch namespaces created by this run. External data files are not deleted."""
    while _scratch_namespaces:
        spark.sql(
            f"DROP NAMESPACE IF EXISTS {qualify_table_name(_scratch_namespaces.pop())} CASCADE"
        )


def create_file_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Register existing files as the external table ``name``. Dropping the table does not delete the files."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = ""
    if partition_by:
        partition_columns = ", ".join(quoted(column) for column in partition_by)
        partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_columns})"
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING {file_format} {partition_clause} LOCATION {sql_literal(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Type``, ``Provider`` and ``Location``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in rows}


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
