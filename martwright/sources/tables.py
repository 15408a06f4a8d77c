"""Read the twelve source tables from a folder, a catalog namespace or temporary views."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.catalog import (
    create_file_table,
    qualify_table_name,
    create_scratch_namespace,
)
from martwright.sources.naming import STANDARD_NAMES, Naming
from martwright.sources.schemas import SOURCE_SCHEMAS, SOURCE_VIEWS
from martwright.workspace import path_exists

_schemas_by_file: dict[tuple[str, int, int], StructType] = {}


class Sources:
    """Source tables keyed by name, each opened lazily on first access."""

    def __init__(
        self, read_table: Callable[[str], DataFrame], naming: Naming = STANDARD_NAMES
    ):
        self._open = cache(lambda table: naming.standardized(table, read_table(table)))

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    @classmethod
    def of(
        cls, spark: SparkSession, source: "Source", naming: Naming = STANDARD_NAMES
    ) -> "Sources":
        """Resolve a job's source: a folder (any string with a slash), a namespace or a ``Sources`` instance."""
        if isinstance(source, Sources):
            return source
        return (cls.from_folder if is_folder(source) else cls.from_namespace)(
            spark, source, naming
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, naming: Naming = STANDARD_NAMES
    ) -> "Sources":
        """Read ``<folder>/<table>.parquet``, either a file or a folder, inferring the schema from the files."""
        return cls(
            lambda table: _read_files(
                spark, _table_path(folder, naming.stored_name(table))
            ),
            naming,
        )

    @classmethod
    def from_namespace(
        cls, spark: SparkSession, namespace: str, naming: Naming = STANDARD_NAMES
    ) -> "Sources":
        """Read catalog tables of any format, with their catalog schemas."""
        return cls(
            lambda table: spark.read.table(
                qualify_table_name(namespace, naming.stored_name(table))
            ),
            naming,
        )

    @classmethod
    def from_views(
        cls, spark: SparkSession, naming: Naming = STANDARD_NAMES
    ) -> "Sources":
        """Read the temporary views created by ``register_sources``."""
        return cls(lambda table: spark.read.table(SOURCE_VIEWS[table]), naming)

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(lambda table: tables[table] if table in tables else self[table])


Source = str | Sources


def is_folder(source: str) -> bool:
    return "/" in str(source)


def resolve_namespace(
    spark: SparkSession, source: str, naming: Naming = STANDARD_NAMES
) -> str:
    """Return a namespace unchanged or, for a folder, create one with an external table per extract."""
    if not is_folder(source):
        return source
    namespace = create_scratch_namespace(spark, "extracts")

    def create_external_table(table: str) -> None:
        location = _to_absolute_path(
            spark, _table_path(source, naming.stored_name(table))
        )
        try:
            schema = _read_files(spark, location).schema
        except (PySparkException, Py4JJavaError):
            # Register the table even if its files are corrupt, so only jobs that read it fail.
            schema = naming.stored_schema(table)
        create_file_table(
            spark,
            qualify_table_name(namespace, naming.stored_name(table)),
            schema,
            location,
        )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                inheritable_thread_target(spark)(create_external_table),
                _list_existing_tables(spark, source, naming),
            )
        )
    return namespace


def read_folder_tables(
    spark: SparkSession, folder: str, naming: Naming = STANDARD_NAMES
) -> dict[str, DataFrame]:
    """Return the source tables that exist in ``folder``, keyed by name."""
    sources = Sources.from_folder(spark, folder, naming)
    return {
        table: sources[table] for table in _list_existing_tables(spark, folder, naming)
    }


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, caching single-file schemas by path, size and mtime because inference runs a Spark job."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.isFile(hadoop_path):
        return spark.read.parquet(path)
    status = fs.getFileStatus(hadoop_path)
    cache_key = (
        status.getPath().toString(),
        status.getLen(),
        status.getModificationTime(),
    )
    if cache_key not in _schemas_by_file:
        _schemas_by_file[cache_key] = spark.read.parquet(path).schema
    return spark.read.schema(_schemas_by_file[cache_key]).parquet(path)


def _list_existing_tables(
    spark: SparkSession, folder: str, naming: Naming
) -> list[str]:
    return [
        table
        for table in SOURCE_SCHEMAS
        if path_exists(spark, _table_path(folder, naming.stored_name(table)))
    ]


def _table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path``, since the catalog resolves relative paths against the namespace, not the working directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )
