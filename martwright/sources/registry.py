"""First stage of a load: register the allow-listed tables of a namespace as temporary views."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.sizing import local_table
from martwright.operators.stacking import union_all
from martwright.sources.catalog import qualify_table_name
from martwright.sources.naming import STANDARD_NAMES, Naming
from martwright.sources.schemas import CRITICAL_VIEWS, SOURCE_VIEWS
from martwright.sources.tables import resolve_namespace

log = logging.getLogger(__name__)


class Status(StrEnum):
    REGISTERED = "registered"
    FAILED = "failed"
    MISSING = "missing"
    IGNORED = "ignored"


class MissingSourcesError(LookupError):
    """Critical sources could not be registered."""


@dataclass(frozen=True)
class Registration:
    """Registration result for a table in the allow-list, the namespace or both."""

    source_table: str
    view_name: str | None
    status: Status
    critical: bool = False
    error: str | None = None

    @property
    def critical_missing(self) -> bool:
        return self.critical and self.status != Status.REGISTERED


def register_sources(
    spark: SparkSession,
    namespace: str,
    views: Mapping[str, str] = SOURCE_VIEWS,
    critical: Collection[str] = CRITICAL_VIEWS,
    *,
    strict: bool = False,
    probe: bool = False,
) -> list[Registration]:
    """Register each allow-listed table of ``namespace`` under both its catalog name and its view name.

    ``views`` is the allow-list, mapping case-insensitive table names to view names. Unreadable tables
    are logged and skipped; ``probe`` also reads one row per table to detect corrupt files early. Missing
    ``critical`` views log a warning, or raise if ``strict`` is set. Failure to list the namespace
    always raises.
    """
    allowed = {table.lower(): view for table, view in views.items()}
    listing = spark.sql(f"SHOW TABLES IN {qualify_table_name(namespace)}").collect()
    catalog_tables = {
        row.tableName.lower(): row.tableName for row in listing if not row.isTemporary
    }

    registrations = [
        Registration(table, None, Status.IGNORED)
        for table in catalog_tables.keys() - allowed.keys()
    ]
    for table, view in allowed.items():
        # Drop any stale view from an earlier registration so it cannot mask a missing table.
        spark.catalog.dropTempView(view)
        status, error = Status.MISSING, None
        if table in catalog_tables:
            error = _register(spark, namespace, catalog_tables[table], view, probe)
            status = Status.FAILED if error else Status.REGISTERED
        registrations.append(Registration(table, view, status, view in critical, error))

    registered = [
        entry.view_name for entry in registrations if entry.status == Status.REGISTERED
    ]
    log.info(
        "%d of %d sources registered from %s: %s",
        len(registered),
        len(allowed),
        namespace,
        registered,
    )
    if missing_views := [view for view in critical if view not in registered]:
        if strict:
            raise MissingSourcesError(
                f"critical sources not registered from {namespace}: {missing_views}"
            )
        log.warning(
            "critical sources not registered from %s: %s", namespace, missing_views
        )
    return sorted(registrations, key=lambda entry: entry.source_table)


def _register(
    spark: SparkSession, namespace: str, table: str, view: str, probe: bool
) -> str | None:
    """Create the temporary views for one table. Return an error message, or None on success."""
    try:
        df = spark.read.table(qualify_table_name(namespace, table))
        if probe:
            df.take(1)
        for name in {table, view}:
            df.createOrReplaceTempView(qualify_table_name(name))
    except (PySparkException, Py4JJavaError) as error:
        log.error("skipping %s.%s, which cannot be opened: %s", namespace, table, error)
        return f"{type(error).__name__}: {error}"
    return None


def build_registration_report(
    spark: SparkSession, registrations: list[Registration]
) -> DataFrame:
    """Return one row per registration, with column and row counts for each registered view."""
    report_df = local_table(
        spark,
        [
            (
                entry.source_table,
                entry.view_name,
                entry.status.value,
                entry.critical,
                entry.critical_missing,
                entry.error,
            )
            for entry in registrations
        ],
        "source_table string, view_name string, status string, critical boolean, "
        "critical_missing boolean, error string",
    )
    count_dfs = [
        local_table(
            spark, [], "source_table string, column_count int, row_count bigint"
        )
    ]
    for entry in registrations:
        if entry.status == Status.REGISTERED:
            view_df = spark.read.table(qualify_table_name(entry.view_name))
            count_dfs.append(
                view_df.select(
                    F.lit(entry.source_table).alias("source_table"),
                    F.lit(len(view_df.columns)).alias("column_count"),
                    F.count("*").alias("row_count"),
                )
            )
    return report_df.join(union_all(count_dfs), "source_table", "left")


def register_source_views(
    spark: SparkSession, source: str, naming: Naming = STANDARD_NAMES
) -> DataFrame:
    """Register the sources in a namespace or folder and list the views with their column and row counts."""
    report_df = build_registration_report(
        spark,
        register_sources(spark, resolve_namespace(spark, source, naming), naming.views),
    )
    return report_df.filter(F.col("status") == Status.REGISTERED.value).select(
        "source_table", "view_name", "critical", "column_count", "row_count"
    )


def source_status(
    spark: SparkSession, source: str, naming: Naming = STANDARD_NAMES
) -> DataFrame:
    """Register the readable sources and report the status of every allow-listed or discovered table."""
    registrations = register_sources(
        spark, resolve_namespace(spark, source, naming), naming.views, probe=True
    )
    report_df = build_registration_report(spark, registrations)
    return report_df.select(
        "source_table", "status", "row_count", "critical_missing", "error"
    )
