"""Run the full load: register the sources, overwrite the dimensions, then overwrite the fact.

Each stage fully replaces its tables, and the first failure aborts the load. Tables stored by a load
are replaced atomically, so an interrupted load can simply be rerun.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.copies import count_duplicate_rows
from martwright.operators.sizing import compute_in_small_splits
from martwright.operators.stacking import union_all
from martwright.plans.dimensions import DIMENSIONS, load_dimensions, stage_dimensions
from martwright.plans.fact import FACT_TABLE, fact_with_storage, load_fact
from martwright.sources import STANDARD_NAMES, Naming, Source, Sources, Target
from martwright.sources.registry import register_sources
from martwright.sources.schemas import SOURCE_COLUMNS, SOURCE_VIEWS, VERSION_COLUMNS
from martwright.sources.tables import resolve_namespace

log = logging.getLogger(__name__)

MART_TABLES = (*DIMENSIONS, FACT_TABLE)


class LoadValidationError(RuntimeError):
    """Raised when the sources fail validation. The mart is left unchanged."""


def load_mart(
    spark: SparkSession,
    source_namespace: str,
    target: Target,
    naming: Naming = STANDARD_NAMES,
    *,
    strict: bool = False,
    keep_dimensions: bool = False,
    by_period: bool = False,
) -> dict[str, DataFrame]:
    """Run the three stages and return the six stored tables by name, in load order.

    ``naming`` gives the physical names of the source tables and their columns. With ``strict``,
    the load fails before writing anything if a source table or required column is missing.
    With ``keep_dimensions``, it resumes a load of the same sources that stopped in the fact stage.
    With ``by_period``, the fact is partitioned by period now rather than on its first refresh.
    """
    sources = _register_and_validate_sources(spark, source_namespace, naming, strict)
    if not keep_dimensions:
        with _log_stage("dimensions"):
            load_dimensions(sources, target)
    with _log_stage("fact"):
        load_fact(sources, target, by_period)
    return read_mart(target)


def read_mart(target: Target) -> dict[str, DataFrame]:
    """Read the six stored tables and return them by name, in load order."""
    return {table: target.read(table) for table in MART_TABLES}


def publish_mart(
    spark: SparkSession,
    source: Source,
    target: Target | str | None = None,
    max_shrink: float = 1.0,
) -> DataFrame:
    """Stage all six tables, then publish them and return their row counts.

    Unlike in :func:`load_mart`, a build failure leaves the entire previous mart in place, and the
    dimensions and fact are inconsistent only during the six catalog calls. Nothing is published if a table
    would lose more than the fraction ``max_shrink`` of its rows, as happens with a truncated extract.
    """
    sources = Sources.of(spark, source)
    target = Target.of(spark, target)
    with _log_stage("dimensions"):
        staged_tables = dict(stage_dimensions(sources, target))
    with _log_stage("fact"):
        dimensions = {table: staged.rows for table, staged in staged_tables.items()}
        staged_tables[FACT_TABLE] = target.stage(
            FACT_TABLE, *fact_with_storage(sources, dimensions, target)
        )
    with _log_stage("publish"):
        if max_shrink < 1:
            _check_row_count_drop(
                {table: staged.rows for table, staged in staged_tables.items()},
                target,
                max_shrink,
            )
        for staged in staged_tables.values():
            staged.publish()
    return row_counts(read_mart(target))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.select(F.lit(table).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    )


def sales_mart_full_load(
    spark: SparkSession,
    source: str,
    target: Target | str | None = None,
    naming: Naming = STANDARD_NAMES,
) -> DataFrame:
    """Load the whole mart, and return the total and distinct row counts of each stored table."""
    tables = load_mart(
        spark,
        resolve_namespace(spark, source, naming),
        Target.of(spark, target, naming),
        naming,
    )
    keys = {table: dimension.natural_key for table, dimension in DIMENSIONS.items()} | {
        FACT_TABLE: "release_key"
    }
    counts = union_all(
        count_duplicate_rows(df, keys[table]).select(
            F.lit(table).alias("table_name"),
            F.lit(load_order).alias("load_order"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        for load_order, (table, df) in enumerate(tables.items(), start=1)
    )
    return compute_in_small_splits(counts, "loaded")


def dimensions_load(
    spark: SparkSession,
    source: str,
    target: Target | str | None = None,
    naming: Naming = STANDARD_NAMES,
) -> DataFrame:
    """Overwrite only the dimensions, and return the row and natural key counts of each."""
    sources = _register_and_validate_sources(
        spark, resolve_namespace(spark, source, naming), naming, strict=False
    )
    target = Target.of(spark, target, naming)
    with _log_stage("dimensions"):
        load_dimensions(sources, target)
    return union_all(
        target.read(table).select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(dimension.natural_key).alias("distinct_keys"),
            F.count_if(F.isnull(dimension.natural_key)).alias("null_keys"),
        )
        for table, dimension in DIMENSIONS.items()
    )


def _register_and_validate_sources(
    spark: SparkSession, namespace: str, naming: Naming, strict: bool
) -> Sources:
    sources = Sources.from_views(spark, naming)
    with _log_stage("registration"):
        if strict:
            register_sources(
                spark,
                namespace,
                naming.views,
                critical=list(SOURCE_VIEWS.values()),
                strict=True,
            )
            _check_required_columns(sources)
        else:
            register_sources(spark, namespace, naming.views)
    return sources


def _check_required_columns(sources: Sources) -> None:
    missing_columns = [
        f"{table}.{column}"
        for table, columns in SOURCE_COLUMNS.items()
        for column in columns
        if column not in VERSION_COLUMNS
        and column not in map(str.lower, sources[table].columns)
    ]
    if missing_columns:
        raise LoadValidationError(
            f"the sources lack columns that the load reads: {missing_columns}"
        )


def _check_row_count_drop(
    staged_dfs: Mapping[str, DataFrame], target: Target, max_shrink: float
) -> None:
    for table, df in staged_dfs.items():
        if target.exists(table):
            old_count = target.read(table).count()
            new_count = df.count()
            if old_count - new_count > old_count * max_shrink:
                raise LoadValidationError(
                    f"{table} would shrink from {old_count} to {new_count} rows"
                )


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    """Log a stage's start and outcome. On failure, add the stage name to the exception and re-raise it."""
    log.info("stage %s started", name)
    try:
        yield
    except Exception as error:
        log.error("stage %s failed: %s", name, error)
        error.add_note(f"failed stage: {name}")
        raise
    log.info("stage %s finished", name)
