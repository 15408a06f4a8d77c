"""The mart's target namespace and the write operations on its tables.

Spark overwrites a Parquet table by dropping it first, so the table is missing during the write or
after a crash. To avoid this, each table is exposed as a view. A replacement is written to a new
backing table, and a single catalog call repoints the view, even if the schema or partitioning changes.
Backing tables rotate through ``RETAINED_GENERATIONS`` folders, which bounds storage and lets a running
query survive ``RETAINED_GENERATIONS - 1`` replacements. Transactional formats such as Iceberg use
their own atomic commits instead. Only one writer per table is supported at a time.
"""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, LongType, StructType

from martwright.functions import is_among
from martwright.operators.joins import KeySet
from martwright.operators.sizing import (
    is_broadcastable,
    local_table,
    materialize_if_large,
    small_splits,
)
from martwright.sources.catalog import (
    create_file_table,
    qualify_table_name,
    quoted,
    create_scratch_namespace,
    sql_literal,
    get_table_details,
)
from martwright.sources.naming import STANDARD_NAMES, Naming
from martwright.workspace import CODEC_SETTING, materialize, get_parquet_codec, setting

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "orc")
RETAINED_GENERATIONS = 3
BATCH_COLUMN = "batch_id"

_GENERATION_PATTERN = re.compile(r"(?P<series>\w+__[0-9a-f]{12})_g(?P<number>[0-9]+)")

# Distributes and sorts rows for a partitioned write. The default rebalances each partition into a few files.
Layout = Callable[[DataFrame], DataFrame] | None


@dataclass(frozen=True)
class StagedWrite:
    """Written rows that are not visible to readers of the table until ``publish`` is called."""

    rows: DataFrame
    publish: Callable[[], None]


@dataclass(frozen=True)
class Target:
    """An existing namespace, with the format and naming convention of its output tables."""

    spark: SparkSession
    namespace: str
    table_format: str = "parquet"
    naming: Naming = STANDARD_NAMES

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        target: "Target | str | None",
        naming: Naming = STANDARD_NAMES,
    ) -> "Target":
        """Resolve a job's target: a namespace, a ``Target`` instance, or None for a scratch namespace."""
        if isinstance(target, Target):
            return target
        if target:
            return cls.create(spark, target, naming=naming)
        return cls(spark, create_scratch_namespace(spark, "mart"), naming=naming)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        naming: Naming = STANDARD_NAMES,
    ) -> "Target":
        """Return a target for ``namespace``, creating the namespace if it does not exist."""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualify_table_name(namespace)}")
        return cls(spark, namespace, table_format, naming)

    @property
    def is_transactional(self) -> bool:
        return self.table_format not in FILE_FORMATS

    @cached_property
    def folder(self) -> str:
        """The storage location of the namespace."""
        return self.spark.catalog.getDatabase(
            qualify_table_name(self.namespace)
        ).locationUri.rstrip("/")

    def name(self, table: str) -> str:
        return qualify_table_name(self.namespace, self.naming.target_name(table))

    def exists(self, table: str) -> bool:
        """Return whether the table exists, completing any interrupted conversion of another tool's table to a view."""
        return self.spark.catalog.tableExists(
            self.name(table)
        ) or self._adopt_successor(table)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table. Raises immediately if it is missing."""
        if self.exists(table):
            self.spark.catalog.refreshTable(self.name(table))
        return self.spark.read.table(self.name(table))

    def read_for_update(self, table: str) -> DataFrame:
        """Read the table before a write, first completing any interrupted partition swap."""
        if self.is_transactional:
            return self.read(table)
        backing_table = self._stored_as(table)
        if self.spark.catalog.tableExists(
            qualify_table_name(self.namespace, f"{backing_table}__pending")
        ):
            log.warning(
                "completing an interrupted swap of partitions in %s.%s",
                self.namespace,
                table,
            )
            self._swap_in_pending(backing_table, self.partition_column(table), None)
        self.spark.catalog.refreshTable(
            qualify_table_name(self.namespace, backing_table)
        )
        return self.spark.read.table(qualify_table_name(self.namespace, backing_table))

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column if it has exactly one, otherwise None."""
        columns = self.spark.catalog.listColumns(
            qualify_table_name(self.namespace, self._stored_as(table))
        )
        partition_columns = [column.name for column in columns if column.isPartition]
        return partition_columns[0] if len(partition_columns) == 1 else None

    def parquet_folder(self, table: str) -> str | None:
        """Return the table's location if this class wrote it as unpartitioned Parquet with a flat schema."""
        backing_table = self._stored_as(table)
        if not _GENERATION_PATTERN.fullmatch(backing_table):
            return None
        name = qualify_table_name(self.namespace, backing_table)
        details = get_table_details(self.spark, name)
        is_flat = all(
            isinstance(column.dataType, AtomicType)
            for column in self.spark.read.table(name).schema
        )
        is_unpartitioned_parquet = (
            details["Provider"] == "parquet"
            and "# Partition Information" not in details
        )
        return details["Location"] if is_flat and is_unpartitioned_parquet else None

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: Layout = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the written table. ``df`` may read from that table."""
        if not self.is_transactional:
            staged = self._stage_files(
                table, _apply_layout(df, partition_by, layout), partition_by
            )
            staged.publish()
            return staged.rows
        writer = (
            _apply_layout(df, partition_by, layout)
            .writeTo(self.name(table))
            .using(self.table_format)
        )
        (
            writer.partitionedBy(F.col(partition_by)) if partition_by else writer
        ).createOrReplace()
        return self.read(table)

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: Layout = None,
    ) -> StagedWrite:
        """Stage a replacement of the table for the caller to publish."""
        if not self.is_transactional:
            return self._stage_files(
                table, _apply_layout(df, partition_by, layout), partition_by
            )
        staged_df = materialize(df, table)
        return StagedWrite(
            staged_df, lambda: self.replace(table, staged_df, partition_by, layout)
        )

    def create_if_missing(
        self, table: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.replace(table, local_table(self.spark, [], schema), partition_by)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: Layout = None,
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if self.exists(table):
            df = _apply_layout(df, partition_by, layout).select(
                *self.read_for_update(table).columns
            )
            _insert(df, qualify_table_name(self.namespace, self._stored_as(table)))
        else:
            self.replace(table, df, partition_by, layout)

    def create_batched(self, table: str, schema: StructType) -> None:
        """Create an empty table for :meth:`replace_batch` if it does not exist."""
        self.create_if_missing(
            table, StructType([*schema]).add(BATCH_COLUMN, LongType()), BATCH_COLUMN
        )

    def replace_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, so that replaying it is idempotent."""
        self._overwrite_partitions(
            self._stored_as(table), df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        emptied: Collection = (),
        layout: Layout = None,
    ) -> None:
        """Overwrite the partitions in ``df``, truncate any others in ``emptied``, and leave the rest untouched.

        Spark swaps the partitions of a file-based table one at a time, so a crash can lose one. The rows are
        therefore staged in a pending table, from which :meth:`read_for_update` can complete the swap.
        """
        schema = self.read_for_update(table).schema
        backing_table = self._stored_as(table)
        if self.is_transactional:
            partition_filter = is_among(
                partition_by, {*emptied, *get_partition_values(df, partition_by)}
            )
            _apply_layout(df, partition_by, layout).writeTo(self.name(table)).overwrite(
                partition_filter
            )
            return
        pending_df = self._write_table(
            f"{backing_table}__pending", df, f"{self.folder}/{table}-pending", None
        )
        emptied = emptied and set(emptied) - set(
            get_partition_values(pending_df, partition_by)
        )
        self._swap_in_pending(backing_table, partition_by, layout)
        empty_query = f"SELECT {', '.join('NULL' for _ in schema[1:])} LIMIT 0"
        for value in emptied:
            partition_spec = f"{quoted(partition_by)} = {sql_literal(value)}"
            self.spark.sql(
                f"INSERT OVERWRITE {qualify_table_name(self.namespace, backing_table)} PARTITION ({partition_spec}) {empty_query}"
            )

    def replace_keys(
        self,
        table: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        key: str,
        partition_by: str | None = None,
        order: Sequence[str] = (),
        *,
        key_set: KeySet | None = None,
    ) -> None:
        """Replace the rows whose ``key`` is in ``keys_df`` with ``updates_df``, minimizing writes.

        A partition (or an unpartitioned table) is rewritten only if an existing row is updated or deleted.
        Otherwise only new rows are appended, so repeating the call writes nothing. If ``keys_df`` has the
        partition column, other partitions are pruned. Both DataFrames are evaluated more than once. Each
        output file is sorted by ``order``. Pass ``key_set`` to reuse a ``KeySet`` built from the same keys.
        """

        def sort_within_partitions(df: DataFrame) -> DataFrame:
            return (
                df.sortWithinPartitions(*filter(None, [partition_by, *order]))
                if order
                else df
            )

        def rebalance_and_sort(df: DataFrame) -> DataFrame:
            return sort_within_partitions(_apply_layout(df, partition_by, None))

        def apply_rewrite_layout(df: DataFrame) -> DataFrame:
            """Sort the rows, rebalancing only small inputs because retained rows are already partitioned."""
            return (
                rebalance_and_sort(df)
                if is_broadcastable(df)
                else sort_within_partitions(df)
            )

        existing_df = self.read_for_update(table)
        if partition_by in keys_df.columns:
            existing_df = existing_df.filter(
                is_among(partition_by, get_partition_values(keys_df, partition_by))
            )
        affected_keys = key_set or KeySet(keys_df, key)
        if not partition_by and updates_df.isEmpty():
            # A pure delete needs no diff: any matching row means the table must be rewritten.
            if not affected_keys.filter(existing_df).isEmpty():
                with small_splits(self.spark):
                    self.replace(
                        table,
                        affected_keys.filter(existing_df, "anti"),
                        layout=sort_within_partitions,
                    )
            return
        old_df, new_df = materialize(
            affected_keys.filter(existing_df), "replaced"
        ), updates_df.select(*existing_df.columns)
        partition_expr = F.col(partition_by) if partition_by else F.lit("all")
        deltas_df = _compute_row_deltas(old_df, new_df, key)
        min_delta_by_partition = dict(
            deltas_df.groupBy(partition_expr).agg(F.min("_gain")).collect()
        )

        if append_partitions := [
            value
            for value, min_delta in min_delta_by_partition.items()
            if min_delta > 0
        ]:
            copies = F.explode(F.array_repeat(F.lit(True), F.col("_gain").cast("int")))
            inserts_df = (
                deltas_df.filter(is_among(partition_expr, append_partitions))
                .withColumn("_gain", copies)
                .drop("_gain")
            )
            self.append(table, inserts_df, partition_by, rebalance_and_sort)
        if rewrite_partitions := min_delta_by_partition.keys() - append_partitions:
            retained_df, new_df = (
                df.filter(is_among(partition_expr, rewrite_partitions))
                for df in (affected_keys.filter(existing_df, "anti"), new_df)
            )
            merged_df = retained_df.unionByName(
                _apply_layout(new_df, partition_by, None)
            )
            with small_splits(self.spark):
                if partition_by:
                    self.replace_partitions(
                        table,
                        merged_df,
                        partition_by,
                        rewrite_partitions,
                        apply_rewrite_layout,
                    )
                else:
                    self.replace(table, merged_df, layout=sort_within_partitions)

    def _adopt_successor(self, table: str) -> bool:
        if has_successor := self.spark.catalog.tableExists(
            successor_view := self.name(f"{table}__successor")
        ):
            self.spark.sql(f"ALTER VIEW {successor_view} RENAME TO {self.name(table)}")
        return has_successor

    def _stored_as(self, table: str) -> str:
        """Return the name of the view's backing table, or the table's own if transactional or created by another tool."""
        details = {} if self.is_transactional else self._details(table)
        generation_match = _GENERATION_PATTERN.search(details.get("View Text", ""))
        return (
            generation_match[0] if generation_match else self.naming.target_name(table)
        )

    def _details(self, table: str) -> dict[str, str]:
        return (
            get_table_details(self.spark, self.name(table))
            if self.exists(table)
            else {}
        )

    def _swap_in_pending(
        self, backing_table: str, partition_by: str, layout: Layout
    ) -> None:
        pending_table = qualify_table_name(self.namespace, f"{backing_table}__pending")
        self._overwrite_partitions(
            backing_table,
            _apply_layout(self.spark.read.table(pending_table), partition_by, layout),
        )
        self.spark.sql(f"DROP TABLE {pending_table}")

    def _overwrite_partitions(self, backing_table: str, df: DataFrame) -> None:
        name = qualify_table_name(self.namespace, backing_table)
        df = df.select(*self.spark.read.table(name).columns)
        if self.is_transactional:
            df.writeTo(name).overwritePartitions()
            return
        if (
            "partitionoverwritemode=static"
            in get_table_details(self.spark, name).get("Storage Properties", "").lower()
        ):
            raise ValueError(
                f"{name} demands static overwrites, which would delete all its other partitions"
            )
        with setting(
            df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            _insert(df, name, overwrite=True)

    def _write_table(
        self,
        physical_table: str,
        df: DataFrame,
        location: str,
        partition_by: str | None,
    ) -> DataFrame:
        """Write ``df`` to a location that no live table reads, and only then register it in the catalog."""
        name = qualify_table_name(self.namespace, physical_table)
        partition_columns = [partition_by] if partition_by else []
        writer = df.write.format(self.table_format).partitionBy(*partition_columns)
        if self.table_format == "parquet":
            writer = writer.option("compression", get_parquet_codec(self.spark))
        writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
            location
        )
        log.info(
            "rows of %s.%s written to %s", self.namespace, physical_table, location
        )
        create_file_table(
            self.spark, name, df.schema, location, self.table_format, partition_columns
        )
        return self.spark.read.table(name)

    def _stage_files(
        self, table: str, df: DataFrame, partition_by: str | None
    ) -> StagedWrite:
        spark = self.spark
        name = self.name(table)
        live_details = self._details(table)
        if generation_match := _GENERATION_PATTERN.search(
            live_details.get("View Text", "")
        ):
            series = generation_match["series"]
            generation = int(generation_match["number"]) + 1
            # Drop the expired generation whose folder is about to be reused, and any leftover from an interrupted run.
            for number in (
                [generation - RETAINED_GENERATIONS, generation]
                if generation >= RETAINED_GENERATIONS
                else [generation]
            ):
                spark.sql(
                    f"DROP TABLE IF EXISTS {qualify_table_name(self.namespace, f'{series}_g{number}')}"
                )
        else:
            # A unique series name avoids overwriting the files of an earlier table with the same name.
            series = f"{table}__{uuid4().hex[:12]}"
            generation = 0
        backing_table = f"{series}_g{generation}"
        columns = list(map(quoted, df.columns))
        staged_df = self._write_table(
            backing_table,
            df,
            f"{self.folder}/{series}/g{generation % RETAINED_GENERATIONS}",
            partition_by,
        )
        query = f"SELECT {', '.join(columns)} FROM {qualify_table_name(self.namespace, backing_table)}"

        def publish() -> None:
            if not live_details or live_details["Type"] == "VIEW":
                spark.sql(
                    f"{'ALTER' if live_details else 'CREATE'} VIEW {name} AS {query}"
                )
            else:
                # Another tool's table cannot become a view atomically, so it is briefly missing during this one-time conversion.
                spark.sql(
                    f"CREATE OR REPLACE VIEW {self.name(f'{table}__successor')} AS {query}"
                )
                spark.sql(f"DROP TABLE {name}")
                self._adopt_successor(table)

        return StagedWrite(staged_df.select(*columns), publish)


def get_partition_values(df: DataFrame, partition_by: str) -> list:
    """Collect the distinct partition values of ``df``. Partition columns here have at most a few thousand."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def _insert(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert ``df`` into a table, setting the codec on the session because ``insertInto`` ignores writer options."""
    with setting(df.sparkSession, CODEC_SETTING, get_parquet_codec(df.sparkSession)):
        df.write.insertInto(name, overwrite=overwrite)


def _compute_row_deltas(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return added and removed rows with their net count change in ``_gain``. Only keys in ``old_df`` are diffed."""
    existing_keys = KeySet(old_df, key)
    new_df = new_df.withColumn("_gain", F.lit(1))
    combined_df = existing_keys.filter(new_df).unionByName(
        old_df.withColumn("_gain", F.lit(-1))
    )
    deltas_df = (
        combined_df.groupBy(*old_df.columns)
        .agg(F.sum("_gain").alias("_gain"))
        .filter("_gain != 0")
    )
    return materialize_if_large(deltas_df, "changed").unionByName(
        existing_keys.filter(new_df, "anti")
    )


def _apply_layout(df: DataFrame, partition_by: str | None, layout: Layout) -> DataFrame:
    """Apply ``layout``, or rebalance by the partition column if any. AQE splits partitions too large for one task."""
    if layout:
        return layout(df)
    return df.hint("rebalance", partition_by) if partition_by else df
