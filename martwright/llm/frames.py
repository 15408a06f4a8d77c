"""Helpers for applying Arrow batch functions in bounded memory and checkpointing intermediate results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from json import dumps
from os import pathsep
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import chunk_by_weight
from martwright.workspace import (
    materialize,
    new_scratch_path,
    setting,
    short_lived_scratch,
)

# Input size per call. Kept small because batch functions use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 * 1024 * 1024

_RESULT_BATCH_ROWS = 20_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def annotate(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the ``schema`` columns that ``func`` computes for each row. Only ``input_cols`` are sent to Python."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()
        _release_memory()

    # Spark would inline a deterministic UDF into any filter on its result and evaluate it twice.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, batch_udf(F.struct(*input_cols)))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def flat_map(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. Each call may return any number of rows."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield _to_record_batch(func(chunk), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_shards(
    df: DataFrame, num_shards: int, func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each ``shard`` as a single batch. Choose ``num_shards`` so that a shard fits in memory."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            shard = pa.concat_batches(shard)
            shard = _to_record_batch(func(shard), arrow_schema)
            _release_memory()
            yield from pa.Table.from_batches([shard]).to_batches(_RESULT_BATCH_ROWS)

    return (
        df.repartitionById(num_shards, "shard")
        .drop("shard")
        .mapInArrow(process_shard, schema)
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each whole group. The caller must ensure that groups are small."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])
        if group.nbytes > CHUNK_BYTES:
            _release_memory()
        return result

    return df.groupBy(key).applyInArrow(process_group, schema)


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files, which are no longer needed."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)


def checkpoint_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the result of ``build`` to shared storage and delete its intermediate checkpoints."""
    path = new_scratch_path(spark, label)
    with short_lived_scratch(spark), setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``annotations`` onto ``docs``. Expects at most one annotation row per key."""
    value_cols = [name for name in annotations.columns if name not in join_keys]
    struct_col = unique_column_name(docs, "found")
    key_aliases = {unique_column_name(docs, f"found_{key}"): key for key in join_keys}
    annotations = annotations.select(*join_keys, F.struct(*value_cols)).toDF(
        *key_aliases, struct_col
    )
    joined = docs.join(
        annotations.hint("merge"),
        [F.col(name) == join_keys[key] for name, key in key_aliases.items()],
        "left",
    )
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in value_cols}
    ).drop(struct_col, *key_aliases)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array from a single JSON literal, since ``lit`` would create one expression per element."""
    return F.from_json(F.lit(dumps(list(values))), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame with the given ``schema`` using only SQL functions."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"array<struct<{schema}>>"))
    )


def _prepare_arrow_execution(df: DataFrame, schema: str) -> pa.Schema:
    """Configure the session for a batch function and return its Arrow output schema.

    Limits Arrow batches to ``CHUNK_BYTES`` unless the session already sets a limit. Also adds this package
    to the workers' ``PYTHONPATH``, which a local session needs if the package is not installed.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)
    environment = df.sparkSession.sparkContext.environment
    import_root = str(Path(__file__).parents[2])
    if import_root not in (python_path := environment.get("PYTHONPATH", "")).split(
        pathsep
    ):
        environment["PYTHONPATH"] = pathsep.join(
            filter(None, [python_path, import_root])
        )
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | Sequence, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused, and their allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_by_weight(row_bytes, CHUNK_BYTES))
