"""Size and skew checks that choose between a simple plan for small inputs and a scalable one."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, closing
from functools import partial
from math import ceil
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.workspace import materialize, setting

SAMPLE_SHARE = 0.01
# Lower counts may be sampling noise.
HOT_KEY_MIN_SAMPLES = 3
# Duplicate rows compress to almost nothing, so assume at least this many bytes per row.
MIN_ROW_BYTES = 8
# A task that aggregates or sorts its input needs about 20 times the input file size in memory.
SPLIT_BYTES = 16 * 1024 * 1024
SKEW_FACTOR_COLUMN = "_ways"

_MAX_FOOTERS = 16

_join_keys_by_frame: WeakKeyDictionary[DataFrame, list[tuple[str, ...]]] = (
    WeakKeyDictionary()
)
_hot_keys_by_frame: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], DataFrame | None]
] = WeakKeyDictionary()


def fits_in_bytes(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the source tables of ``rows`` fit in ``max_bytes``, both by stored size and by row count.

    This also bounds ``rows`` itself, provided its plan only filters, aggregates or joins without fan-out.
    A source of unknown size is treated as too large. Rows are counted only if the stored size check passes.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = [leaves.apply(i) for i in range(leaves.size())]
    if (
        sum(int(str(table.computeStats().sizeInBytes())) for table in tables)
        > max_bytes
    ):
        return False
    return (
        sum(_row_count(rows.sparkSession, table) for table in tables) * MIN_ROW_BYTES
        <= max_bytes
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether ``rows`` :func:`fits` in ``spark.sql.autoBroadcastJoinThreshold``."""
    return fits_in_bytes(rows, rows.sparkSession._jconf.autoBroadcastJoinThreshold())


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` for reuse if it is large; small inputs are cheaper to recompute."""
    return rows if is_broadcastable(rows) else materialize(rows, label)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit input splits to ``SPLIT_BYTES``, or one row group if that is larger."""
    max_bytes = min(SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(max_bytes))


def compute_in_small_splits(summary: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize a high-cardinality aggregation using :func:`small_splits` if its input is large."""
    with small_splits(summary.sparkSession):
        return materialize_if_large(summary, label)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame | None:
    """Return the keys exceeding half an average shuffle partition, or None if there are none or ``rows`` is small.

    ``SKEW_FACTOR_COLUMN`` holds each key's size in half-partitions. There are always fewer than twice as
    many hot keys as shuffle partitions, so they are safe to broadcast. They are estimated from a sample,
    which is sufficient because they only affect partitioning and never change a result. If given,
    ``like``, a cheaper DataFrame with a similar key distribution, is sampled instead.
    Results are cached per DataFrame and key, and all keys passed to :func:`register_join_keys` share one sample.
    """
    if is_broadcastable(rows):
        return None
    sample_source = rows if like is None else like
    cache = _hot_keys_by_frame.setdefault(sample_source, {})
    if tuple(keys) not in cache:
        key_sets = dict.fromkeys(
            [tuple(keys), *_join_keys_by_frame.pop(sample_source, ())]
        )
        cache.update(_sample_hot_keys(sample_source, list(key_sets)))
    return cache[tuple(keys)]


def register_join_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Register each of ``keys`` as a join key of ``rows``, so that hot key detection samples them all at once."""
    _join_keys_by_frame[rows] = [(key,) for key in keys]
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _sample_hot_keys(
    rows: DataFrame, key_sets: list[tuple[str, ...]]
) -> dict[tuple[str, ...], DataFrame | None]:
    half_partitions = 2 * shuffle_partitions(rows.sparkSession)
    columns = list(dict.fromkeys(key for keys in key_sets for key in keys))
    sample = rows.select(*columns).sample(SAMPLE_SHARE, seed=0)
    grouped_by = F.array(*[F.grouping(column) == 0 for column in columns]).alias(
        "_grouped_by"
    )
    counts = sample.groupingSets([*map(list, key_sets), []], *columns).agg(
        F.count("*").alias("_sampled"), grouped_by
    )
    # Collect to the driver so that both sides of a join see the same hot keys, even when tasks are retried.
    # The first row holds the grand total, since no count exceeds it, and the limit covers every hot key.
    top_counts = (
        counts.filter(F.col("_sampled") >= HOT_KEY_MIN_SAMPLES)
        .orderBy(F.desc("_sampled"))
        .take(half_partitions * len(key_sets))
    )

    def build_hot_key_table(keys: tuple[str, ...]) -> DataFrame | None:
        key_counts = [
            row
            for row in top_counts
            if row["_grouped_by"] == [column in keys for column in columns]
        ]
        skew_factors = [
            (
                *(row[key] for key in keys),
                ceil(row["_sampled"] * half_partitions / top_counts[0]["_sampled"]),
            )
            for row in key_counts
        ]
        hot_keys = [row for row in skew_factors if row[-1] > 1]
        schema = StructType([sample.schema[key] for key in keys]).add(
            SKEW_FACTOR_COLUMN, "integer"
        )
        return local_table(rows.sparkSession, hot_keys, schema) if hot_keys else None

    return {keys: build_hot_key_table(keys) for keys in key_sets}


def _row_count(spark: SparkSession, table: JavaObject) -> int:
    """Count the rows of a plan's leaf node. For a few Parquet files, read the footers to avoid a Spark job."""
    if table.nodeName() == "LocalRelation":
        return table.data().size()
    jvm_class = partial(getattr, spark._jvm)
    df = DataFrame(
        jvm_class("org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, table
        ),
        spark,
    )
    if (
        not table.simpleString(1).lower().endswith(" parquet")
        or len(files := df.inputFiles()) > _MAX_FOOTERS
    ):
        return df.count()
    hadoop_conf = spark._jsc.hadoopConfiguration()
    uri = jvm_class("java.net.URI")
    path = jvm_class("org.apache.hadoop.fs.Path")
    options = (
        jvm_class("org.apache.parquet.HadoopReadOptions").builder(hadoop_conf).build()
    )
    to_input_file = jvm_class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath
    open_reader = jvm_class("org.apache.parquet.hadoop.ParquetFileReader").open
    total = 0
    for file in files:
        with closing(
            open_reader(to_input_file(path(uri(file)), hadoop_conf), options)
        ) as reader:
            total += reader.getRecordCount()
    return total
