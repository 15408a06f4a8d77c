"""Shared scratch storage for intermediate results, accessible to all executors and resilient to executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_run_folder = ContextVar("own_folder", default=f"martwright-{uuid4().hex}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a scratch directory in the warehouse, which is also shared."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        folder.rstrip("/")
        if folder
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or Zstandard, which compresses far better than Spark's default."""
    return spark.conf.get(CODEC_SETTING, None) or "zstd"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any filesystem Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{get_shared_folder(spark)}/{_run_folder.get()}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, using ``spark`` if given.

    This truncates the lineage, snapshots the data and gives the result exact size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=get_parquet_codec(spark))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch directory within the block and delete it on exit."""
    token = _run_folder.set(f"{_run_folder.get()}/step-{uuid4().hex}")
    try:
        yield
    finally:
        remove_scratch(spark)
        _run_folder.reset(token)


def remove_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory; DataFrames that read from it become unusable."""
    scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(
        f"{get_shared_folder(spark)}/{_run_folder.get()}"
    )
    scratch_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        scratch_dir, True
    )
