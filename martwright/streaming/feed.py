"""Read landing files as streams and run streaming queries until all available data is processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import STANDARD_NAMES, Naming, Target
from martwright.workspace import path_exists, short_lived_scratch

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count only feeds a metric and costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LostCheckpointError(RuntimeError):
    """The output table has rows but no checkpoint, so the stream would reprocess files it has already loaded."""


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files in ``<landing>/<table>/``, with the checkpoint location for its jobs.

    ``checkpoints`` is specific to one target namespace and must be retained as long as its tables. It
    defaults to a folder alongside those tables.
    """

    spark: SparkSession
    landing: str
    checkpoints: str | None = None
    max_batch_bytes: int = 64 << 30
    naming: Naming = STANDARD_NAMES

    def read(self, table: str) -> DataFrame:
        """Read the files of one source table as a stream, using its declared schema."""
        stream_df = (
            self.spark.readStream.schema(self.naming.stored_schema(table))
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            .parquet(f"{self.landing}/{self.naming.stored_name(table)}")
        )
        return self.naming.standardized(table, stream_df)

    def catch_up(
        self,
        stream_df: DataFrame,
        batch_writer: Callable[[DataFrame, int], None],
        target: Target,
        job: str,
        output_mode: str = "append",
    ) -> None:
        """Pass all data that arrived since ``job`` last ran to ``batch_writer``, propagating any batch error.

        ``job`` names the output table. If it has rows but no checkpoint, :class:`LostCheckpointError` is
        raised before the query starts.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                batch_writer(batch_df, batch_id)

        checkpoint = (
            f"{self.checkpoints or target.folder + '/stream-checkpoints'}/{job}"
        )
        if (
            target.exists(job)
            and not path_exists(self.spark, f"{checkpoint}/offsets")
            and target.read(job).take(1)
        ):
            raise LostCheckpointError(
                f"{job} has rows, but {checkpoint} does not say which files they came from"
            )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(write_batch)
        )
        with _session_defaults(self.spark, STATE_STORE_DEFAULTS):
            writer.start().awaitTermination()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
