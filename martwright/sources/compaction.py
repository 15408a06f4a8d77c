"""Compaction of small files left by appends to a partitioned table, such as a stream's deduplication state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import is_among
from martwright.operators.sizing import local_table
from martwright.sources.target import Target, get_partition_values

SMALL_FILE_BYTES = 8 * 1024 * 1024
MIN_FILES = 8


def compact(target: Target, table: str, min_files: int = MIN_FILES) -> DataFrame:
    """Rewrite partitions with at least ``min_files`` small files and return the file counts before and after.

    Row contents are unchanged. File sizes come from the file listing, so large files in other
    partitions are never opened. The table must have no concurrent writers during compaction.
    """
    if target.is_transactional:
        raise ValueError(
            f"{target.table_format} tables are compacted by their own maintenance procedures"
        )
    if not (partition_by := target.partition_column(table)):
        raise ValueError(
            f"{table} is not partitioned by one column; replace it with its own rows instead"
        )
    df = target.read_for_update(table)
    small_file_counts = (
        df.filter(F.col("_metadata.file_size") < SMALL_FILE_BYTES)
        .groupBy(partition_by)
        .agg(F.count_distinct("_metadata.file_name").alias("files"))
    )
    partitions_to_compact = get_partition_values(
        small_file_counts.filter(F.col("files") >= min_files), partition_by
    )
    files_before = len(df.inputFiles())
    if partitions_to_compact:
        target.replace_partitions(
            table,
            df.filter(is_among(partition_by, partitions_to_compact)),
            partition_by,
        )
    return local_table(
        target.spark,
        [
            (
                table,
                len(partitions_to_compact),
                files_before,
                len(target.read(table).inputFiles()),
            )
        ],
        "table_name string, partitions_rewritten int, files_before int, files_after int",
    )
