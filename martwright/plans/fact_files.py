"""Compact the small files that refreshes or appends leave in the sales fact's period partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import is_among, total
from martwright.operators.copies import count_duplicate_rows
from martwright.operators.joins import join_code_table, row_salt_seed
from martwright.operators.sizing import compute_in_small_splits
from martwright.plans.fact import FACT_TABLE
from martwright.plans.incremental import partition_fact_by_period
from martwright.sources import Target
from martwright.sources.target import get_partition_values
from martwright.workspace import materialize, setting

MAX_ROWS_PER_FILE = 1_000_000


def compact_fact(
    target: Target, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact the stored periods that need it, and report each period's row counts, amount and file counts.

    A period is skipped if each of its files is sorted by ship date and within ``max_rows_per_file``, and
    it has at most twice as many files as that limit requires. The data is unchanged, a second run rewrites
    nothing, and an interrupted run is completed by the next.
    """
    if target.is_transactional:
        raise ValueError(
            f"{target.table_format} tables are compacted by their own maintenance procedures"
        )
    partition_fact_by_period(target)
    fact = target.read_for_update(FACT_TABLE)
    stats_before = materialize(_file_counts(fact), "files")
    required_files = F.ceil(F.col("rows") / max_rows_per_file)
    needs_resizing = (F.col("files") > 2 * required_files) | (
        F.col("most_rows") > max_rows_per_file
    )
    periods_to_compact = get_partition_values(
        stats_before.filter(needs_resizing), "Period"
    )
    periods_to_compact += get_partition_values(
        _find_unsorted_dates(fact.filter(~is_among("Period", periods_to_compact))),
        "Period",
    )

    if periods_to_compact:
        num_files = (
            stats_before.filter(is_among("Period", periods_to_compact))
            .agg(F.sum(required_files))
            .first()[0]
        )

        def repartition_by_file(df: DataFrame) -> DataFrame:
            partitioned_df = _with_file_numbers(df, max_rows_per_file).repartition(
                num_files, "Period", "_file"
            )
            return partitioned_df.sortWithinPartitions("Period", "ship_date")

        with setting(
            target.spark, "spark.sql.files.maxRecordsPerFile", str(max_rows_per_file)
        ):
            target.replace_partitions(
                FACT_TABLE,
                fact.filter(is_among("Period", periods_to_compact)),
                "Period",
                layout=repartition_by_file,
            )
    return compute_in_small_splits(
        _build_compaction_report(target.read_for_update(FACT_TABLE), stats_before),
        "compacted",
    )


def _file_counts(fact: DataFrame) -> DataFrame:
    file_row_counts = fact.groupBy("Period", "_metadata.file_name").count()
    return file_row_counts.groupBy("Period").agg(
        F.count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("most_rows"),
    )


def _find_unsorted_dates(fact: DataFrame) -> DataFrame:
    """Find ship dates whose first row in a file comes before the last row of an earlier date."""
    # A task reads each file block from its start, so these IDs increase with a row's position in the block.
    block_start = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("row")
    file_window = Window.partitionBy("Period", "file_name").orderBy(
        "ship_date", "block"
    )
    return (
        fact.select("Period", "_metadata.file_name", "ship_date", block_start, row_id)
        .groupBy("Period", "file_name", "ship_date", "block")
        .agg(
            F.array("block", F.min("row")).alias("first"),
            F.array("block", F.max("row")).alias("last"),
        )
        .withColumn("overlaps", F.col("first") < F.lag("last").over(file_window))
        .filter("overlaps")
    )


def _with_file_numbers(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Assign each period's rows to evenly sized files in ship-day order. A high-volume day spans several files."""
    keyed_df = df.withColumn(
        "_day", F.struct("Period", F.to_date("ship_date").alias("day"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("_day.Period").orderBy("_day.day")
    )
    day_offsets = materialize(
        keyed_df.groupBy("_day")
        .count()
        .withColumn("_before", running_count - F.col("count")),
        "ship-days",
    )
    position = F.col("_before") + F.pmod(row_salt_seed(df), "count")
    return join_code_table(keyed_df, day_offsets, "_day").select(
        *df.columns, F.floor(position / rows_per_file).alias("_file")
    )


def _build_compaction_report(fact: DataFrame, stats_before: DataFrame) -> DataFrame:
    key = "release_key" if "release_key" in fact.columns else "ship_date"
    metrics_df = count_duplicate_rows(fact, key).select(
        "Period", F.col("copies").alias("count"), "amount"
    )
    for name, stats in (
        ("files_before", stats_before),
        ("files_after", _file_counts(fact)),
    ):
        metrics_df = metrics_df.unionByName(
            stats.select("Period", F.col("files").alias(name)), allowMissingColumns=True
        )
    return metrics_df.groupBy(F.col("Period").alias("period")).agg(
        F.sum("count").alias("row_count"),
        F.count("count").alias("distinct_rows"),
        total(F.col("count") * F.col("amount")).alias("amount"),
        F.sum("files_before").alias("files_before"),
        F.sum("files_after").alias("files_after"),
    )
