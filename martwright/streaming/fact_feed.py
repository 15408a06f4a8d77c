"""Incremental load of the sales fact table from a stream of releases."""

from pyspark.sql import DataFrame

from martwright.operators.sizing import local_table
from martwright.plans.dimensions import build_releases
from martwright.plans.fact import FACT_COLUMNS, FactLookups
from martwright.sources import Sources, Target
from martwright.streaming.feed import Feed

STREAMED_FACT_TABLE = "fact_sales_release_streamed"

# Dimensions that must already exist in the target. The stream replaces the release dimension.
STATIC_DIMENSIONS = ("dim_customer", "dim_shipper", "dim_po", "dim_part")


def append_fact(feed: Feed, sources: Sources, target: Target) -> DataFrame:
    """Append fact rows for newly arrived releases and return the fact table.

    Dimensions, lines and prices are read as of the start of the run. Each micro-batch is written to
    its own partition, so a replay overwrites its rows instead of duplicating them.
    """
    lookups = FactLookups.prepare(
        sources, {table: target.read(table) for table in STATIC_DIMENSIONS}
    )
    stream_df = feed.read("sales_release")

    def build_fact_rows(releases_df: DataFrame) -> DataFrame:
        return lookups.narrowed_to(releases_df).enrich(
            build_releases(sources.replacing(sales_release=releases_df))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.replace_batch(STREAMED_FACT_TABLE, build_fact_rows(batch_df), batch_id)

    if not target.exists(STREAMED_FACT_TABLE):
        target.create_batched(
            STREAMED_FACT_TABLE,
            build_fact_rows(local_table(feed.spark, [], stream_df.schema)).schema,
        )
    feed.catch_up(stream_df, write_batch, target, STREAMED_FACT_TABLE)
    return target.read(STREAMED_FACT_TABLE).select(*FACT_COLUMNS)
