"""Count duplicate rows in wide tables without shuffling the unique rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import KeySet
from martwright.operators.sizing import compute_in_small_splits, is_broadcastable


def count_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stored table, adding each row's count as ``copies``. ``key`` should be nearly unique.

    Duplicates have the same key and row hash, so only keys with a repeated (key, hash) pair are checked. Their
    rows are compared on all columns, so a hash collision costs a comparison but never changes the result.
    """
    row_count = F.count("*").alias("copies")
    if is_broadcastable(df):
        return df.groupBy(*df.columns).agg(row_count)
    duplicate_hashes = (
        df.groupBy(key, F.hash(*df.columns)).agg(row_count).filter(F.col("copies") > 1)
    )
    candidate_keys = KeySet(
        compute_in_small_splits(duplicate_hashes.select(key), "repeats"), key
    )
    unique_df = candidate_keys.filter(df, "anti").withColumn("copies", F.lit(1))
    return (
        candidate_keys.filter(df)
        .groupBy(*df.columns)
        .agg(row_count)
        .unionByName(unique_df)
    )
