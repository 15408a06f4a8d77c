"""Group matching fingerprints when each document has hundreds and most are unique.

Shuffling one row per fingerprint would move several times the corpus size. Instead, each task packs its
entries into one row of arrays per bucket, and each bucket is sorted and processed as a single batch. Hot
keys found by sampling are already known to be duplicated, so their entries are salted across all buckets.
"""

from collections.abc import Callable, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    run_start_mask,
    make_list_array,
    mix_hash64,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    run_starts_and_lengths,
)
from martwright.llm.frames import BatchFunction, Columns, flat_map, map_shards
from martwright.operators.sizing import shuffle_partitions

SAMPLE_SHARE = 0.01
HOT_KEY_MIN_SAMPLES = 8
MAX_HOT_KEYS = 1_000_000
BUCKET_TEXT_BYTES = 16 * 1024 * 1024

Entries = Mapping[str, np.ndarray]


def hot_fingerprints(
    df: DataFrame, map_fn: BatchFunction, schema: str, *agg_exprs: Column
) -> Entries:
    """Return the most frequent keys ``map_fn`` emits for a sample of ``df``, with ``agg_exprs``, sorted by ``key``.

    Hot keys only affect partitioning, so neither sampling nor the ``MAX_HOT_KEYS`` limit affects correctness.
    """
    sampled = flat_map(df.sample(SAMPLE_SHARE, seed=0), map_fn, schema)
    key_counts = sampled.groupBy("key").agg(F.count("*").alias("sampled"), *agg_exprs)
    hot_keys = (
        key_counts.filter(F.col("sampled") >= HOT_KEY_MIN_SAMPLES)
        .orderBy(F.desc("sampled"))
        .limit(MAX_HOT_KEYS)
    )
    table = hot_keys.toArrow().sort_by("key")
    return {name: table[name].to_numpy() for name in table.column_names}


def estimated_count(condition: Column) -> Column:
    """Return an aggregate estimating how many of a hot key's entries meet ``condition`` in the full data (at least 2)."""
    return F.ceil((F.count_if(condition) + 2) / SAMPLE_SHARE)


def estimate_num_shards(df: DataFrame, weight: Column, weight_per_shard: int) -> int:
    """Return a shard count targeting ``weight_per_shard``, and at least the shuffle partition count for parallelism."""
    return max(
        ceil((df.agg(F.sum(weight)).first()[0] or 0) / weight_per_shard),
        shuffle_partitions(df.sparkSession),
    )


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate the bucket count from the total size of ``text``, assuming one entry every few words."""
    return estimate_num_shards(texts, F.octet_length("text"), BUCKET_TEXT_BYTES)


def select_runs(
    entries: Entries, starts: np.ndarray, lengths: np.ndarray, selected: np.ndarray
) -> Entries:
    """Return the entries that belong to the ``selected`` runs."""
    indices = concat_ranges(starts[selected], lengths[selected])
    return {name: values[indices] for name, values in entries.items()}


def process_fingerprints(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Entries],
    fields: Mapping[str, str],
    hot_keys: np.ndarray,
    num_buckets: int,
    reduce_fn: Callable[[Entries, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Map ``df`` to entries with ``map_fn``, bucket them by key, and reduce each bucket to rows of ``schema``.

    Each entry has a 64-bit ``key`` plus ``fields`` (name to type). The first field must be the source row id.
    It is the salt for hot keys, which keeps bucketing deterministic across task retries. ``reduce_fn`` receives
    a bucket's entries sorted by key, plus the start and length of each key's run. A run contains all entries
    for its key unless the key is hot.
    """

    def pack_buckets(batch: pa.RecordBatch) -> Columns:
        entries = map_fn(batch)
        keys = entries["key"]
        row_ids = entries[next(iter(fields))]
        bucket_ids = (
            mix_hash64(keys + row_ids * (find_sorted_indices(hot_keys, keys) >= 0))
            % num_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        starts, lengths = run_starts_and_lengths(run_start_mask(bucket_ids[order]))
        packed = {
            name: make_list_array(values[order], lengths_to_offsets(lengths))
            for name, values in entries.items()
        }
        return {"shard": bucket_ids[order[starts]], **packed}

    def reduce_bucket(bucket: pa.RecordBatch) -> Columns:
        order = np.argsort(bucket["key"].flatten().to_numpy())
        entries = {
            name: bucket[name].flatten().to_numpy(zero_copy_only=False)[order]
            for name in bucket.schema.names
        }
        return reduce_fn(
            entries, *run_starts_and_lengths(run_start_mask(entries["key"]))
        )

    fields_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in fields.items())
    return map_shards(
        flat_map(df, pack_buckets, f"shard int, key array<bigint>, {fields_ddl}"),
        num_buckets,
        reduce_bucket,
        schema,
    )
