"""Candidate generation for the Jaccard join, using the pigeonhole principle over a partitioned shingle universe.

If two sets differ in at most ``H`` shingles and ``H + 1`` probes are allocated, at most two per segment, then
some segment has fewer differences than probes. A segment's first probe looks up its exact subset. The second
looks up subsets that differ by one shingle, so the index also stores every one-deletion neighbourhood.
Each set uses the probes with the shortest posting lists (Deng, Li, Wen and Feng, "An efficient
partition based method for exact set similarity joins", 2015).

Most documents have ``H + 1`` unique subsets and therefore no match. A first pass over exact subsets filters
them out, so the index with neighbourhoods, which is five times larger, is only built for the rest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.llm.arrays import find_sorted_indices
from martwright.llm.fingerprints import (
    Entries,
    estimate_num_buckets,
    estimated_count,
    hot_fingerprints,
    select_runs,
    estimate_num_shards,
    process_fingerprints,
)
from martwright.llm.frames import Columns, annotate, checkpoint_step
from martwright.llm.shingle_sets import Partition, Similarity
from martwright.operators.joins import many_to_many_join

_BUCKET_SHINGLES = 500_000
# Sampling misses the smallest set IDs of a hot posting list. That list must take precedence when assigning
# family IDs, or the sets probing it scatter across many families and its members are replicated to each.
_HOT_PRECEDENCE = 2**62


def build_candidate_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shingles`` and their ``digest`` for documents that may have a near duplicate."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        known("doc_id", "text")
    )

    def fingerprint_subsets(batch: pa.RecordBatch) -> Entries:
        partition = Partition(similarity.shingles(batch["text"]), similarity.percent)
        return {
            "key": partition.key,
            "doc_id": batch["doc_id"]
            .to_numpy()[partition.owner]
            .repeat(partition.segments),
            "needed": (partition.segments - partition.differences())
            .astype(np.int32)
            .repeat(partition.segments),
        }

    def select_shared_subsets(
        entries: Entries, starts: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        return select_runs(
            entries,
            starts,
            lengths,
            (lengths > 1)
            | (find_sorted_indices(hot_keys, entries["key"][starts]) >= 0),
        )

    def compute_shingle_sets(batch: pa.RecordBatch) -> Columns:
        shingles = similarity.shingles(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(shingle_set.values.to_numpy())
            for shingle_set in shingles
        ]
        return {
            "size": pc.list_value_length(shingles),
            "shingles": shingles,
            "digest": digests,
        }

    hot_keys = hot_fingerprints(texts, fingerprint_subsets, "key bigint")["key"]
    fields = {"doc_id": "bigint", "needed": "int"}
    matches = process_fingerprints(
        texts,
        fingerprint_subsets,
        fields,
        hot_keys,
        estimate_num_buckets(texts),
        select_shared_subsets,
        "doc_id bigint, needed int",
    )
    candidates = checkpoint_step(
        matches.groupBy(*fields).count().filter(F.col("count") >= F.col("needed")),
        "contested",
    )
    texts = texts.join(candidates.hint("merge"), "doc_id", "semi")
    return checkpoint_step(
        annotate(
            texts,
            compute_shingle_sets,
            "size int, shingles array<bigint>, digest binary",
        ).drop("text"),
        "sets",
    )


def candidate_families(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Group distinct ``sets`` into families of comparison candidates without materializing every pair.

    Each row has ``family``, ``set_id``, ``size``, the posting lists the set looks up (``probes``) and those
    that contain it (``listed``). Each set probes in one family, identified by the smallest set ID in the lists
    it probes, so near duplicates often share a family. The members of those lists are added to that family.
    """
    postings = _build_postings(sets, threshold_percent)
    probe_sets = checkpoint_step(_allocate_probes(postings), "probers")
    probed_lists = checkpoint_step(
        probe_sets.select("family", F.explode("probes").alias("list")).distinct(),
        "probed",
    )
    list_id = (
        F.when(F.col("deleted"), _neighbourhood_list_id())
        .otherwise(F.col("key"))
        .alias("list")
    )
    members = many_to_many_join(
        postings.filter("indexed").select(list_id, "set_id", "size"),
        probed_lists,
        "list",
        "inner",
    )
    candidates = members.unionByName(probe_sets, allowMissingColumns=True).repartition(
        "family", "set_id"
    )
    list_aggs = F.flatten(F.collect_list("probes")).alias("probes"), F.collect_list(
        "list"
    ).alias("listed")
    return checkpoint_step(
        candidates.groupBy("family", "set_id", "size").agg(*list_aggs), "families"
    )


def _build_postings(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Build postings for the subsets and one-deletion neighbours (``deleted``) that can match another entry.

    Each posting carries the lengths of its key's two posting lists. For hot keys these are estimates, but
    never so low that a list appears empty. ``spare`` is the number of probes that a set may skip.
    """
    fields = {"set_id": "bigint", "size": "int", "spare": "int", "segment": "int"}
    fields |= {"indexed": "boolean", "deleted": "boolean"}

    def compute_signatures(batch: pa.RecordBatch) -> Entries:
        partition = Partition(batch["shingles"], threshold_percent)
        deletion_subsets, deletion_keys = partition.deletions()
        subset_idx = np.append(np.arange(len(partition.key)), deletion_subsets)
        division_idx = partition.division[subset_idx]
        return {
            "key": np.append(partition.key, deletion_keys),
            "set_id": batch["set_id"].to_numpy()[partition.owner][division_idx],
            "size": batch["size"].to_numpy()[partition.owner][division_idx],
            "spare": (
                2 * partition.segments - partition.differences_from_smaller() - 1
            ).astype(np.int32)[division_idx],
            "segment": partition.segment.astype(np.int32)[subset_idx],
            "indexed": partition.indexed[division_idx],
            "deleted": np.arange(len(subset_idx)) >= len(partition.key),
        }

    def add_list_stats(
        entries: Entries, starts: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        indexed = entries["indexed"]
        deleted = entries["deleted"]
        list_stats = {
            "wholes": np.add.reduceat(indexed & ~deleted, starts),
            "neighbours": np.add.reduceat(indexed & deleted, starts),
            "least": np.minimum.reduceat(entries["set_id"], starts),
        }
        hot_idx = find_sorted_indices(hot_stats["key"], entries["key"][starts])
        for name, values in list_stats.items():
            values[hot_idx >= 0] = hot_stats[name][hot_idx[hot_idx >= 0]]
        has_indexed_and_exact = np.logical_or.reduceat(
            indexed, starts
        ) & np.logical_or.reduceat(~deleted, starts)
        can_match = (hot_idx >= 0) | has_indexed_and_exact & (lengths > 1)
        entry_stats = {
            name: values[can_match].repeat(lengths[can_match])
            for name, values in list_stats.items()
        }
        return {**select_runs(entries, starts, lengths, can_match), **entry_stats}

    sets = sets.select("set_id", "size", "shingles")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in {"key": "bigint", **fields}.items()
    )
    hot_stats = hot_fingerprints(
        sets,
        compute_signatures,
        schema,
        estimated_count(F.col("indexed") & ~F.col("deleted")).alias("wholes"),
        estimated_count(F.col("indexed") & F.col("deleted")).alias("neighbours"),
        (F.min("set_id") - _HOT_PRECEDENCE).alias("least"),
    )
    num_buckets = estimate_num_shards(sets, F.col("size"), _BUCKET_SHINGLES)
    schema += ", wholes bigint, neighbours bigint, least bigint"
    return checkpoint_step(
        process_fingerprints(
            sets,
            compute_signatures,
            fields,
            hot_stats["key"],
            num_buckets,
            add_list_stats,
            schema,
        ),
        "postings",
    )


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists each set ``probes``, skipping its costliest probes. Probes with no matches are free."""
    key, deleted = F.col("key"), F.col("deleted")
    exact_matches = F.when(deleted, 0).otherwise(
        F.col("wholes") - F.col("indexed").cast("int")
    )
    neighbour_matches = F.when(deleted, F.col("wholes")).otherwise(F.col("neighbours"))
    segments = (
        postings.filter(exact_matches + neighbour_matches > 0)
        .repartition("set_id")
        .groupBy("set_id", "size", "indexed", "spare", "segment")
        .agg(
            F.sum(exact_matches).alias("first_cost"),
            F.sum(neighbour_matches).alias("second_cost"),
            F.collect_list(F.when(exact_matches > 0, key)).alias("first_lists"),
            F.collect_list(
                F.when(
                    neighbour_matches > 0,
                    F.when(deleted, key).otherwise(_neighbourhood_list_id()),
                )
            ).alias("lists"),
            F.min(F.when(exact_matches > 0, F.col("least"))).alias("first_least"),
            F.min(F.when(neighbour_matches > 0, F.col("least"))).alias("second_least"),
        )
    )
    # A segment's second probe depends on its first, so it never ranks as cheaper and is dropped earlier.
    probe_steps = F.stack(
        F.lit(2),
        *(F.lit(1), "first_cost", "first_lists", "first_least"),
        *(F.lit(2), F.greatest("first_cost", "second_cost"), "lists", "second_least"),
    ).alias("step", "cost", "found", "least")
    cost_desc_window = Window.partitionBy("set_id", "indexed").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    return (
        segments.select("set_id", "size", "indexed", "spare", "segment", probe_steps)
        .filter(F.col("cost") > 0)
        .withColumn("taken", F.row_number().over(cost_desc_window) > F.col("spare"))
        .filter("taken")
        .groupBy("set_id", "size")
        .agg(
            F.min("least").alias("family"),
            F.flatten(F.collect_list("found")).alias("probes"),
        )
    )


def _neighbourhood_list_id() -> Column:
    """Return the ID of the posting list for sets with a subset that matches ``key`` after deleting one shingle."""
    return F.bitwise_not("key")
