"""Exact substring deduplication across documents, using one FM-index per shard.

A word is a duplicate if it lies in a window of consecutive words that also occurs in a document with a
smaller ``doc_id``. Querying every shard with every document would be quadratic in the corpus size, so
each passage is routed only to the shard that must contain its matches:

1. A window's anchor is its minimizer: the shorter n-gram in it with the smallest hash. Equal windows have
   equal anchors (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004),
   so a window whose anchor occurs in no other document is skipped. If an anchor is a hot key, the hash of
   the full window is used instead.
2. Windows with the same anchor share a routing key (``home``), derived from the anchor's first occurrence.
   Adjacent windows with the same routing key are merged into one passage, and identical passages are
   deduplicated to their earliest copy.
3. Each shard indexes its passages and queries the index with them. Backward search gives the longest match
   in an earlier document at every word; matches at least one window long are reported.

Short hashes are used only for routing; the index compares the actual words.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.llm.arrays import (
    run_start_mask,
    interval_mask,
    ngram_hashes,
    mix_hash64,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    run_starts_and_lengths,
)
from martwright.llm.fingerprints import (
    Entries,
    estimate_num_buckets,
    hot_fingerprints,
    select_runs,
    estimate_num_shards,
    process_fingerprints,
)
from martwright.llm.fm_index import FMIndex
from martwright.llm.frames import (
    Columns,
    annotate,
    join_annotations,
    flat_map,
    map_shards,
    checkpoint_step,
    checkpoint_with_cleanup,
)
from martwright.llm.words import SPANS_TYPE, Words
from martwright.operators.joins import shuffle_lookup_join

WINDOW_WORDS = 13
SHARD_WORDS = 500_000

# Windows of the source document covered by one routing key. A passage holds at most twice this many.
_WINDOWS_PER_ROUTING_KEY = 64


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` (the text without duplicate spans).

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input,
    not the deduplicated text, and repeats within a document are kept. Each removed word's trailing whitespace
    is also removed; everything else is preserved byte for byte, and null text stays null. Rows with the same
    ``doc_id`` are not deduplicated against each other, and rows with a null id are excluded from matching.
    Texts are searched in full regardless of length, and those shorter than a window are unchanged. Existing
    output columns are replaced, and an empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        known("doc_id", "text")
    )
    duplicate_spans = checkpoint_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_spans(texts, window_words, shard_words),
        "repeats",
    )
    return annotate(
        join_annotations(
            docs,
            duplicate_spans,
            {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        ),
        _remove_spans,
        f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string",
        ["text", "removed_spans"],
    )


def _find_duplicate_spans(
    texts: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Return the possibly overlapping ``removed_spans`` for each ``doc_id`` and ``text_hash`` with duplicates."""
    passages = _PassageRouter(window_words).passages(texts)
    distinct_passages = passages.groupBy("passage", "home", "text").agg(
        F.min("doc_id").alias("first_doc")
    )
    distinct_passages = checkpoint_step(distinct_passages, "earliest")
    num_shards = estimate_num_shards(
        distinct_passages, F.regexp_count("text", F.lit(" ")) + 1, shard_words
    )

    def search_shard(shard: pa.RecordBatch) -> Columns:
        words = Words(shard["text"])
        first_doc_ids = shard["first_doc"].to_numpy()
        index = FMIndex(words.ids, words.offsets, sources=first_doc_ids)
        match_lengths = index.matching_statistics(
            words.ids, words.offsets, before=first_doc_ids
        )
        starts = np.flatnonzero(match_lengths >= window_words)
        matches = words.spans(
            *words.stretches(
                interval_mask(starts, starts + match_lengths[starts], len(words))
            )
        )
        return {
            "passage": shard["passage"],
            "first_doc": first_doc_ids,
            "matches": matches,
        }

    def to_document_span(span: Column) -> Column:
        return F.struct(
            (F.col("first_word") + span.first_word).alias("first_word"),
            span.n_words.alias("n_words"),
        )

    passage_matches = map_shards(
        distinct_passages.withColumn("shard", F.pmod("home", F.lit(num_shards))),
        num_shards,
        search_shard,
        f"passage binary, first_doc bigint, matches {SPANS_TYPE}",
    )
    full_span = F.array(F.struct("first_word", "n_words"))
    matched_spans = F.transform("matches", to_document_span)
    duplicate_span = F.explode(
        F.when(F.col("doc_id") > F.col("first_doc"), full_span).otherwise(matched_spans)
    )
    return (
        shuffle_lookup_join(
            passages.drop("text", "home"), passage_matches, "passage", "inner"
        )
        .select("doc_id", "text_hash", duplicate_span.alias("span"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("span").alias("removed_spans"))
    )


@dataclass(frozen=True)
class _PassageRouter:
    """Finds and routes candidate duplicate passages. ``hot`` holds the routing keys of hot anchors and windows."""

    window_words: int
    hot: Entries = field(default_factory=dict)

    def passages(self, texts: DataFrame) -> DataFrame:
        """Return each passage with its position, routing key (``home``) and digest of key and text (``passage``)."""
        earliest_routing_key = F.min_by("home", F.struct("doc_id", "first_word")).alias(
            "home"
        )
        sample_schema = "key bigint, doc_id bigint, first_word int, home int"
        router = replace(
            self,
            hot=hot_fingerprints(
                texts, self._anchors_and_windows, sample_schema, earliest_routing_key
            ),
        )
        routes = process_fingerprints(
            texts,
            router._anchors,
            {"doc_id": "bigint", "first_word": "int", "n_windows": "smallint"},
            router.hot["key"],
            estimate_num_buckets(texts),
            router._shared,
            "doc_id bigint, first_word int, n_windows smallint, home int",
        )
        routes_agg = F.collect_list(F.struct("first_word", "n_windows", "home")).alias(
            "routes"
        )
        routes = checkpoint_step(
            routes.repartition("doc_id").groupBy("doc_id").agg(routes_agg), "routes"
        )
        passages = flat_map(
            texts.join(routes.hint("merge"), "doc_id").withColumn(
                "text_hash", F.xxhash64("text")
            ),
            self._cut_passages,
            "doc_id bigint, text_hash bigint, first_word bigint, n_words bigint, home int, text string",
        )
        digest = F.unhex(F.sha2(F.concat_ws(" ", "home", "text"), 256))
        return checkpoint_step(passages.withColumn("passage", digest), "passages")

    def _hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, anchor hash and full hash of each window."""
        anchor_words = (self.window_words + 1) // 2
        word_hashes = words.hashes()
        min_hashes = ngram_hashes(word_hashes, anchor_words).view(np.int64)
        for _ in range(self.window_words - anchor_words):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        starts = words.window_starts(self.window_words)
        return (
            starts,
            min_hashes[starts],
            ngram_hashes(word_hashes, self.window_words).view(np.int64)[starts],
        )

    def _anchors_and_windows(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        starts, anchor_hashes, window_hashes = self._hashes(words)
        entries = _run_length_encode(
            batch, words, np.tile(starts, 2), np.append(anchor_hashes, window_hashes)
        )
        return {
            **entries,
            "home": _routing_key(entries["doc_id"], entries["first_word"]),
        }

    def _anchors(self, batch: pa.RecordBatch) -> Entries:
        words = Words(batch["text"])
        starts, anchor_hashes, window_hashes = self._hashes(words)
        return _run_length_encode(
            batch,
            words,
            starts,
            np.where(
                find_sorted_indices(self.hot["key"], anchor_hashes) < 0,
                anchor_hashes,
                window_hashes,
            ),
        )

    def _shared(
        self, entries: Entries, starts: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        doc_ids = entries["doc_id"]
        word_offsets = entries["first_word"]
        first_doc_ids = np.minimum.reduceat(doc_ids, starts)
        first_doc_offsets = np.where(
            doc_ids == first_doc_ids.repeat(lengths), word_offsets, word_offsets.max()
        )
        routing_keys = _routing_key(
            first_doc_ids, np.minimum.reduceat(first_doc_offsets, starts)
        )
        hot_indices = find_sorted_indices(self.hot["key"], entries["key"][starts])
        routing_keys[hot_indices >= 0] = self.hot["home"][hot_indices[hot_indices >= 0]]
        is_shared = (hot_indices >= 0) | (
            first_doc_ids < np.maximum.reduceat(doc_ids, starts)
        )
        return {
            **select_runs(entries, starts, lengths, is_shared),
            "home": routing_keys[is_shared].repeat(lengths[is_shared]),
        }

    def _cut_passages(self, batch: pa.RecordBatch) -> Columns:
        words, row_indices = (
            Words(batch["text"]),
            pc.list_parent_indices(batch["routes"]).to_numpy(),
        )
        starts, counts, routing_keys = (
            values.to_numpy().astype(np.int64)
            for values in batch["routes"].flatten().flatten()
        )
        # Rows with the same id also receive each other's routes, so clip routes that run past the end of the text.
        counts = np.minimum(
            counts, words.counts[row_indices] - self.window_words + 1 - starts
        )
        order = np.lexsort((starts, row_indices))
        row_indices, starts, counts, routing_keys = (
            values[order[counts[order] > 0]]
            for values in (row_indices, starts, counts, routing_keys)
        )

        run_starts = np.flatnonzero(
            run_start_mask(
                row_indices, routing_keys, starts - lengths_to_offsets(counts)[:-1]
            )
        )
        windows_per_run = np.diff(
            lengths_to_offsets(counts)[np.append(run_starts, len(counts))]
        )
        max_windows = 2 * _WINDOWS_PER_ROUTING_KEY
        chunks_per_run = -(-windows_per_run // max_windows)
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunks_per_run), chunks_per_run) * max_windows
        )
        route_indices = run_starts.repeat(chunks_per_run)
        n_words = (
            np.minimum(
                windows_per_run.repeat(chunks_per_run) - chunk_offsets, max_windows
            )
            + self.window_words
            - 1
        )
        row_indices, starts = (
            row_indices[route_indices],
            starts[route_indices] + chunk_offsets,
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "first_word": starts,
            "n_words": n_words,
            "home": routing_keys[route_indices],
            "text": words.joined(
                concat_ranges(words.offsets[row_indices] + starts, n_words),
                lengths_to_offsets(n_words),
            ),
        }


def _run_length_encode(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, keys: np.ndarray
) -> Entries:
    """Return one entry per run of adjacent windows with the same key, splitting runs so their lengths fit in int16."""
    row_indices = words.text_of[starts]
    run_starts, run_lengths = run_starts_and_lengths(
        run_start_mask(row_indices, keys, starts - np.arange(len(starts)), starts >> 14)
    )
    return {
        "key": keys[run_starts],
        "doc_id": batch["doc_id"].to_numpy()[row_indices[run_starts]],
        "first_word": (
            starts[run_starts] - words.offsets[row_indices[run_starts]]
        ).astype(np.int32),
        "n_windows": run_lengths.astype(np.int16),
    }


def _routing_key(doc_ids: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    return mix_hash64(
        mix_hash64(doc_ids).view(np.int64) + word_offsets // _WINDOWS_PER_ROUTING_KEY
    ).astype(np.int32)


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    is_removed = interval_mask(*words.bounds(batch["removed_spans"]), len(words))
    span_starts, span_ends = words.stretches(is_removed)
    return {
        "n_words": words.counts,
        "n_removed": words.per_text(is_removed),
        "removed_spans": words.spans(span_starts, span_ends),
        "kept_text": pc.if_else(
            batch["text"].is_valid(), words.texts_without(span_starts, span_ends), None
        ),
    }
