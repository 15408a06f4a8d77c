"""Detect benchmark questions and answers in training documents.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and ASCII whitespace and
punctuation are treated as word separators. Each word n-gram of a benchmark item becomes a pattern in an
Aho-Corasick automaton, which scans each document once regardless of the number of items. Matches are
mapped back to offsets in the original text.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.aho_corasick import AhoCorasick
from martwright.llm.arrays import (
    interval_mask,
    make_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from martwright.llm.frames import Columns, annotate, join_annotations, checkpoint_step
from martwright.llm.words import ALPHANUMERIC, SPANS_TYPE, Words

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
AUTOMATON_TEXT_BYTES = 8 * 1024 * 1024

_MATCH_FIELDS = {"hit_spans": SPANS_TYPE, "item_ids": "array<string>"}


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (sorted strings) and a ``contaminated`` flag.

    ``benchmark`` must contain ``item_id`` and the text columns in ``fields`` (e.g. question and answer), which
    are matched independently. A field shorter than ``window_words`` is matched as a single n-gram; fields that
    are null or have no words are ignored. Items with a null id are matched but omitted from ``item_ids``, and
    duplicate items are listed once. A document is contaminated if it has a match and its matches cover at least
    ``contaminated_percent`` of its words. Null or empty text is never flagged, and an empty benchmark flags
    nothing. Each row is evaluated on its own full text, regardless of id. Existing output columns are overwritten.

    In each Python worker, an automaton uses up to about 35 times the memory of its source text. If the
    benchmark fits in ``automaton_text_bytes``, the corpus is scanned once with no shuffle. Larger benchmarks
    are sharded without changing the result: each extra shard adds a pass that checkpoints only its matches.
    """
    text_col = F.explode(F.array(*fields)).alias("text")
    items = (
        benchmark.select(F.col("item_id").cast("string"), text_col)
        .dropna(subset="text")
        .distinct()
    )
    num_shards = ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / automaton_text_bytes
    )
    null_match_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in _MATCH_FIELDS.items()
    }

    def scan_with_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        )
        scanner = docs.sparkSession.sparkContext.broadcast(
            _ContaminationScanner(shard_items.toArrow(), window_words)
        )
        schema = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
        return annotate(
            df,
            lambda batch: scanner.value.scan(batch),
            schema,
            ["text", *_MATCH_FIELDS],
        )

    def find_shard_matches(shard: int) -> DataFrame:
        matches = scan_with_shard(
            docs.select("doc_id", "text").withColumns(null_match_cols), shard
        ).filter("n_hit > 0")
        return checkpoint_step(
            matches.select(row_digest.alias("row_digest"), *_MATCH_FIELDS).distinct(),
            "hits",
        )

    # Include the id in the digest so duplicate texts do not skew a single partition.
    row_digest = F.sha2(F.to_json(F.struct("doc_id", "text")), 256)
    annotated_docs = docs.withColumns(null_match_cols)
    if num_shards > 1:
        grouped_matches = reduce(
            DataFrame.union, map(find_shard_matches, range(1, num_shards))
        ).groupBy("row_digest")
        merged_matches = grouped_matches.agg(
            *[F.flatten(F.collect_list(name)).alias(name) for name in _MATCH_FIELDS]
        )
        annotated_docs = join_annotations(
            docs, merged_matches, {"row_digest": row_digest}
        )
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * F.col("n_words")
    )
    return scan_with_shard(annotated_docs, 0).withColumn(
        "contaminated", is_contaminated
    )


class _ContaminationScanner:
    """Aho-Corasick matcher for benchmark n-grams that maps each terminal state to the items containing its n-gram."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        ngram_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx = lengths_to_parent_indices(ngram_counts)
        ngram_lengths = np.minimum(words.counts, window_words)[item_idx]
        self._automaton = AhoCorasick(
            words.ids, concat_ranges(words.offsets[:-1], ngram_counts), ngram_lengths
        )
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].combine_chunks()
        self._ends, self._items = _distinct_pairs(self._automaton.ends, item_idx)

    def scan(self, batch: pa.RecordBatch) -> Columns:
        """Find matches in ``text`` and merge them with the ``hit_spans`` and ``item_ids`` from other shards."""
        words = Words(batch["text"], ALPHANUMERIC, lower=True)
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        first, last, end_states = self._automaton.occurrences(symbols)
        is_same_text = words.text_of[first] == words.text_of[last]
        first = first[is_same_text]
        last = last[is_same_text]
        end_states = end_states[is_same_text]

        prior_starts, prior_ends = words.bounds(batch["hit_spans"])
        hit_mask = interval_mask(
            np.append(first, prior_starts), np.append(last + 1, prior_ends), len(words)
        )
        new_ids = self._items_per_text(words.text_of[first], end_states, len(batch))
        prior_ids = batch["item_ids"].to_pylist()
        return {
            "n_words": words.counts,
            "n_hit": words.per_text(hit_mask),
            "hit_spans": words.spans(*words.stretches(hit_mask)),
            "item_ids": [
                sorted({*new, *(prior or ())} - {None})
                for new, prior in zip(new_ids, prior_ids, strict=True)
            ],
        }

    def _items_per_text(
        self, text_idx: np.ndarray, end_states: np.ndarray, num_texts: int
    ) -> list[list[str | None]]:
        text_idx, end_states = _distinct_pairs(text_idx, end_states)
        starts = self._ends.searchsorted(end_states)
        stops = self._ends.searchsorted(end_states, side="right")
        text_idx, item_idx = _distinct_pairs(
            text_idx.repeat(stops - starts),
            self._items[concat_ranges(starts, stops - starts)],
        )
        return make_list_array(
            self._item_ids.take(item_idx),
            text_idx.searchsorted(np.arange(num_texts + 1)),
        ).to_pylist()


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)
