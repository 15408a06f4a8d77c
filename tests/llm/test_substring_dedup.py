"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.fm_index import FMIndex
from martwright.llm.substring_dedup import deduplicate_substrings
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    blank_separated,
    apply_random_edits,
    make_random_text,
    word_ngrams,
)


def sequences(alphabet: str) -> st.SearchStrategy:
    return st.lists(
        st.tuples(st.integers(-2, 4), st.text(alphabet, max_size=40)),
        min_size=1,
        max_size=8,
    )


def as_arrays(rows: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sources, texts = zip(*rows)
    return (
        np.array(list(map(int, "".join(texts))), np.int32),
        lengths_to_offsets(list(map(len, texts))),
        np.array(sources),
    )


@settings(deadline=None, max_examples=150)
@given(sequences("013"), sequences("001239"))
def test_matching_statistics_return_longest_matches_in_earlier_sources(
    indexed, unindexed
):
    def find_longest_match_length(suffix: str, query_source: int) -> int:
        earlier_texts = [text for source, text in indexed if source < query_source]
        return max(
            n
            for n in range(len(suffix) + 1)
            if not n or any(suffix[:n] in text for text in earlier_texts)
        )

    queries = indexed + unindexed
    expected = [
        find_longest_match_length(text[start:], source)
        for source, text in queries
        for start in range(len(text))
    ]
    assert (
        FMIndex(*as_arrays(indexed)).matching_statistics(*as_arrays(queries)).tolist()
        == expected
    )


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_ngram.update(
            dict.fromkeys(word_ngrams(blank_separated(text), width), doc_id)
        )
    results = []
    for doc_id, text in rows:
        words = blank_separated(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, width))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        kept_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_words))
    return results


def assert_matches_brute_force(
    documents, rows: list[tuple], width: int = 13, **options
) -> None:
    results = deduplicate_substrings(documents(rows), width, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(blank_separated(row.kept_text)))
        for row in results
    ]
    assert_same_rows(actual, brute_force_dedup(rows, width))


def corpus() -> list[tuple]:
    """Build near-duplicates, texts sharing a line (a third of all), quotes of many lengths and low-vocabulary texts."""
    rng = random.Random(1)
    source = make_random_text(400, seed=1)
    shared_line = make_random_text(10, seed=2)
    texts = [apply_random_edits(source, rng.randrange(6), rng) for _ in range(30)]
    texts += [
        f"{make_random_text(rng.randrange(9), seed, 2)} {shared_line}\n{make_random_text(20, -seed, 3)}"
        for seed in range(50)
    ]
    texts += [
        " ".join(
            [
                make_random_text(5, 100 + size),
                *source.split()[3 * size : 4 * size],
                "end",
            ]
        )
        for size in range(8, 40)
    ]
    texts += [make_random_text(200, seed, vocabulary=2) for seed in range(20)] + [
        "la " * 13,
        "la " * 12,
        "la " * 40_000,
    ]
    return list(
        zip(
            rng.sample(range(-100, 100), len(texts) + len(EDGE_CASE_TEXTS)),
            texts + EDGE_CASE_TEXTS,
        )
    )


def test_dedup_matches_brute_force(documents):
    assert_matches_brute_force(documents, corpus())


@pytest.mark.usefixtures("as_if_large", "hot_fingerprints")
@pytest.mark.parametrize("width", [13, 2])
def test_dedup_matches_brute_force_with_hot_keys_and_many_shards(documents, width):
    assert_matches_brute_force(documents, corpus(), width, shard_words=2_000)


def test_handles_duplicate_ids_null_ids_and_long_text(documents):
    short_text = make_random_text(30, seed=1)
    medium_text = make_random_text(90, seed=2)
    long_text = make_random_text(60_000, seed=3)
    rows = [
        (1, short_text),
        (1, short_text),
        (1, medium_text),
        (2, medium_text),
        (2, short_text[:100]),
        (2, medium_text),
        (None, short_text),
        (-(2**63), None),
    ]
    assert_matches_brute_force(
        documents,
        [
            *rows,
            (2**63 - 1, f"new {long_text} {short_text}"),
            (7, long_text),
            (None, long_text[:900]),
        ],
    )


def test_preserves_remaining_text_and_other_columns(documents):
    docs = documents(["a b c", " Ünï\t a  b\nc \n stays,\n\n as is ", None, "A b c"])
    colliding_columns = {
        name: F.lit("mine")
        for name in ("text_hash", "found", "result", "N_WORDS", "removed_spans")
    }
    first, second, null_row, other_case = (
        deduplicate_substrings(docs.withColumns(colliding_columns), 3)
        .sort("doc_id")
        .collect()
    )
    assert second.kept_text == " Ünï\t stays,\n\n as is "
    assert [tuple(span) for span in second.removed_spans] == [(1, 3, 6, 12)]
    assert (first.kept_text, null_row.kept_text, other_case.kept_text) == (
        "a b c",
        None,
        "A b c",
    )
    assert (second.text_hash, second.found, second.result, second.n_words) == (
        "mine",
        "mine",
        "mine",
        7,
    )


def test_handles_empty_input(documents):
    assert deduplicate_substrings(documents([])).collect() == []
