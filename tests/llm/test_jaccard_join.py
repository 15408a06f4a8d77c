"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martwright.llm.jaccard_join import (
    JaccardJoin,
    near_duplicate_groups,
    with_shingle_counts,
)
from martwright.llm.shingle_sets import Similarity
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    blank_separated,
    apply_random_edits,
    make_random_text,
    word_ngrams,
)


def shingles(text: str | None, ngram_size: int) -> frozenset:
    words = blank_separated(text, lower=True)
    return frozenset(word_ngrams(words, min(ngram_size, len(words))) if words else ())


def brute_force_similar_pairs(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    sets = [
        (i, ngrams)
        for i, text in enumerate(texts)
        if (ngrams := shingles(text, similarity.shingle_words))
    ]
    return [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sets, 2)
        if 100 * len(set_a & set_b) >= similarity.percent * len(set_a | set_b)
    ]


def corpus() -> list[str | None]:
    """Build a corpus with pairs on both sides of the similarity threshold and of every size band boundary.

    It also includes a large cluster of incrementally edited near-duplicates and texts from a two-word vocabulary.
    """
    rng = random.Random(3)
    words = make_random_text(150, seed=0).split()
    texts = [
        " ".join(words[:size])
        for size in (*range(1, 30), 34, 40, 47, 56, 66, 80, 93, 109, 130, 150)
    ]
    for size in range(10, 130, 3):
        texts += [
            apply_random_edits(make_random_text(size, seed=size), edits, rng)
            for edits in (0, 1, size // 40 + 1)
        ]
    variants = [make_random_text(90, seed=1)]
    for _ in range(110):
        variants.append(apply_random_edits(rng.choice(variants), rng.randrange(4), rng))
    texts += variants + [
        make_random_text(rng.randrange(4, 30), seed, vocabulary=2) for seed in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Ä", "ä"]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("hot_fingerprints")
@pytest.mark.parametrize("similarity", [Similarity(4, 85), Similarity(1, 50)], ids=str)
def test_finds_each_similar_pair_of_distinct_sets_once(documents, similarity):
    join = JaccardJoin(documents(corpus()), similarity, block_shingles=1_500)
    pairs = brute_force_similar_pairs(corpus(), similarity)
    canonical_ids = {b: a for a, b, jaccard in reversed(pairs) if jaccard == 1}
    assert {
        doc_id: min_id
        for doc_id, min_id in join.membership().collect()
        if doc_id != min_id
    } == canonical_ids
    assert_same_rows(
        join.links().collect(),
        [pair for pair in pairs if canonical_ids.keys().isdisjoint(pair[:2])],
    )


def test_components_match_brute_force_when_clusters_span_many_tiles(documents):
    texts, component_ids = corpus(), {doc_id: doc_id for doc_id in range(len(corpus()))}
    for a, b, _ in brute_force_similar_pairs(texts, Similarity()):
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_ids.items()
        }
    groups = near_duplicate_groups(documents(texts), block_shingles=1_000)
    assert {row.doc_id: row.component_id for row in groups.collect()} == component_ids


def test_counts_distinct_shingles(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "A b c d a B c d",
        make_random_text(100_000, seed=1),
    ]
    rows = (
        with_shingle_counts(documents(texts), Similarity(4, 85))
        .sort("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in rows] == [
        len(shingles(text, 4)) for text in texts
    ]


def test_handles_exact_threshold_edge_case_ids_long_texts_and_conflicting_columns(
    documents,
):
    words = [f"w{i}" for i in range(40)]
    long_text = make_random_text(40_000, seed=1)
    threshold_rows = [
        (1, " ".join(words[:23])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[4:23])),
    ]
    edge_case_rows = [
        (None, long_text),
        (2**63 - 1, long_text),
        (-(2**63), f"{long_text} more"),
        (5, "x"),
        (5, "x"),
        (5, "y"),
        (6, "y"),
    ]
    conflicting_cols = {
        name: F.lit("mine") for name in ("size", "set_id", "found", "component_id")
    }
    groups = near_duplicate_groups(
        documents(threshold_rows + edge_case_rows).withColumns(conflicting_cols),
        Similarity(4, 85),
    )
    assert_same_rows(
        groups.filter("size = 'mine' AND found = 'mine'")
        .select("doc_id", "component_id")
        .collect(),
        [
            (1, 1),
            (2, 1),
            (3, 3),
            (None, None),
            (2**63 - 1, -(2**63)),
            (-(2**63), -(2**63)),
            *[(5, 5)] * 3,
            (6, 5),
        ],
    )


def test_handles_empty_input(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        Similarity(percent=0)
