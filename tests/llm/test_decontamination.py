"""Test benchmark contamination detection against brute-force n-gram matching. All questions are synthetic."""

import pytest
from pyspark.sql import functions as F

from martwright.llm.decontamination import mark_contamination
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, alphanumeric, make_random_text, word_ngrams

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = alphanumeric(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(len(alphanumeric(item_text)), 13)
        item_ngrams = set(word_ngrams(alphanumeric(item_text), ngram_size)) - {()}
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                hits.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hits),
        tuple(sorted(map(str, matched_ids - {None}))),
        0 < len(words) <= 20 * len(hits),
    )


@pytest.mark.parametrize(
    "automaton_text_bytes", [10**6, 150], ids=["one pass", "several"]
)
def test_hits_match_brute_force(documents, frame, automaton_text_bytes):
    long_item = make_random_text(30, seed=1)
    items = [
        (10, long_item),
        (9, long_item[20:]),
        (10, long_item),
        (3, "W1, w0 - w1!"),
        (4, make_random_text(40, 2, vocabulary=2)),
    ]
    items += [(None, "one"), (5, None), (6, " ?! "), (7, "straße ǅ")]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.upper().replace(" ", ",\n"),
        f"x{long_item}",
        "w1 w0",
        "w1",
        f"{make_random_text(50_000, 3)} {long_item}",
    ]
    texts += [" ".join(long_item.split()[:size]) for size in (12, 13)] + [
        make_random_text(60, seed, 2) for seed in range(40)
    ]
    marked = mark_contamination(
        documents(texts),
        frame(items, ITEM_SCHEMA),
        automaton_text_bytes=automaton_text_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in marked.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_hit_spans_locate_questions_and_answers_in_original_text(documents, frame):
    benchmark = frame(
        [("q1", "Which moon is largest?", "Ganymede")],
        "item_id string, question string, answer string",
    )
    docs = documents(["😀 Größe: WHICH moon -- is\nlargest?! Not Io but “x” Ganymede."])
    row = mark_contamination(docs, benchmark, fields=["question", "answer"]).first()
    assert [row.text[span.start : span.end] for span in row.hit_spans] == [
        "WHICH moon -- is\nlargest",
        "Ganymede",
    ]


def test_flags_exactly_five_percent_overlap_and_preserves_duplicates_and_columns(
    documents, frame
):
    docs = documents(
        [(None, "needle " + "hay " * 19)] * 2 + [(1, "needle " + "hay " * 20)]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("item_id", "item_ids", "n_hit")}
    )
    marked = mark_contamination(docs, frame([(1, "needle")], ITEM_SCHEMA))
    expected = [(None, "mine", True), (None, "mine", True), (1, "mine", False)]
    assert_same_rows(
        marked.select("doc_id", "item_id", "contaminated").collect(), expected
    )
    assert (
        get_physical_plan(marked.filter("contaminated")).count("ArrowEvalPython") == 1
    )


def test_multi_pass_scan_distinguishes_rows_with_duplicate_or_null_ids(
    documents, frame
):
    items = [(item_id, f"needle{item_id}") for item_id in range(12)]
    all_items = " ".join(text for _, text in items)
    rows = [
        (1, all_items),
        (1, all_items),
        (1, "hay " * 12),
        (None, all_items),
        (None, f"hay {all_items}"),
        (None, None),
    ]
    docs = documents(rows).withColumn("row_digest", F.lit("mine"))
    marked = mark_contamination(
        docs, frame(items, ITEM_SCHEMA), automaton_text_bytes=30
    ).filter("row_digest = 'mine'")
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in marked.collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )


def test_handles_empty_inputs(documents, frame):
    assert (
        mark_contamination(documents([]), frame([(1, "a")], ITEM_SCHEMA)).collect()
        == []
    )
    assert (
        not mark_contamination(documents(["a"]), frame([], ITEM_SCHEMA))
        .first()
        .contaminated
    )
