"""Tests that batch word tokenization matches tokenizing each text individually."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import chunk_by_weight
from martwright.llm.words import ALPHANUMERIC, Words
from tests.llm.texts import alphanumeric, blank_separated

BATCHES = st.lists(
    st.none() | st.text("aZé😀 \n\t.\x00\u00a0", max_size=12), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    return [
        flat_words[offset : offset + count]
        for offset, count in zip(words.offsets, words.counts)
    ]


@settings(deadline=None)
@given(BATCHES)
def test_words_do_not_cross_text_boundaries(texts):
    batch = pa.array(["left out", *texts], pa.string())[1:]
    assert to_word_lists(Words(batch)) == list(map(blank_separated, texts))
    assert to_word_lists(Words(batch, ALPHANUMERIC, lower=True)) == list(
        map(alphanumeric, texts)
    )


@settings(deadline=None)
@given(BATCHES, st.randoms())
def test_spans_cover_flagged_words_and_removal_preserves_unflagged_words(texts, rng):
    words = Words(pa.array(texts, pa.string()))
    mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    flagged_ranges = words.stretches(mask)
    flags = iter(mask)
    for text, spans, remaining_text in zip(
        texts,
        words.spans(*flagged_ranges).to_pylist(),
        words.texts_without(*flagged_ranges),
    ):
        word_flags = [(word, next(flags)) for word in blank_separated(text)]
        span_words = [
            word
            for span in spans
            for word in blank_separated(text[span["start"] : span["end"]])
        ]
        assert span_words == [word for word, is_flagged in word_flags if is_flagged]
        assert blank_separated(remaining_text.as_py()) == [
            word for word, is_flagged in word_flags if not is_flagged
        ]


def test_chunks_cover_every_row_once_regardless_of_weight():
    assert list(chunk_by_weight(np.array([4, 4, 4, 100, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(chunk_by_weight(np.array([], int), 10)) == []
