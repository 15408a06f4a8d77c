"""Test the Aho-Corasick automaton against a brute-force pattern search."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martwright.llm.aho_corasick import AhoCorasick
from martwright.llm.arrays import lengths_to_offsets

PATTERNS = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8)


@settings(deadline=None, database=None)
@given(PATTERNS, st.lists(st.integers(-1, 3), max_size=40), st.integers(1, 12))
@example([[0], [0, 0], [0, 0], [1, 0, 0, 1], [0, 0, 0, 0, 0, 0]], [0] * 30 + [1], 12)
def test_finds_each_occurrence_once(patterns, segment, repeats):
    text = segment * repeats
    lengths = np.array(list(map(len, patterns)), np.int64)
    automaton = AhoCorasick(
        np.array(sum(patterns, []), np.int32), lengths_to_offsets(lengths)[:-1], lengths
    )
    expected = {
        (start, start + len(pattern) - 1, end_state)
        for pattern, end_state in zip(patterns, automaton.ends)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.occurrences(np.array(text, np.int32)))) == sorted(
        expected
    )
    assert len(set(automaton.ends)) == len(set(map(tuple, patterns)))
