"""An Aho-Corasick automaton over word IDs, using 16 bytes per state.

Overlapping windows share almost no prefixes, so their trie has a state for every word of every window.
Storing it in three flat arrays takes a sixth of the memory of a pointer-based, byte-level trie (Aho and
Corasick, "Efficient string matching: an aid to bibliographic search", 1975).
"""

import numpy as np

from martwright.llm.arrays import find_sorted_indices

_ROOT = 0
_LANE_SYMBOLS = 128


class AhoCorasick:
    """Matcher for the patterns ``symbols[start:start + length]``; ``ends`` holds each pattern's accepting state.

    States are numbered breadth-first. The edge into state ``s`` is entry ``s - 1`` of a sorted array of packed
    (parent, symbol) pairs, so each transition is a binary search. Identical patterns share an accepting state.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.ends = np.full(len(starts), _ROOT)
        levels = []
        first_states = [_ROOT + 1]
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            edges, edge_ids = np.unique(
                self.ends[active] << 32 | symbols[starts[active] + depth],
                return_inverse=True,
            )
            self.ends[active] = first_states[-1] + edge_ids
            levels.append(edges)
            first_states.append(first_states[-1] + len(edges))
        self._edges = np.concatenate([np.zeros(0, np.int64), *levels])
        self._first_states = np.array(first_states)

        # Each state has a failure link (longest proper suffix) and an output link (longest pattern ending there).
        self._failure, self._output = np.full((2, first_states[-1]), _ROOT, np.int32)
        self._output[self.ends] = self.ends
        for first_state, edges in zip(first_states[1:], levels[1:], strict=False):
            level = slice(first_state, first_state + len(edges))
            self._failure[level] = suffix_states = self._next(
                self._failure[edges >> 32], edges & 0xFFFFFFFF
            )
            self._output[level] = np.maximum(
                self._output[level], self._output[suffix_states]
            )

    def occurrences(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, inclusive end and accepting state. Out-of-vocabulary symbols may be -1."""
        end_pos = np.arange(len(symbols))
        states = self._states(symbols)
        matches = [np.zeros((2, 0), np.int64)]
        while (accepting := self._output[states] != _ROOT).any():
            end_pos = end_pos[accepting]
            states = self._output[states[accepting]]
            matches.append(np.stack([end_pos, states]))
            states = self._failure[states]
        end_pos, end_states = np.hstack(matches)
        return (
            end_pos - self._first_states.searchsorted(end_states, side="right") + 1,
            end_pos,
            end_states,
        )

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the automaton state after each symbol.

        A state depends only on a trailing window as long as the longest pattern. The input is therefore
        split into lanes that overlap by that length, and each step is vectorized across all lanes.
        """
        overlap = len(self._first_states) - 1
        lane_starts = np.arange(0, len(symbols), _LANE_SYMBOLS)
        padded = np.pad(
            symbols, (overlap, -len(symbols) % _LANE_SYMBOLS), constant_values=-1
        )
        states_by_step = [np.full(len(lane_starts), _ROOT)]
        for step in range(overlap + _LANE_SYMBOLS):
            states_by_step.append(
                self._next(states_by_step[-1], padded[lane_starts + step])
            )
        return np.stack(states_by_step[-_LANE_SYMBOLS:], axis=1).ravel()[: len(symbols)]

    def _next(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches or the root has no match."""
        next_states = np.full(len(states), _ROOT)
        pending = np.flatnonzero(symbols >= 0)
        states = states[pending]
        while len(pending):
            next_states[pending] = child = (
                find_sorted_indices(
                    self._edges, states.astype(np.int64) << 32 | symbols[pending]
                )
                + 1
            )
            needs_fallback = (child == _ROOT) & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states
