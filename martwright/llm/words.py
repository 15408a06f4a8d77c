"""Tokenize a batch of texts on their UTF-8 bytes without creating a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import (
    bytes_to_strings,
    make_list_array,
    lengths_to_parent_indices,
    strings_to_bytes,
    make_struct_array,
    segment_sums,
)


def _byte_flags(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Word-byte lookup tables. Both exclude ASCII whitespace; ALPHANUMERIC also excludes ASCII controls and punctuation.
NON_BLANK = _byte_flags(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_flags(rb"[0-9A-Za-z\x80-\xFF]")

SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)


class Words:
    """The words in ``texts``, indexed consecutively across the batch. ``lower`` lowercases A-Z only.

    Text ``t`` has ``counts[t]`` words starting at ``offsets[t]``. Word ``w`` belongs to text ``text_of[w]``
    and its string value is ``vocabulary[ids[w]]``.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_BLANK, lower: bool = False
    ):
        # Append a newline to each text so that words do not merge across text boundaries.
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.byte_offsets = strings_to_bytes(terminated)
        data = data.tobytes().lower() if lower else data.tobytes()
        self.data = np.frombuffer(data, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.text_of = lengths_to_parent_indices(self.counts)
        encoded = self._between(boundaries).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.ids)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        return string_hashes(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        end_text_indices = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_indices)] == end_text_indices)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return one space-separated string for each sequence of word ``positions``."""
        word_lists = make_list_array(
            self.vocabulary.take(self.ids[positions]).cast(pa.binary()), offsets
        )
        return pc.binary_join(word_lists, b" ").view(pa.string())

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run selected by ``mask`` within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = (
            mask[1:] & mask[:-1] & (self.text_of[1:] == self.text_of[:-1])
        )
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray, **extra_fields: pa.Array
    ) -> pa.ListArray:
        """Convert the sorted, inclusive word ranges ``first`` to ``last`` into a ``SPANS_TYPE`` list per text.

        Word indices are zero-based, and ``text[start:end]`` slices the span from the original text by code point.
        """
        text_indices = self.text_of[first]
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        start, end, text_start = (
            position - np.searchsorted(continuation_offsets, position)
            for position in (
                self.starts[first],
                self.ends[last],
                self.byte_offsets[text_indices],
            )
        )
        flat_spans = make_struct_array(
            first_word=first - self.offsets[text_indices],
            n_words=last - first + 1,
            start=start - text_start,
            end=end - text_start,
            **extra_fields,
        )
        return make_list_array(flat_spans, np.searchsorted(first, self.offsets))

    def bounds(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the output of :meth:`spans` back to start and exclusive end word indices."""
        flat_spans = spans.flatten()
        text_indices = lengths_to_parent_indices(
            pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        first = self.offsets[text_indices] + flat_spans.field("first_word").to_numpy()
        return first, first + flat_spans.field("n_words").to_numpy()

    def texts_without(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the texts with the given runs (see :meth:`stretches`) and their trailing separators removed."""
        line_breaks = self.byte_offsets[1:] - 1
        run_ends = np.minimum(
            np.append(self.starts, len(self.data))[last + 1],
            line_breaks[self.text_of[last]],
        )
        boundaries = np.sort(
            np.concatenate(
                [self.byte_offsets[:-1], self.starts[first], run_ends, line_breaks]
            )
        )
        slices = self._between(boundaries).cast(pa.binary())
        slice_offsets = first.searchsorted(self.offsets) + np.arange(len(self.offsets))
        return pc.binary_join(make_list_array(slices, slice_offsets), b"").view(
            pa.string()
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word counts or flags for each text."""
        return segment_sums(values, self.offsets)

    def _between(self, boundaries: np.ndarray) -> pa.Array:
        """Slice ``data`` at the alternating start and end offsets in ``boundaries``."""
        return bytes_to_strings(self.data, np.append(0, boundaries)).take(
            np.arange(1, len(boundaries), 2)
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )
