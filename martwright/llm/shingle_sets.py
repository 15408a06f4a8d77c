"""Word shingling and the set partitioning scheme used by the Jaccard similarity join.

Set sizes are grouped into bands, and each band hashes shingles into its own number of segments.
A set is partitioned for its own band, where it is indexed, and for the band below if that could contain
a match. A shingle is represented by its 64-bit hash. A subset's key is the sum of its shingles plus a
per-segment constant, so subtracting a shingle gives the key of the subset without it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    make_list_array,
    mix_hash64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from martwright.llm.words import Words

# Segments per allowed shingle difference. A ratio above 1 lets a set skip its most frequent subsets.
_SEGMENTS_PER_DIFFERENCE = 1.15
_MIN_BAND_RATIO = 1.5


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two texts' shingle sets must be at least ``percent`` / 100.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text yields
    one shingle; a text that is null or has no words yields none and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be above 0 and at most 100"
            )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = Words(texts, lower=True)
        # Zero-pad each text so that a short text forms a full shingle without reading into the next text.
        starts = words.offsets + np.arange(len(words.offsets)) * (
            self.shingle_words - 1
        )
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = ngram_hashes(padded_hashes, self.shingle_words).view(np.int64)[
            concat_ranges(starts[:-1], counts)
        ]
        for text_shingles in np.split(shingles, np.cumsum(counts)):
            text_shingles.sort()
        distinct_mask = run_start_mask(lengths_to_parent_indices(counts), shingles)
        return make_list_array(
            shingles[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, lengths_to_offsets(counts))),
        )

    def holds(self, intersection_size: int, size: int, other_size: int) -> bool:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


class Partition:
    """A batch of shingle sets, hash-partitioned into subsets.

    A division is the partitioning of one set for one size band. The per-division arrays are ``owner`` (the
    set's index), ``indexed`` (whether the band is the set's own) and ``segments`` (the segment count).
    The per-subset arrays are ``division``, ``segment`` and ``key``.
    """

    def __init__(self, shingle_sets: pa.ListArray, percent: int):
        offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
        sizes = np.diff(offsets)
        upper_bounds = _band_upper_bounds(percent)
        own_band = upper_bounds.searchsorted(sizes)
        min_band = upper_bounds.searchsorted(-(-sizes * percent // 100))
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(min_band < own_band)
        self.owner = np.append(non_empty, cross_band)
        band = np.append(own_band[non_empty], min_band[cross_band])
        self.indexed = band == own_band[self.owner]
        self._percent, self._size = percent, sizes[self.owner]
        self._smaller_size = np.minimum(self._size, upper_bounds[band])
        self.segments = (
            _SEGMENTS_PER_DIFFERENCE * ((100 - percent) * upper_bounds[band] // percent)
        ).astype(np.int64) + 2

        self.division = lengths_to_parent_indices(self.segments)
        self.segment = concat_ranges(np.zeros_like(band), self.segments)
        self.key = mix_hash64(band[self.division] << 32 | self.segment).view(np.int64)
        self._shingles = shingle_sets.values.to_numpy()[
            concat_ranges(offsets[self.owner], self._size)
        ]
        segment_ids = (self._shingles & 0xFFFFFFFF) * self.segments.repeat(
            self._size
        ) >> 32
        self._subset_of = (
            lengths_to_offsets(self.segments)[:-1].repeat(self._size) + segment_ids
        )
        np.add.at(self.key, self._subset_of, self._shingles)

    def differences(self) -> np.ndarray:
        """Return each division's maximum symmetric difference from a match, given the smaller set is in the band."""
        return (100 - self._percent) * self._smaller_size // self._percent

    def differences_from_smaller(self) -> np.ndarray:
        """Return the ``differences`` bound restricted to matches no larger than the set itself."""
        combined_size_bound = (
            (100 - self._percent)
            * (self._size + self._smaller_size)
            // (100 + self._percent)
        )
        return np.minimum(combined_size_bound, self.differences())

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 1-deletion neighbourhoods: each shingle's subset index and that subset's key without it."""
        return self._subset_of, self.key[self._subset_of] - self._shingles


def _band_upper_bounds(percent: int) -> np.ndarray:
    """Return each band's maximum set size. Bands are wide enough that matching sets are at most one band apart."""
    upper_bounds = [1]
    while upper_bounds[-1] < 2**31:
        upper_bounds.append(
            int((upper_bounds[-1] + 1) * max(_MIN_BAND_RATIO, 100 / percent))
        )
    return np.array(upper_bounds)
