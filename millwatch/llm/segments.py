"""Signature generation for an exact Jaccard join, based on partitioning the shingle universe.

Follows Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Similar sets differ in at most H shingles. Split both into the same segments and allocate H + 1
units, at most two per segment. By the pigeonhole principle some segment has fewer differences than
units: with one unit the two subsets are equal, and with two they are at most one deletion apart.

Band b covers set sizes in [2^b, 2^(b+1)) and has its own number of segments. A pair is matched in
the band of the smaller set, which is the probe side. Each set is therefore assigned to its primary
band (the one covering its size) and to every lower band that could contain a match.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwatch.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges
from millwatch.llm.words import window_hashes, word_hashes

# Use more segments than units so that allocation can skip segments containing common passages.
_SEGMENTS_PER_UNIT = 1.35
_EXTRA_SEGMENTS = 8

# The empty subset matches unrelated sets, so probe it only as a last resort.
_EMPTY_PENALTY = 2.0**50


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing."""
    words = word_hashes(pc.ascii_lower(texts))
    shingles = window_hashes(words, width)
    is_short = (words.lengths > 0) & (words.lengths < width)
    short_texts = words.take(np.flatnonzero(is_short))
    short_hashes = mix64(
        Ragged(
            mix64(short_texts.values + mix64(short_texts.places)), short_texts.offsets
        ).sums()
    )
    values = np.insert(shingles.values, shingles.offsets[:-1][is_short], short_hashes)
    offsets = lengths_to_offsets(shingles.lengths + is_short)

    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    return Ragged(values, offsets).where(is_first_occurrence[:-1])


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1


class BandAssignments:
    """Sorted sets, partitioned into the segments of each band they are assigned to.

    For each (set, band) assignment, or "visit": `owner` is the set index, `depth` is the distance
    below the set's primary band, and `units` is H + 1.
    """

    def __init__(self, sets: Ragged, percent: int):
        primary_band = _size_band(sets.lengths)
        n_bands = primary_band - _size_band(-(-sets.lengths * percent // 100)) + 1
        self.owner = np.repeat(np.arange(len(n_bands)), n_bands)
        self.depth = concat_ranges(0, n_bands)
        self.band = primary_band[self.owner] - self.depth

        size = sets.lengths[self.owner]
        max_match_size = (2 << self.band) - 1
        max_diff_primary = size * (100 - percent) // percent
        max_diff_lower = (size + max_match_size) * (100 - percent) // (100 + percent)
        self.units = np.where(self.depth == 0, max_diff_primary, max_diff_lower) + 1

        max_units = max_match_size * (100 - percent) / percent
        n_segments = (max_units * _SEGMENTS_PER_UNIT).astype(np.int64) + _EXTRA_SEGMENTS
        self._slots = lengths_to_offsets(n_segments)
        self.visit_of_segment = np.repeat(np.arange(len(n_segments)), n_segments)

        # The segment index is monotonic in the hash, so a sorted set is already grouped by segment.
        shingles = sets.take(self.owner).values
        segment_idx = (shingles >> np.uint64(32)).view(np.int64) * np.repeat(
            n_segments, size
        ) >> 32
        segment_sizes = np.bincount(
            segment_idx + np.repeat(self._slots[:-1], size), minlength=self._slots[-1]
        )
        self.segments = Ragged(shingles, lengths_to_offsets(segment_sizes))
        segment_ids = concat_ranges(self.band << 40, n_segments)
        self._sums = self.segments.sums() + mix64(segment_ids)

    def per_visit(self, segment_values: np.ndarray) -> np.ndarray:
        return Ragged(segment_values, self._slots).sums()

    def subsets(self) -> np.ndarray:
        """Return the signature of each segment."""
        return mix64(self._sums)

    def deletions(self) -> np.ndarray:
        """For each shingle, return the signature of its segment with that shingle removed."""
        return mix64(
            np.repeat(self._sums, self.segments.lengths) - self.segments.values
        )

    def needs_empty_subsets(self) -> np.ndarray:
        """Flag sets whose shingles occupy too few segments to avoid probing empty subsets."""
        nonempty_units = self.per_visit(np.minimum(self.segments.lengths, 2))
        return (nonempty_units < self.units)[self.depth == 0]

    def allocate(
        self, subset_costs: np.ndarray, deletion_costs: np.ndarray
    ) -> np.ndarray:
        """Allocate 0, 1 or 2 units per segment, choosing the cheapest in each set's primary band.

        A cost is the length of a signature's inverted list. A segment's first unit probes its
        subset, and the second probes its deletions.
        """
        segment_sizes = self.segments.lengths
        first_cost = np.where(segment_sizes > 0, subset_costs, _EMPTY_PENALTY)
        deletion_totals = Ragged(deletion_costs, self.segments.offsets).sums()
        second_cost = np.maximum(
            np.where(segment_sizes > 1, deletion_totals, _EMPTY_PENALTY), first_cost + 1
        )
        costs = np.stack([first_cost, second_cost], axis=1).reshape(-1)
        cost_order = np.lexsort((costs, np.repeat(self.visit_of_segment, 2)))
        selected = cost_order[
            concat_ranges(2 * self._slots[:-1], self.units * (self.depth == 0))
        ]
        return np.bincount(selected // 2, minlength=len(segment_sizes))
