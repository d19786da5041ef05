"""Banded Smith-Waterman local alignment of two sequences."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment in which `matched` pattern elements were found in `text[start:stop]`.

    `pairs` holds the (pattern index, text index) of each match.
    """

    score: int
    matched: int
    start: int
    stop: int
    pairs: tuple[tuple[int, int], ...]


def align(
    pattern: np.ndarray, text: np.ndarray, diagonal: int, band_radius: int
) -> Alignment:
    """Return the best alignment mapping each pattern index i within `band_radius` of i + `diagonal`."""
    band = np.arange(2 * band_radius + 1)
    text_indices = np.arange(len(pattern))[:, None] + band + diagonal - band_radius
    is_match = (text.take(text_indices, mode="clip") == pattern[:, None]) & (
        text_indices >= 0
    )
    is_match &= text_indices < len(text)
    match_scores = np.where(is_match, MATCH, MISMATCH)

    # Pad the score matrix with a row of zeros above the band and a column of zeros to its right.
    scores = np.zeros((len(pattern) + 1, len(band) + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        candidate_scores = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(candidate_scores - GAP * band) + GAP * band
        )

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    pairs = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((int(row), int(text_indices[row, column])))
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    start, stop = (pairs[-1][1], pairs[0][1] + 1) if pairs else (0, 0)
    return Alignment(int(scores.max()), len(pairs), start, stop, tuple(reversed(pairs)))


def alignment_from_pairs(pairs: tuple[tuple[int, int], ...]) -> Alignment:
    """Build an alignment from index pairs, with one gap penalty per text insertion of any length."""
    steps = ((i - prev_i, j - prev_j) for (prev_i, prev_j), (i, j) in pairwise(pairs))
    gaps = sum(
        pattern_step - 1 + (text_step > pattern_step)
        for pattern_step, text_step in steps
    )
    score = MATCH * len(pairs) + GAP * gaps
    return Alignment(score, len(pairs), pairs[0][1], pairs[-1][1] + 1, pairs)


def chain_alignments(segments: Iterable[Alignment]) -> list[Alignment]:
    """Return the best chain ending at each `alignment_from_pairs` result for one pattern and text.

    A chain advances in both sequences, so elements shared by two segments count once. Ties go to
    the chain that starts last.
    """
    chains = []
    for segment in sorted(segments, key=lambda segment: (segment.stop, segment)):
        extended = [
            _merge_alignments(head, segment)
            for head in chains
            if head.pairs[-1][0] < segment.pairs[-1][0]
        ]
        chains.append(
            max([segment, *extended], key=lambda chain: (chain.score, chain.start))
        )
    return chains


def _merge_alignments(head: Alignment, tail: Alignment) -> Alignment:
    new_pairs = tuple(
        pair
        for pair in tail.pairs
        if pair[0] > head.pairs[-1][0] and pair[1] >= head.stop
    )
    return alignment_from_pairs(head.pairs + new_pairs) if new_pairs else tail
