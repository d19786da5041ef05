"""Detect license texts and notices in documents, tolerating minor rewording.

Winnowed template fingerprints form an inverted index. When enough of a template's fingerprints
occur in a document at roughly the same shift, a banded word-level alignment is run around that
shift. Partial matches of a license text that appear in order are chained, regardless of the text
between them. Case, punctuation, comment markers and line breaks are ignored.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millwatch.llm.alignment import (
    Alignment,
    align,
    chain_alignments,
    alignment_from_pairs,
)
from millwatch.llm.arrays import Ragged, find, concat_ranges, run_offsets
from millwatch.llm.corpus import prepare_for_udf, cache_per_worker
from millwatch.llm.license_texts import STANDARD_TEMPLATES
from millwatch.llm.words import (
    normalise_words,
    hash_strings,
    map_chunks,
    text_sizes,
    window_hashes,
    winnow,
    dictionary_encode_words,
)

MAX_TEMPLATE_CHARS = 16 << 20

# Short notices can differ by a single word, so a match may omit only their common words.
NOTICE_WORDS = 15
_COMMON_WORDS = (
    "licensed released distributed available under the a an license licence version v"
)
_LICENSE_WORDS = "license licensed"

_NGRAM_WORDS = 2
_MAX_SPAN = 8
_BAND_RADIUS = 24
_MIN_PART_VOTES = 3
_MIN_PART_WORDS = 6
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def _hash_normalised_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the hashes and original positions of each text's words containing a letter or digit."""
    words, codes = dictionary_encode_words(texts)
    normalised = normalise_words(words)
    is_nonempty = (text_sizes(normalised) > 0)[codes.values]
    filtered_codes, offsets = codes.where(is_nonempty)
    return Ragged(hash_strings(normalised)[filtered_codes], offsets), Ragged(
        codes.places[is_nonempty], offsets
    )


def _iter_partial_alignments(
    alignment: Alignment,
    template_words: np.ndarray,
    text_words: np.ndarray,
    shift: int,
    radius: int,
) -> Iterator[Alignment]:
    """Yield a band's best alignment, then alignments of the remaining template words in that band."""
    remaining = template_words.copy()
    while True:
        yield alignment_from_pairs(alignment.pairs)
        remaining[alignment.pairs[0][0] : alignment.pairs[-1][0] + 1] = 0
        if (
            alignment := align(remaining, text_words, shift, radius)
        ).matched < _MIN_PART_WORDS:
            return


class LicenseIndex:
    """Inverted fingerprint index over (license, template text) pairs."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self._licenses = [name for name, _ in templates]
        self._templates, _ = _hash_normalised_words(
            pa.array([text for _, text in templates], pa.string())
        )
        self._sizes = self._templates.lengths
        if min(self._sizes, default=0) < _NGRAM_WORDS:
            raise ValueError(
                f"Templates are needed, each of at least {_NGRAM_WORDS} words"
            )
        self._span = int(min(self._sizes.min() - _NGRAM_WORDS + 1, _MAX_SPAN))
        self._needed = min_coverage * self._sizes
        keyword_hashes, _ = _hash_normalised_words(
            pa.array([_COMMON_WORDS, _LICENSE_WORDS])
        )
        self._common, self._licensing = (
            set(keyword_hashes.row(row).tolist()) for row in range(2)
        )
        self._names = [
            (
                set(self._templates.row(row).tolist()) - self._common
                if size <= NOTICE_WORDS
                else set()
            )
            for row, size in enumerate(self._sizes)
        ]

        keys, self._template_of, self._place_of = self._fingerprints(self._templates)
        order = np.argsort(keys)
        self._keys = np.unique(keys)
        self._postings = Ragged(order, run_offsets(keys[order]))
        fingerprint_counts = np.bincount(self._template_of)
        self._votes = fingerprint_counts * min_coverage / 4

    def _fingerprints(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and position of each fingerprint."""
        ngrams = window_hashes(words, _NGRAM_WORDS)
        selected = winnow(ngrams, self._span)
        return ngrams.values[selected], ngrams.owners[selected], ngrams.places[selected]

    def _candidates(self, words: Ragged) -> list[tuple[int, int, int]]:
        """Return the (text, template, shift) candidates with enough fingerprint votes.

        For each text and template, shifts with at least `_MIN_PART_VOTES` votes pool their votes.
        """
        keys, text_ids, positions = self._fingerprints(words)
        key_idx = find(self._keys, keys)
        hits = np.flatnonzero(key_idx >= 0)
        postings = self._postings.take(key_idx[hits])
        hits = np.repeat(hits, postings.lengths)
        template_ids = self._template_of[postings.values]
        shifts = positions[hits] - self._place_of[postings.values]

        stride = words.lengths.max(initial=0) + self._sizes.max() + 2 * _BAND_RADIUS
        bins = (text_ids[hits] * len(self._sizes) + template_ids) * stride + shifts
        bins, first_idx, counts = np.unique(bins, return_index=True, return_counts=True)
        prefix_sums = np.concatenate([[0], np.cumsum(counts)])
        low, high = (
            np.searchsorted(bins, bins + sign * _BAND_RADIUS // 2) for sign in (-1, 1)
        )
        runs = run_offsets(text_ids[hits[first_idx]], template_ids[first_idx])
        is_partial = counts >= _MIN_PART_VOTES
        pooled_votes = is_partial * np.repeat(
            Ragged(is_partial * counts, runs).sums(), np.diff(runs)
        )
        votes = np.maximum(prefix_sums[high] - prefix_sums[low], pooled_votes)
        selected = np.flatnonzero(votes >= self._votes[template_ids[first_idx]])
        selected = first_idx[selected[np.argsort(-counts[selected], kind="stable")]]
        return list(
            zip(
                text_ids[hits[selected]],
                template_ids[selected],
                shifts[selected],
                strict=True,
            )
        )

    def _is_named(
        self, template_id: int, text_words: np.ndarray, alignment: Alignment
    ) -> bool:
        """Check that a partially matched notice has exactly the expected name, variant and version.

        A one-word name is ambiguous, so the notice prefix or the word "license" must also match.
        """
        template_words = self._templates.row(template_id).tolist()
        name_words = self._names[template_id]
        if not name_words or alignment.matched == len(template_words):
            return True
        position_map = dict(alignment.pairs)
        positions = [
            position_map.get(i)
            for i, word in enumerate(template_words)
            if word in name_words
        ]
        if (
            None in positions
            or set(text_words[positions[0] : positions[-1]].tolist())
            - name_words
            - self._common
        ):
            return False
        has_license_word = any(
            template_words[i] in self._licensing for i in position_map
        )
        return len(name_words) > 1 or has_license_word or {0, 1} <= position_map.keys()

    def _alignments(self, words: Ragged) -> dict[int, list[tuple[int, Alignment]]]:
        """Return (template, alignment) matches per text, skipping shifts an earlier match covers."""
        matches, covered, partials = {}, set(), {}
        for text_id, template_id, shift in self._candidates(words):
            if (text_id, template_id, shift) in covered:
                continue
            radius = int(min(self._sizes[template_id] // 2, _BAND_RADIUS))
            template_words = self._templates.row(template_id)
            text_words = words.row(text_id)
            window = text_words[
                max(shift - radius, 0) : shift + self._sizes[template_id] + radius
            ]
            if not self._names[template_id].issubset(window.tolist()):
                continue
            best = align(template_words, text_words, shift, radius)
            if not best.matched:
                continue
            best = alignment_from_pairs(best.pairs)
            if best.matched >= self._needed[template_id] and self._is_named(
                template_id, text_words, best
            ):
                matches.setdefault(text_id, []).append((template_id, best))
                covered.update(
                    (text_id, template_id, shift + delta)
                    for delta in range(-radius, radius + 1)
                )
            if self._sizes[template_id] > max(NOTICE_WORDS, best.matched):
                band_alignments = _iter_partial_alignments(
                    best, template_words, text_words, shift, radius
                )
                partials.setdefault((text_id, template_id), set()).update(
                    band_alignments
                )
        for (text_id, template_id), fragments in partials.items():
            for chained in set(chain_alignments(fragments)) - fragments:
                if chained.matched >= self._needed[template_id]:
                    matches.setdefault(text_id, []).append((template_id, chained))
        return matches

    def _report(
        self, text: str, positions: np.ndarray, alignments: list[tuple[int, Alignment]]
    ) -> list:
        """Build match records, resolving overlaps by score. Other matches may occupy long gaps."""
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        is_covered = np.zeros(len(positions), bool)
        matches = []
        for template_id, alignment in sorted(
            alignments, key=lambda item: (-item[1].score, item)
        ):
            matched_idx = np.array(alignment.pairs)[:, 1]
            gaps = np.diff(matched_idx, append=alignment.stop)
            covered_idx = concat_ranges(
                matched_idx, np.where(gaps > _BAND_RADIUS, 1, gaps)
            )
            if not is_covered[covered_idx].any():
                is_covered[covered_idx] = True
                start = spans[positions[alignment.start]][0]
                stop = spans[positions[alignment.stop - 1]][1]
                coverage = alignment.matched / self._sizes[template_id]
                matches.append((self._licenses[template_id], coverage, start, stop))
        return sorted(matches, key=lambda match: match[2])

    def scan(self, texts: pa.Array) -> pa.Array:
        words, positions = _hash_normalised_words(texts)
        matches = [[] for _ in range(len(texts))]
        for row, alignments in self._alignments(words).items():
            matches[row] = self._report(
                texts[row].as_py(), positions.row(row), alignments
            )
        return pa.array(matches, pa.list_(_MATCH_TYPE))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, the highest-coverage `license`, its `coverage` and all `matches` per row.

    Each match has a `license`, the fraction of template words matched (`coverage`), and a half-open
    span [`start`, `stop`) in zero-based code points. Ties go to the earlier match. A text with no
    matches, including a null or empty text, gets a null license and coverage 0. `templates` holds
    (license, text) pairs and is broadcast, so it is limited to `MAX_TEMPLATE_CHARS` characters.
    Rows are processed independently, regardless of their ids. Other columns are ignored.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("Too many templates for one scan; divide them among several")
    get_index = cache_per_worker(
        documents.sparkSession, LicenseIndex, list(templates), min_coverage
    )

    @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def detect_licenses(texts: pa.Array) -> pa.Array:
        return map_chunks(get_index().scan, texts)

    texts = prepare_for_udf(documents.select("doc_id", "text"))
    matches_df = texts.select(
        "doc_id", detect_licenses(F.make_valid_utf8("text")).alias("matches")
    )
    max_coverage_expr = "array_max(matches.coverage)"
    return matches_df.selectExpr(
        "doc_id",
        f"get(matches.license, int(array_position(matches.coverage, {max_coverage_expr})) - 1) AS license",
        f"coalesce({max_coverage_expr}, 0D) AS coverage",
        "matches",
    )
