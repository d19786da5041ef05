"""Detect benchmark contamination, including copies with different numbers, names or units.

Word windows (n-grams) from benchmark items and documents are hashed as described in `templates`
and joined on the hash. Matches at the same offset form an alignment, which binds each slot in the
item to a value in the document. A reparameterised question has consistent bindings: each value has
one replacement, and distinct names stay distinct. Only consistent alignments count as matches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from millwatch.llm.corpus import prepare_for_udf
from millwatch.llm.templates import FIXED, NAME, CanonicalWords
from millwatch.llm.words import rechunk_batches
from millwatch.operators.frames import aggregate, broadcast_if_small, derive
from millwatch.storage.scratch import Stage, materialize, staging_area

# Size, in 64-bit words, of the Bloom filter that prunes most corpus windows before the join. The
# size is fixed: a very large benchmark only increases the false positive rate.
_BLOOM_FILTER_WORDS = 2**19

_WINDOW_SCHEMA = (
    "id bigint, pattern bigint, n_words bigint, key bigint, verbatim boolean, place bigint, "
    "words array<bigint>, kinds array<tinyint>"
)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    bitmask_expr = (
        "shiftleft(1L, int(key >> 32 & 63)) | shiftleft(1L, int(key >> 38 & 63))"
    )
    bitmasks = aggregate(
        windows, [f"key & {_BLOOM_FILTER_WORDS - 1}"], bits=f"bit_or({bitmask_expr})"
    )
    indices, bits = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bloom = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom[indices] = bits
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = bloom[keys & _BLOOM_FILTER_WORDS - 1]
    return (bits >> (keys >> 32 & 63) & bits >> (keys >> 38 & 63) & 1) == 1


def _build_window_rows(
    ids: pa.Array, texts: CanonicalWords, window_groups: list[tuple]
) -> pa.RecordBatch:
    """Build one row per window from `(width, verbatim, keys, starts)` groups.

    Positions are relative to a text's first selected window. Texts with the same selected windows
    at the same positions get the same `pattern` hash.
    """
    counts = [len(keys) for _, _, keys, _ in window_groups]
    widths, verbatim, keys, starts = zip(*window_groups, strict=True)
    order = np.argsort(np.concatenate(starts), kind="stable")
    widths = np.repeat(widths, counts)[order]
    verbatim = np.repeat(verbatim, counts)[order]
    keys, starts = np.concatenate(keys)[order], np.concatenate(starts)[order]

    text_indices = np.searchsorted(texts.words.offsets, starts, "right") - 1
    runs = run_offsets(text_indices)
    positions = starts - np.repeat(starts[runs[:-1]], np.diff(runs))
    word_indices = Ragged(concat_ranges(starts, widths), lengths_to_offsets(widths))
    words = texts.words.values[word_indices.values]
    content_hashes = Ragged(
        mix64(words + mix64(word_indices.places)), word_indices.offsets
    ).sums()
    pattern_hashes = Ragged(
        mix64(keys + mix64(content_hashes + mix64(positions))), runs
    ).sums()
    return pa.record_batch(
        {
            "id": ids.take(text_indices),
            "pattern": np.repeat(pattern_hashes, np.diff(runs)).view(np.int64),
            "n_words": texts.words.lengths[text_indices],
            "key": keys.view(np.int64),
            "verbatim": verbatim,
            "place": positions,
            "words": Ragged(words.view(np.int64), word_indices.offsets).to_arrow(),
            "kinds": Ragged(
                texts.kinds[word_indices.values], word_indices.offsets
            ).to_arrow(),
        }
    )


def _texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.selectExpr(f"bigint({id_column}) AS id", "make_valid_utf8(text) AS text")


def _join_windows_on_key(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Join the windows of each document pattern to benchmark item windows on the hash key.

    A slot-only template matches any numeric table at every offset, so it only counts alongside
    fixed words. It is therefore joined only at offsets where a template with fixed words matches.
    """
    doc_windows = candidates.selectExpr(
        "pattern", "key", "place AS at", "words AS found"
    ).distinct()
    item_windows = aggregate(items, items.columns[1:], item_id="min(id)")
    item_windows = item_windows.withColumnRenamed("pattern", "item")
    is_anchor = f"verbatim OR array_contains(kinds, {FIXED}Y)"
    anchors = doc_windows.join(item_windows.where(is_anchor), "key")
    shifts = anchors.where("NOT verbatim").selectExpr(
        "pattern", "item", "at - place AS shift"
    )
    slot_only_windows = shifts.distinct().join(
        item_windows.where(f"NOT ({is_anchor})"), "item"
    )
    expected_windows = derive(slot_only_windows, at="place + shift").drop("shift")
    return anchors.unionByName(
        expected_windows.join(doc_windows, ["pattern", "at", "key"])
    )


def _combine_alignments(alignments: DataFrame, pair_columns: list[str]) -> DataFrame:
    """Merge the `places` and `bound` slots of each pair's alignments, longest first.

    Alignments that cover no new positions are skipped: an item with a repeated phrase also matches
    its own copy at another offset, where its values would falsely appear to have changed.
    """
    rank_expr = "struct(-size(places), NOT verbatim, struct(places, bound) AS part)"
    union_expr = "array_union(a.places, b.places) AS places, array_union(a.bound, b.bound) AS bound"
    merge_expr = f"(a, b) -> if(size(array_except(b.places, a.places)) = 0, a, struct({union_expr}))"
    grouped = aggregate(
        alignments, pair_columns, parts=f"array_sort(collect_set({rank_expr})).part"
    )
    return derive(grouped, whole=f"reduce(parts, parts[0], {merge_expr})").select(
        *pair_columns, "whole.*"
    )


@dataclass(frozen=True)
class Decontamination:
    """Detect documents that match at least `min_words` words of an item, or all of a shorter item.

    Windows are `width` words long. A shorter item forms a single window. Null or empty items, and
    those under `shortest_item` words, are insufficient evidence and never match. An alignment counts
    if the fraction of conflict-free bindings is at least `min_consistency`. Non-verbatim alignments
    also need `min_fixed_words` non-slot words, since any sequence of numbers matches any other.
    """

    width: int = 8
    min_words: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.9
    min_fixed_words: int = 3

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the benchmark item with the highest coverage for each contaminated document.

        The columns are `doc_id`, `item_id`, `matched_words`, `coverage` and `changed_slots` (the
        number of item values that were replaced). Ties are broken by fewest changed slots, then by
        lowest `item_id`. Rows sharing a `doc_id`, including null, are evaluated together. Texts are
        deduplicated by window pattern before the join. Columns other than the ids and `text` are
        ignored.
        """
        with staging_area(documents.sparkSession) as stage:
            items = stage(
                _texts(benchmark, "item_id").mapInArrow(
                    self._item_windows, _WINDOW_SCHEMA
                )
            )
            candidates = self._hits(
                prepare_for_udf(_texts(documents, "doc_id")), items, stage
            )
            best_match_expr = "min(struct(-coverage AS missed, changed_slots, item_id, matched_words))"
            best_by_pattern = stage(
                aggregate(
                    self._quotations(candidates, items),
                    ["pattern"],
                    best=best_match_expr,
                )
            )
            contaminated = (
                candidates.select("id", "pattern")
                .distinct()
                .join(best_by_pattern, "pattern")
            )
            return materialize(
                aggregate(contaminated, ["id AS doc_id"], best="min(best)").selectExpr(
                    "doc_id",
                    "best.item_id",
                    "best.matched_words",
                    "-best.missed AS coverage",
                    "best.changed_slots",
                )
            )

    def flag(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated` and the remaining `matches` columns for every row.

        Clean documents, including those with null text, get a null `item_id` and zero metrics.
        """
        matches = self.matches(documents, benchmark).withColumnRenamed("doc_id", "id")
        ids = documents.select("doc_id")
        flagged = ids.join(
            matches, ids["doc_id"].eqNullSafe(matches["id"]), "left"
        ).selectExpr(
            "doc_id", "coverage IS NOT NULL AS contaminated", *matches.columns[1:]
        )
        return flagged.fillna(0, ["matched_words", "coverage", "changed_slots"])

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        contaminated_ids = broadcast_if_small(
            self.matches(documents, benchmark).select("doc_id")
        )
        return documents.join(
            contaminated_ids,
            documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
            "left_anti",
        )

    def _item_windows(self, batches):
        for chunk in rechunk_batches(batches):
            texts = CanonicalWords(chunk["text"])
            window_groups = []
            target_widths = np.repeat(
                np.minimum(texts.words.lengths, self.width), texts.words.lengths
            )
            for width in range(min(self.shortest_item, self.width), self.width + 1):
                for verbatim, (keys, starts) in zip(
                    (True, False), texts.windows(width)
                ):
                    has_target_width = target_widths[starts] == width
                    window_groups.append(
                        (
                            width,
                            verbatim,
                            keys[has_target_width],
                            starts[has_target_width],
                        )
                    )
            yield _build_window_rows(chunk["id"], texts, window_groups)

    def _hits(self, texts: DataFrame, items: DataFrame, stage: Stage) -> DataFrame:
        """Return candidate document windows that pass a Bloom filter of the item windows."""
        widths = {self.width, *items.selectExpr("collect_set(size(words))").first()[0]}
        bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
        candidates = texts.mapInArrow(
            partial(self._document_windows, widths, bloom), _WINDOW_SCHEMA
        )
        return stage(candidates.select("id", "pattern", "key", "place", "words"))

    @staticmethod
    def _document_windows(widths: set[int], bloom, batches):
        for chunk in rechunk_batches(batches):
            texts = CanonicalWords(chunk["text"])
            window_groups = []
            for width in sorted(widths):
                for verbatim, (keys, starts) in zip(
                    (True, False), texts.windows(width)
                ):
                    is_candidate = _might_contain(bloom.value, keys.view(np.int64))
                    window_groups.append(
                        (width, verbatim, keys[is_candidate], starts[is_candidate])
                    )
            yield _build_window_rows(chunk["id"], texts, window_groups)

    def _quotations(self, candidates: DataFrame, items: DataFrame) -> DataFrame:
        """Match document patterns to items. Group size is bounded by the lengths of the two texts."""
        slots_expr = (
            "transform(kinds, (kind, i) -> named_struct('kind', kind, 'was', words[i], "
            "'now', found[i]))"
        )
        windows = derive(
            _join_windows_on_key(candidates, items),
            places="sequence(place, place + size(words) - 1)",
            bound=f"filter({slots_expr}, slot -> slot.kind <> {FIXED})",
            fixed=f"array_compact(transform(kinds, (k, i) -> if(k = {FIXED}, place + i, NULL)))",
        )
        union_exprs = {
            name: f"array_distinct(flatten(collect_set({name})))"
            for name in ("places", "bound", "fixed")
        }
        pair_columns = ["pattern", "item", "item_id", "n_words"]
        alignments = derive(
            aggregate(
                windows, [*pair_columns, "verbatim", "at - place"], **union_exprs
            ),
            names=f"filter(bound, slot -> slot.kind = {NAME}).now",
        )
        conflicts_expr = (
            "size(bound) - size(array_distinct(arrays_zip(bound.kind, bound.was)))"
            " + size(names) - size(array_distinct(names))"
        )
        consistent = alignments.where(
            f"size(bound) - ({conflicts_expr}) >= {float(self.min_consistency)} * size(bound)"
        )
        valid_alignments = consistent.where(
            f"verbatim OR size(fixed) >= {int(self.min_fixed_words)}"
        )
        matches = derive(
            _combine_alignments(valid_alignments, pair_columns),
            matched_words="bigint(size(places))",
            coverage="size(places) / n_words",
            changed_slots="bigint(size(filter(bound, slot -> slot.was <> slot.now)))",
        )
        return matches.where(f"matched_words >= least({int(self.min_words)}, n_words)")
