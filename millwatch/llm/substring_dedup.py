"""Substring deduplication using relative Lempel-Ziv parsing.

1. Index. Each window of words has an anchor: the shorter n-gram in it with the minimum hash. An
   anchor's first occurrence in the corpus is its reference, located in a block of that document.
2. Parse. Each document is greedily factorised against its anchors' reference blocks by comparing
   the actual words. A factor at least one window long is a duplicate span, as is its source.
3. Check boundaries. Windows with a repeated anchor that no long factor covers, mostly those
   crossing a factor boundary, are compared with each other using 128-bit hashes.

This finds every repeated window. Equal windows share an anchor and therefore a reference. Either
the reference also contains the window and a factor covers it, or its earliest occurrence reaches
step 3 along with all other uncovered occurrences. Each occurrence is compared with only one
reference, so the method scales regardless of how many documents contain a passage.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from millwatch.llm.corpus import (
    prepare_for_udf,
    deduplicate_by_id,
    count_text_bytes,
    total,
)
from millwatch.llm.exchange import Repeats, make_entry_dtype, records
from millwatch.llm.words import rechunk_batches, window_hashes, winnow, word_hashes
from millwatch.operators.frames import aggregate, derive
from millwatch.storage.scratch import Stage, materialize, staging_area

_TEXT_BYTES_PER_WORD = 6
_PARSE_BYTES = 1 << 20

_ANCHOR_DTYPE = make_entry_dtype(doc_id="i8", place="i4")
_SPAN_DTYPE = make_entry_dtype(check="i8", doc_id="i8", start="i4", stop="i4")


def _split_words(texts: pa.Array) -> list[list[bytes]]:
    return [
        text.split()
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _extend_match(
    words: list, pos: int, reference: list, ref_pos: int
) -> tuple[int, int]:
    """Return the longest span of words around `pos` that matches the reference."""
    shift = ref_pos - pos
    start, min_start = pos, max(0, -shift)
    while start > min_start and words[start - 1] == reference[start - 1 + shift]:
        start -= 1
    stop = pos
    max_stop = min(len(words), len(reference) - shift)
    while stop < max_stop and words[stop] == reference[stop + shift]:
        stop += 1
    return start, stop


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Duplicates are detected on
    the original input. `block_words` is the reference block size and does not affect the result.
    """

    window: int = 35
    block_words: int = 128

    def __post_init__(self):
        if min(self.window, self.block_words) < 1:
            raise ValueError("Windows and blocks need at least one word")

    @property
    def _margin(self) -> int:
        """Window length minus anchor length, in words."""
        return self.window // 2

    def duplicate_spans(self, documents: DataFrame) -> DataFrame:
        """Return duplicate spans as `doc_id` and `start`/`stop` word offsets. Spans may overlap."""
        return self._spans(self._texts(documents))

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate spans and return `doc_id`, `n_words`, `n_removed` and `text`.

        Remaining words are joined by a single space. Null text has no words and becomes empty.
        Rows first pass through `deduplicate_by_id`, so a duplicate row does not count as a
        repeated passage. Other columns are ignored.
        """
        texts = self._texts(documents)
        spans = aggregate(
            self._spans(texts), ["doc_id"], spans="collect_set(array(start, stop))"
        )
        return texts.join(spans, "doc_id", "left").mapInArrow(
            self._cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"
        )

    @staticmethod
    def _texts(documents: DataFrame) -> DataFrame:
        return prepare_for_udf(
            deduplicate_by_id(documents.selectExpr("bigint(doc_id) doc_id", "text"))
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        with staging_area(texts.sparkSession) as stage:
            requests = stage(self._requests(texts, stage))
            requested_blocks = aggregate(
                requests, ["ref_id AS doc_id"], blocks="collect_set(block)"
            )
            blocks = texts.join(requested_blocks, "doc_id").mapInArrow(
                self._blocks, "ref_id bigint, block bigint, first bigint, words binary"
            )
            references = aggregate(
                requests.join(blocks, ["ref_id", "block"]),
                ["doc_id"],
                references="collect_list(struct(ref_id, first, words, pointers))",
            )
            repeats = Repeats.sized_for(
                texts.sparkSession, 4 * total(requests, "size(pointers)")
            )
            spans = repeats.find(
                texts.join(references, "doc_id"), self._emit_spans, _SPAN_DTYPE
            )
            return materialize(spans.select("doc_id", "start", "stop"))

    def _requests(self, texts: DataFrame, stage: Stage) -> DataFrame:
        """Collect `pointers`, (anchor, reference) position pairs, per document and reference block."""
        estimated_anchors = (
            2 * count_text_bytes(texts) // (_TEXT_BYTES_PER_WORD * (self._margin + 2))
        )
        repeats = Repeats.sized_for(texts.sparkSession, estimated_anchors)
        repeated_anchors = stage(
            repeats.find(texts, partial(self._emit_anchors, repeats), _ANCHOR_DTYPE)
        )
        # Spark splits a skewed join key only if neither side comes directly from an aggregation.
        first_occurrences = stage(
            aggregate(repeated_anchors, ["key"], ref="min(struct(doc_id, place))")
        )
        anchor_refs = derive(
            repeated_anchors.join(first_occurrences, "key").where(
                "ref.doc_id <> doc_id OR ref.place <> place"
            ),
            ref_id="ref.doc_id",
            block=f"ref.place div {self.block_words}",
        )
        pointers_expr = "collect_list(array(place, ref.place))"
        return aggregate(
            anchor_refs, ["doc_id", "ref_id", "block"], pointers=pointers_expr
        )

    def _emit_anchors(self, repeats: Repeats, batches):
        for chunk in rechunk_batches(batches):
            ngrams = window_hashes(
                word_hashes(chunk["text"]), self.window - self._margin
            )
            anchor_idx = np.flatnonzero(winnow(ngrams, self._margin + 1))
            row_idx = np.searchsorted(ngrams.offsets, anchor_idx, "right") - 1
            yield records(
                _ANCHOR_DTYPE,
                len(anchor_idx),
                key=repeats.short_keys(ngrams.values[anchor_idx]),
                count=1,
                doc_id=chunk["doc_id"].to_numpy()[row_idx],
                place=anchor_idx - ngrams.offsets[row_idx],
            )

    def _blocks(self, batches):
        """Yield reference blocks, overlapping so that each contains every window of its anchors."""
        for chunk in rechunk_batches(batches, _PARSE_BYTES):
            rows, texts = [], _split_words(chunk["text"])
            for request, words in zip(
                chunk.drop_columns("text").to_pylist(), texts, strict=True
            ):
                for block in request["blocks"]:
                    start = max(block * self.block_words - self._margin, 0)
                    ref_words = words[
                        start : (block + 1) * self.block_words + self.window - 1
                    ]
                    location = {
                        "ref_id": request["doc_id"],
                        "block": block,
                        "first": start,
                    }
                    rows.append(location | {"words": b" ".join(ref_words)})
            yield pa.RecordBatch.from_pylist(rows)

    def _parse(self, doc_id: int, words: list[bytes], references: list[dict]):
        """Return long factor and source spans, plus the starts of uncovered anchored windows."""
        blocks = [reference["words"].split() for reference in references]
        pointers = sorted(
            (pos, ref_pos - reference["first"], ref_idx)
            for ref_idx, reference in enumerate(references)
            for pos, ref_pos in reference["pointers"]
        )
        n_windows = len(words) - self.window + 1
        spans = []
        anchored = bytearray(n_windows)
        covered = bytearray(n_windows)
        match_stops = {}
        for pos, ref_pos, ref_idx in pointers:
            low = max(pos - self._margin, 0)
            high = min(pos + 1, n_windows)
            if covered.find(0, low, high) < 0:
                continue
            anchored[low:high] = b"\1" * (high - low)
            if pos < match_stops.get((ref_idx, ref_pos - pos), 0):
                continue
            start, stop = _extend_match(words, pos, blocks[ref_idx], ref_pos)
            match_stops[ref_idx, ref_pos - pos] = stop
            if (n_covered := stop - start - self.window + 1) > 0:
                covered[start : start + n_covered] = b"\1" * n_covered
                shift = references[ref_idx]["first"] + ref_pos - pos
                source_span = references[ref_idx]["ref_id"], start + shift, stop + shift
                spans += [(doc_id, start, stop), source_span]
        is_unresolved = np.frombuffer(anchored, bool) & ~np.frombuffer(covered, bool)
        return spans, np.flatnonzero(is_unresolved).tolist()

    def _emit_spans(self, batches):
        """Yield candidate duplicate spans.

        Factor spans are known duplicates and get a count of 2. Uncovered windows get a count of 1,
        so they are duplicates only if another window has the same hash.
        """
        for chunk in rechunk_batches(batches, _PARSE_BYTES):
            spans, counts, digests = [], [], []
            texts = _split_words(chunk["text"])
            for row, words in zip(
                chunk.drop_columns("text").to_pylist(), texts, strict=True
            ):
                factors, starts = self._parse(row["doc_id"], words, row["references"])
                spans += factors + [
                    (row["doc_id"], pos, pos + self.window) for pos in starts
                ]
                counts += [2] * len(factors) + [1] * len(starts)
                digests += [xxh3_128_digest(b"\n%d %d %d" % span) for span in factors]
                windows = (b" ".join(words[pos : pos + self.window]) for pos in starts)
                digests += map(xxh3_128_digest, windows)
            key, check = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            doc_id, start, stop = np.array(spans, np.int64).reshape(-1, 3).T
            fields = {"doc_id": doc_id, "start": start, "stop": stop}
            yield records(
                _SPAN_DTYPE, len(spans), key=key, check=check, count=counts, **fields
            )

    @staticmethod
    def _cut(batches):
        for chunk in rechunk_batches(batches, _PARSE_BYTES):
            texts = _split_words(chunk["text"])
            deduplicated = []
            for words, spans in zip(texts, chunk["spans"].to_pylist(), strict=True):
                remaining, cursor = [], 0
                for start, stop in sorted(spans or []):
                    remaining += words[cursor:start]
                    cursor = max(cursor, stop)
                deduplicated.append(remaining + words[cursor:])
            n_words = np.fromiter(map(len, texts), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": n_words,
                    "n_removed": n_words
                    - np.fromiter(map(len, deduplicated), np.int64),
                    "text": pa.array(map(b" ".join, deduplicated), pa.binary()).view(
                        pa.string()
                    ),
                }
            )
