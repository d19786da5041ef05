from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from millwatch.llm.arrays import Ragged, mix64, lengths_to_offsets
from millwatch.llm.corpus import deduplicate_by_id
from millwatch.llm.exchange import Repeats, make_entry_dtype, pack, records, unpack
from millwatch.llm.words import (
    WordCache,
    rechunk_batches,
    hash_strings,
    winnow,
    dictionary_encode_words,
)
from tests.llm.corpora import frame, split_words

ENTRY = make_entry_dtype(doc_id="i8")
TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x1c\x00é\xa0", max_size=30))


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words, codes = dictionary_encode_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    actual = [words.take(codes.row(row)).to_pylist() for row in range(len(texts))]
    assert actual == [split_words(text) for text in texts]


@given(st.sets(st.text("a\x00", max_size=20)))
def test_string_hashes_are_deterministic_and_distinct(strings):
    forward, backward = np.split(
        hash_strings(pa.array([*strings, *[*strings][::-1]], "utf8")), 2
    )
    assert forward.tolist() == backward[::-1].tolist() and len(set(forward)) == len(
        strings
    )


@given(st.lists(st.lists(st.integers(0, 5), max_size=15)), st.integers(1, 7))
def test_winnowing_selects_leftmost_minimum_of_each_window(hash_rows, window_size):
    hashes = Ragged(
        np.array(sum(hash_rows, []), np.uint64),
        lengths_to_offsets([*map(len, hash_rows)]),
    )
    selected_mask = Ragged(winnow(hashes, window_size), hashes.offsets)
    for row, values in enumerate(hash_rows):
        starts = range(len(values) - window_size + 1)
        expected = {
            values.index(min(values[start : start + window_size]), start)
            for start in starts
        }
        assert set(np.flatnonzero(selected_mask.row(row))) == expected


@given(TEXTS, st.integers(1, 40))
def test_rechunking_does_not_split_texts(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for chunk in rechunk_batches([batch], limit)
        for text in chunk["text"].to_pylist()
    ] == texts


@given(st.lists(st.sets(st.text("abc", max_size=4))), st.integers(0, 400))
def test_word_cache_returns_correct_values_when_full(lookups, capacity):
    cache = WordCache(lambda words: pa.array(map(len, words), pa.int64()), capacity)
    for words in map(sorted, lookups):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            len(word) for word in words
        ]


def test_pack_unpack_round_trip():
    entries = records(ENTRY, 5, key=mix64(np.arange(5)).view(np.int64), doc_id=-(2**63))
    unpacked = unpack([pack(entries[:2]), pack(entries[:0]), pack(entries[2:])], ENTRY)
    assert (
        unpacked.values.tolist() == entries.tolist()
        and unpacked.lengths.tolist() == [2, 0, 3]
    )


def test_hot_key_is_distributed_across_all_buckets():
    keys = mix64(np.arange(30_000) * (np.arange(30_000) % 3 > 0)).view(np.int64)
    packed_buckets = Repeats(30)._route(
        records(ENTRY, len(keys), key=keys, count=1), hot_from=8
    )["pack"]
    assert unpack(packed_buckets, ENTRY).lengths.max() < 1.2 * len(keys) / 30


def test_single_entry_matches_hot_key_in_another_partition(spark):
    keys = [1] * 50 + [2, 3, 3, 4] + list(range(10, 62)) + [1, 2]

    def emit_entries(batches):
        for ids in (batch["doc_id"].to_numpy() for batch in batches):
            hashed_keys = mix64(np.array(keys)[ids]).view(np.int64)
            yield records(ENTRY, len(ids), key=hashed_keys, count=1, doc_id=ids)

    source_df = spark.range(len(keys), numPartitions=2).toDF("doc_id")
    duplicates = Repeats(5).find(source_df, emit_entries, ENTRY).collect()
    counts = Counter(keys)
    assert sorted(row.doc_id for row in duplicates) == [
        i for i, key in enumerate(keys) if counts[key] > 1
    ]


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "b", "de"),
        (1, "b", "fr"),
        (1, "a", "zz"),
        (1, None),
        (2, None),
        (None, "c"),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = deduplicate_by_id(frame(spark, input_rows)).select(
            "doc_id", "text", "lang"
        )
        assert sorted(deduped_df.collect()) == [(1, "b", "fr"), (2, None, "en")]
