from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from millwatch.llm import queries
from millwatch.llm.corpus import get_tokenizer_path
from millwatch.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_entries,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame, read_texts

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)


def expected_sizes(text):
    return len((text or "").encode()), len(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False)
    )


def test_single_token_entries_exclude_those_unreachable_by_merges():
    vocabulary = {
        entry: index for index, entry in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_entries(tokenizer) == {"a", "b", "c", "bc", "ab"}


def test_counter_matches_reference_tokenizer():
    counter = TokenCounter(
        Path(BYTE_BPE).read_text(), find_single_token_entries(REFERENCE_TOKENIZER)
    )
    fragments = st.sampled_from(
        [*"".join(EDGE_CASE_TEXTS[1:12]), "<|endoftext|>"]
    ) | st.text(max_size=3)

    @settings(max_examples=500)
    @given(st.lists(st.lists(fragments).map("".join)))
    def assert_counts_match(texts):
        actual = counter.count(pa.array(["skipped", *texts], pa.string())[1:])
        assert actual.to_pylist() == [expected_sizes(text)[1] for text in texts]

    assert_counts_match()


def test_counts_tokens_for_each_row_independently(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "a rival"),
        (1, "a rival"),
        (None, "no id"),
    ]
    actual = count_tokens(frame(spark, rows), BYTE_BPE).collect()
    expected = [(doc_id, *expected_sizes(text)) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert count_tokens(frame(spark, []), BYTE_BPE).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(frame(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_query_counts_tokens_without_truncation(spark, capture):
    expected = {
        doc_id: expected_sizes(text) for doc_id, text in read_texts(capture).items()
    }
    counts_df = queries.document_token_counts(spark, capture)
    actual = collect_by_id(counts_df, "n_bytes", "n_tokens", "over_limit")
    assert actual == {
        doc_id: (*size, size[1] > 1024) for doc_id, size in expected.items()
    }
