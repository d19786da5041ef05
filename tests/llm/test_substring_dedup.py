import hashlib
import random
from collections import Counter

import pytest

from millwatch.llm import queries
from millwatch.llm.substring_dedup import SubstringDedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    random_words,
    read_texts,
    split_words,
)


def brute_force(texts, window_size):
    def get_ngrams(words):
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        ngram for words in words_by_id.values() for ngram in get_ngrams(words)
    )
    result = {}
    for doc_id, words in words_by_id.items():
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result[doc_id] = len(words), len(removed_indices), deduped_text
    return result


def assert_exact(spark, texts, dedup):
    texts = dict(enumerate(texts, -5))
    actual = collect_by_id(
        dedup.remove(frame(spark, texts.items())), "n_words", "n_removed", "text"
    )
    assert actual == brute_force(texts, dedup.window)
    return actual


@pytest.mark.parametrize(
    "dedup", [SubstringDedup(), SubstringDedup(12, 5), SubstringDedup(1)]
)
def test_matches_brute_force_on_randomly_overlapping_texts(spark, dedup):
    rng = random.Random(dedup.window)
    texts = [random_words(0, 300)]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice([*texts, words])
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(10, 80)]
            words += random_words(
                rng.random(), rng.randint(0, 40), rng.choice([2, 5000])
            )
        texts.append(words)
    assert_exact(
        spark, [*map(" ".join, rng.sample(texts, len(texts))), *EDGE_CASE_TEXTS], dedup
    )


def test_detects_duplicate_window_missing_from_anchor_reference(spark):
    passage = random_words(1, 35)
    texts = [
        random_words(2, 40) + passage[:34],
        passage[1:] + random_words(3, 40),
        passage,
        passage,
    ]
    actual = assert_exact(spark, map("\n".join, texts), SubstringDedup())
    assert [n_removed for _, (_, n_removed, _) in sorted(actual.items())] == [
        0,
        0,
        35,
        35,
    ]


def test_handles_high_frequency_passage(spark):
    passage = random_words(0, 60)
    texts = [
        random_words(i, 20) + passage * (i % 3 == 0) + random_words(-i / 7, 20)
        for i in range(1, 600)
    ]
    assert_exact(spark, map(" ".join, texts), SubstringDedup())


def test_duplicate_rows_count_as_one_document(spark):
    text = " ".join(random_words(0, 50))
    deduped_df = SubstringDedup().remove(
        frame(spark, [(1, text), (1, text), (None, text)])
    )
    assert collect_by_id(deduped_df, "n_removed") == {1: (0,)}
    assert SubstringDedup().remove(frame(spark, [])).collect() == []


def test_spans_use_word_offsets(spark):
    rows = [(1, "a b c d e f"), (2, "x y b c d e z")]
    spans_df = SubstringDedup(window=4).duplicate_spans(frame(spark, rows))
    assert set(map(tuple, spans_df.collect())) == {(1, 1, 5), (2, 2, 6)}


def test_query_matches_brute_force(spark, capture):
    expected = {
        doc_id: (n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, deduped_text) in brute_force(
            read_texts(capture), 35
        ).items()
    }
    result_df = queries.repeated_passage_removal(spark, capture)
    assert collect_by_id(result_df, "n_words", "n_removed", "kept_sha256") == expected
