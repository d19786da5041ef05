import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm import queries
from millwatch.llm.jaccard_join import JaccardJoin
from millwatch.llm.segments import BandAssignments, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    frame,
    random_words,
    read_texts,
    split_words,
)


def brute_force(texts, width=5, threshold_percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            if low < high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in texts}


def assert_exact(spark, texts, join):
    texts = dict(enumerate(texts, -5))
    actual = collect_by_id(
        join.groups(frame(spark, texts.items())), "n_shingles", "component_id"
    )
    assert actual == brute_force(texts, join.width, join.percent)
    return actual


def generate_near_duplicates(seed):
    """Generate clusters of texts through successive small edits, with sizes near band boundaries."""
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate([3, 6, 9, 12, 19, 35, 68, 131, 260]):
        variants = [random_words((seed << 8) + cluster_id, length)]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 25)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 3)] = random_words(
                    rng.random(), rng.randint(0, 4)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(block_sets=4),
        JaccardJoin(width=1, percent=90),
        JaccardJoin(3, 40, 7),
    ],
)
def test_groups_match_brute_force(spark, join):
    assert_exact(
        spark,
        [*generate_near_duplicates(join.width), *EDGE_CASE_TEXTS * 2, "ONE", "É", "é"],
        join,
    )


def test_similarity_threshold_is_inclusive(spark):
    pairs = [
        (random_words(size, size + 4), size * 3 // 4)
        for size in (4, 8, 32, 84, 128, 168, 1024)
    ]
    at_threshold = [
        " ".join(text)
        for words, overlap in pairs
        for text in (words, words[: overlap + 4])
    ]
    below_threshold = [
        " ".join(text[::-1])
        for words, overlap in pairs
        for text in (words, words[: overlap + 3])
    ]
    actual = assert_exact(spark, at_threshold + below_threshold, JaccardJoin())
    assert len({component_id for _, component_id in actual.values()}) == 3 * len(pairs)


def test_matches_sets_whose_shingles_hash_to_one_segment(spark):
    words = pa.array(sorted(set(random_words(0, 3000))))
    words_by_hash = words.take(np.argsort(shingle_sets(words, 1).values)).to_pylist()
    texts = [
        " ".join(words_by_hash[:6]),
        " ".join(words_by_hash[:8]),
        " ".join(words_by_hash[-6:]),
    ]
    assert (
        BandAssignments(shingle_sets(pa.array(texts), 1), 75)
        .needs_empty_subsets()
        .all()
    )
    actual = assert_exact(spark, texts, JaccardJoin(width=1))
    assert len({component_id for _, component_id in actual.values()}) == 2


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    base = random_words(0, 120)
    near_duplicates = [
        " ".join([*base[: i % 120], f"edit{i}", *base[i % 120 + 1 :]])
        for i in range(300)
    ]
    boilerplate = " ".join(random_words(1, 30))
    unrelated = [
        f"{boilerplate} {' '.join(random_words(seed, 60))}" for seed in range(2, 400)
    ]
    unresolved_counts = []
    original_tiles = JaccardJoin._tiles

    def spy_on_tiles(join, postings, stage):
        unresolved_counts.append(postings.select("doc_id").distinct().count())
        return original_tiles(join, postings, stage)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_on_tiles)
    assert_exact(
        spark, near_duplicates + [" ".join(base)] * 200 + unrelated, JaccardJoin()
    )
    assert unresolved_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(random_words(0, 50))
    rows = [
        (3, text),
        (3, text),
        (3, "a"),
        (7, f"{text} more"),
        (None, "b"),
        (8, None),
        (9, None),
    ]
    documents = frame(spark, rows)
    deduplicated = JaccardJoin().drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_by_id(deduplicated, "text") == {3: (text,), 8: (None,), 9: (None,)}


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, capture):
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, capture), "n_shingles", "component_id"
    )
    assert actual == brute_force(read_texts(capture))
