import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm import queries
from millwatch.llm.crf import forward_backward
from millwatch.llm.language_id import (
    fit_tagger,
    identify_languages,
    filter_by_language_score,
    train,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame, read_rows

# Three synthetic languages that all share the word "na".
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["sch", "ün", "ber"],
    "cc": ["ção", "ei", "vo"],
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word if rng.random() < 0.8 else "na" for word in words)


LABELLED_DOCS = [
    (i, generate_text(lang, 40, i), lang) for i, lang in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def tagger():
    _, texts, labels = zip(*LABELLED_DOCS)
    return train(pa.array(texts), list(labels))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = [0, 1, 1, 5, 8]
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions, paths = range(start, stop), list(
            product(range(3), repeat=stop - start)
        )
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            np.add.at(transition_counts, (list(path[:-1]), list(path[1:])), weight)
    actual = forward_backward(scores, transitions, np.array(offsets))
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_shared_word_is_tagged_by_context_in_code_switched_text(tagger):
    text = "kalo na mika lomi Schün, na berber! ünsch"
    labels = tagger.word_probabilities(pa.array([text])).values.argmax(axis=1)
    assert [tagger.languages[label] for label in labels] == ["aa"] * 4 + ["bb"] * 4


def test_predicts_majority_language_of_full_text(tagger):
    [result] = tagger.predict(
        pa.array([f"{generate_text('aa', 3000)} {generate_text('cc', 7000)}"])
    ).to_pylist()
    assert (result["lang_pred"], result["n_words"], result["n_switches"]) == (
        "cc",
        10000,
        1,
    )
    assert result["score"] == pytest.approx(0.7, abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text("bb", 9))]
    predictions = collect_by_id(identify_languages(frame(spark, rows), tagger))
    for doc_id, text in rows:
        assert (predictions[doc_id].lang_pred != "und") == any(
            map(str.isalpha, text or "")
        )
        assert 0 <= predictions[doc_id].score <= 1


def test_filter_keeps_rows_with_dominant_language(spark, tagger):
    mixed_text = " ".join(generate_text(language, 30) for language in SYLLABLES)
    rows = [(1, generate_text("aa", 9), None)] * 2 + [
        (2, mixed_text),
        (3, "1 2 3"),
        (4, None),
    ]
    filtered_df = filter_by_language_score(frame(spark, rows), tagger)
    assert filtered_df.dtypes == frame(spark, rows).dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1]


def test_sampling_ignores_ids_and_partitioning_and_keeps_rare_languages(spark):
    majority_rows = [(i, generate_text("aa", 20, i), "aa") for i in range(2000)]
    rows = [
        *LABELLED_DOCS,
        *majority_rows,
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "text", None),
    ]
    baseline_tagger = fit_tagger(frame(spark, rows), max_rows=30, excerpt_chars=80)
    reordered_tagger = fit_tagger(
        frame(spark, [(0, *row[1:]) for row in rows[::-1]]), 30, 80
    )
    assert baseline_tagger.languages == ("aa", "bb", "cc")
    assert np.array_equal(baseline_tagger.weights, reordered_tagger.weights)


def test_untrained_tagger_predicts_undetermined(spark):
    untrained_tagger = fit_tagger(frame(spark, []))
    assert identify_languages(frame(spark, []), untrained_tagger).collect() == []
    assert identify_languages(frame(spark, [(1, "a")]), untrained_tagger).first()[
        1:3
    ] == ("und", 0.0)


def test_query_is_accurate_on_held_out_documents(spark, capture):
    predictions = collect_by_id(queries.predicted_languages(spark, capture))
    held_out_rows = [
        row for row in read_rows(capture) if predictions[row["doc_id"]].held_out
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].lang_pred == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.97
    )
