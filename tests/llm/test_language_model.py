import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from millwatch.llm import queries
from millwatch.llm.language_model import LanguageModel, Prior
from millwatch.llm.pitman_yor import fit_language_model
from millwatch.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_table_counts,
    log_stirling_numbers,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    frame,
    read_texts,
    split_words,
)


def tokens(text):
    return [*split_words(ascii_lower(text)), None]


def add_one_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    scores = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        scores[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score),
        )
    return scores, counts.total()


def test_stirling_numbers_match_known_values():
    assert np.exp(log_stirling_numbers(0.5, 3)[3]) == pytest.approx([0, 0.75, 1.5, 1])


@pytest.mark.parametrize("customers", [2, 40, MAX_TABULATED_CUSTOMERS + 1, 900])
@pytest.mark.parametrize("rate", [0.01, 3.0, 200.0, 1e5])
def test_sampled_table_counts_follow_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(0.8, customers)[
        customers
    ] + table_counts * np.log(rate)
    expected_mean = np.average(
        table_counts, weights=np.exp(log_weights - log_weights.max())
    )
    counts_and_rates = np.full(20000, customers), np.full(20000, rate)
    samples = sample_table_counts(*counts_and_rates, 0.8, np.random.default_rng(0))
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(expected_mean, rel=0.02)


def test_scores_match_closed_form_when_training_tokens_are_unique(spark, tmp_path):
    prior = Prior(discount=0.5, strength=1, parent_discount=0.5, parent_strength=1)
    fitted_model = fit_language_model(
        frame(spark, [(1, "a b")]), prior, burn_in=0, samples=2
    )
    fitted_model.save(str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    scores = collect_by_id(
        loaded_model.score(frame(spark, [(1, "A b"), (2, "z")])), "score"
    )
    unknown_prob = (1 + 0.5 * 3) / 4 / (1 + 3)
    known_prob = 0.5 / (1 + 3) + unknown_prob
    assert scores[1][0] == pytest.approx(3 * math.log10((0.5 + 1.5 * known_prob) / 2))
    assert scores[2][0] == pytest.approx(
        math.log10(1.5 * unknown_prob / 2 * known_prob)
    )


def test_text_probabilities_sum_to_one(spark):
    """Derive the total probability over all text lengths from the scores of texts of up to two words."""
    rng = random.Random(0)
    vocabulary = ["a", "b", "c", "unknown"]
    texts = [" ".join(rng.choices("aab c", k=rng.randint(0, 9))) for _ in range(600)]
    model = fit_language_model(frame(spark, enumerate(texts)))
    eval_texts = [
        "",
        *vocabulary,
        *(f"{first} {second}" for first in vocabulary for second in vocabulary),
    ]
    scores = collect_by_id(model.score(frame(spark, enumerate(eval_texts))), "score")
    p_empty, p_one_word, p_two_words = np.split(
        10 ** np.array([scores[i][0] for i in range(21)]), [1, 5]
    )
    transitions = p_two_words.reshape(4, 4) / p_one_word[:, None]
    assert p_empty[0] + (
        p_one_word @ np.linalg.inv(np.eye(4) - transitions)
    ).sum() == pytest.approx(1)


def test_scores_edge_case_rows_and_is_sensitive_to_word_order(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *["the cat sat down"] * 9, "down sat cat the"])
    )
    rows = [*texts.items(), (3, "one"), (None, "no id")]
    model = fit_language_model(frame(spark, rows), burn_in=0, samples=1)
    actual = collect_by_id(model.score(frame(spark, rows)))
    expected, _ = add_one_scores(texts, [text for _, text in rows])
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    assert all(-math.inf < row.score < 0 for row in actual.values())
    assert actual[len(texts) - 2].perplexity * 3 < actual[len(texts) - 1].perplexity


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(frame(spark, []), burn_in=0, samples=1)
    assert model.score(frame(spark, [])).collect() == []
    assert model.score(frame(spark, [(1, "a")])).collect() == [(1, 2, 0, 0.0, 0.0, 1.0)]


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, capture):
    texts = read_texts(capture)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected, train_tokens = add_one_scores(
        texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    rows = queries.language_model_scores(spark, capture).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in rows
    } == expected
    assert {row.train_tokens for row in rows} == {train_tokens}
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.median(
            [(row.score - row.base_score) / row.n_tokens for row in held_out_rows]
        )
        > 0
    )
