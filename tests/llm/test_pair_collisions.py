import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm.language_model import pair_keys
from millwatch.llm.pitman_yor import fit_language_model
from millwatch.llm.words import hash_strings
from tests.llm.corpora import frame

BUCKETS = 8


def find_colliding_pairs():
    words = [f"w{i}" for i in range(3500)]
    hashes = hash_strings(pa.array(words))
    keys = pair_keys(hashes[:, None], hashes[None, :], BUCKETS)
    sorted_keys = np.sort(keys, axis=None)
    colliding_key = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]][0]
    return [
        f"{words[context]} {words[word]}"
        for context, word in np.argwhere(keys == colliding_key)
    ]


def test_bigrams_with_colliding_keys_are_counted_separately(spark):
    docs_df = frame(spark, list(enumerate(find_colliding_pairs())))
    model = fit_language_model(docs_df, burn_in=0, samples=1)
    assert (model.totals.buckets, model.totals.parent_customers) == (BUCKETS, (6,))
    first_score, second_score = (row.score for row in model.score(docs_df).collect())
    assert first_score == pytest.approx(second_score) and first_score < 0
