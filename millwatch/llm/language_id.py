"""Word-level language identification with support for code-switched texts.

A linear-chain conditional random field (CRF) labels each word from its affixes, byte n-grams and
lexicon membership. Learned transition weights resolve ambiguous words from their neighbours. A
text's predicted language is the one with the largest expected share of its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lookup_sorted,
    mix64,
    concat_ranges,
    run_offsets,
)
from millwatch.llm.corpus import prepare_for_udf, cache_per_worker
from millwatch.llm.crf import forward_backward
from millwatch.llm.words import (
    PREFIX_BYTE_MASKS,
    sliding_uint64_view,
    normalise_words,
    hash_strings,
    map_chunks,
    text_sizes,
    utf8_bytes,
    dictionary_encode_words,
)
from millwatch.operators.frames import broadcast_if_small, derive
from millwatch.storage.scratch import checkpoint_dataframe

UNDETERMINED = "und"

# Long texts are split into consecutive CRF chains of at most this many words.
CHAIN_WORDS = 256

_NGRAM_BYTES = (1, 2, 3, 4)
_AFFIX_BYTES = (1, 2, 3, 5)
_FEATURE_BITS = 18
_LEXICON_WORDS = 5000
_MAX_RUN_WORDS = 40
_CHAINS_PER_STEP = 64
_LEARNING_RATE = 0.1
_PREDICTION_SCHEMA = "lang_pred string, score double, n_words bigint, n_switches bigint"


def _words_with_letters(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    words, codes = dictionary_encode_words(texts)
    normalised = normalise_words(words, keep_digits=False)
    return normalised, codes.where((text_sizes(normalised) > 0)[codes.values])


def _hash_features(feature_type: int, values: np.ndarray) -> np.ndarray:
    """Hash the values of one feature type to row indices in the weight table."""
    hashes = (values ^ np.uint64(feature_type << 56)) * GOLDEN_RATIO_64
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _cut(offsets: np.ndarray, max_len: int) -> np.ndarray:
    """Return offsets that split every list into chunks of at most `max_len` values."""
    n_chunks = -(-np.diff(offsets) // max_len)
    return np.append(
        np.repeat(offsets[:-1], n_chunks) + max_len * concat_ranges(0, n_chunks),
        offsets[-1],
    )


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF model. Its size depends only on the number of languages, about 1 MB each."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listed_in: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: pa.Array
    ) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Return the word-level features, byte-level features and byte offsets of the words."""
        data, offsets = utf8_bytes(words)
        windows = sliding_uint64_view(data)
        lengths = np.diff(offsets)
        word_feats = [lookup_sorted(self.lexicon, self.listed_in, hash_strings(words))]
        for size in (np.minimum(lengths, size) for size in _AFFIX_BYTES):
            word_feats += [
                windows[pos] & PREFIX_BYTE_MASKS[size]
                for pos in (offsets[:-1], offsets[1:] - size)
            ]
        remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        lookahead = windows[:-1] & PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return (
            [
                _hash_features(8 + index, values)
                for index, values in enumerate(word_feats)
            ],
            [
                _hash_features(size, lookahead & PREFIX_BYTE_MASKS[size])
                for size in _NGRAM_BYTES
            ],
            offsets,
        )

    def scores(
        self, word_feats: list, byte_feats: list, offsets: np.ndarray
    ) -> np.ndarray:
        ngram_scores = Ragged(
            sum(self.weights.take(ids, axis=0) for ids in byte_feats), offsets
        ).sums()
        return ngram_scores + sum(self.weights.take(ids, axis=0) for ids in word_feats)

    def word_probabilities(self, texts: pa.Array) -> Ragged:
        """Return language probabilities for every word containing a letter, grouped by text."""
        words, codes = _words_with_letters(texts)
        scores = self.scores(*self.features(words)).take(codes.values, axis=0)
        chain_offsets = _cut(codes.offsets, CHAIN_WORDS)
        return Ragged(
            forward_backward(scores, self.transitions, chain_offsets)[0], codes.offsets
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        probs = self.word_probabilities(texts)
        shares = probs.sums() / np.maximum(probs.lengths, 1)[:, None]
        langs = np.where(
            probs.lengths, np.array(self.languages)[shares.argmax(1)], UNDETERMINED
        )
        labels = probs.values.argmax(axis=1)
        switches = (labels != np.roll(labels, 1)) & (probs.places > 0)
        columns = {
            "lang_pred": pa.array(langs, pa.string()),
            "score": np.where(
                langs == UNDETERMINED, 0.0, shares.max(axis=1).clip(0, 1)
            ),
            "n_words": probs.lengths,
            "n_switches": Ragged(switches, probs.offsets).sums(),
        }
        return pa.record_batch(columns).to_struct_array()

    def prediction(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column of `lang_pred`, `score`, `n_words` and `n_switches` for `text`."""
        get_tagger = cache_per_worker(spark, LanguageTagger, *vars(self).values())

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return map_chunks(get_tagger().predict, texts)

        return predict_language(F.make_valid_utf8(text))


def _build_lexicons(
    words: pa.Array, codes: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each language's most frequent words and their lexicon membership codes.

    A word must occur in several texts, or the model would never train on out-of-vocabulary words.
    """
    vocab, vocab_idx = np.unique(hash_strings(words), return_inverse=True)
    text_word_pairs = np.unique(codes.owners * len(vocab) + vocab_idx[codes.values])
    text_ids, word_ids = np.divmod(text_word_pairs, max(len(vocab), 1))
    membership = np.zeros(len(vocab), np.uint64)
    for language, code in enumerate(mix64(np.arange(labels.max(initial=0) + 1))):
        doc_freqs = np.bincount(
            word_ids[labels[text_ids] == language], minlength=len(vocab)
        )
        top_words = np.argsort(-doc_freqs, kind="stable")[:_LEXICON_WORDS]
        membership[top_words[doc_freqs[top_words] > 2]] += code
    return vocab[membership > 0], membership[membership > 0]


class _Trainer:
    """Maximises the conditional likelihood of labelled chains using AdaGrad."""

    def __init__(self, tagger: LanguageTagger):
        self._tagger = tagger
        self._weight_squares = np.ones_like(tagger.weights)
        self._transition_squares = np.ones_like(tagger.transitions)

    def step(self, words: pa.Array, labels: Ragged) -> None:
        tagger = self._tagger
        word_feats, byte_feats, offsets = tagger.features(words)
        scores = tagger.scores(word_feats, byte_feats, offsets)
        marginals, expected_counts = forward_backward(
            scores, tagger.transitions, labels.offsets
        )
        one_hot = np.eye(len(tagger.languages))[labels.values]

        next_idx = np.flatnonzero(labels.places)
        transition_gradient = (
            one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_counts
        )
        self._ascend(
            tagger.transitions,
            self._transition_squares,
            slice(None),
            transition_gradient,
        )

        indices = np.arange(len(words))
        word_idx = [indices] * len(word_feats) + [
            np.repeat(indices, np.diff(offsets))
        ] * len(byte_feats)
        rows, row_idx = np.unique(
            np.concatenate(word_feats + byte_feats), return_inverse=True
        )
        errors = (one_hot - marginals).T[:, np.concatenate(word_idx)]
        weight_gradient = np.stack(
            [np.bincount(row_idx, error) for error in errors], axis=1
        )
        self._ascend(tagger.weights, self._weight_squares, rows, weight_gradient)

    @staticmethod
    def _ascend(
        params: np.ndarray, sum_squares: np.ndarray, rows, gradient: np.ndarray
    ) -> None:
        sum_squares[rows] += gradient**2
        params[rows] += _LEARNING_RATE * gradient / np.sqrt(sum_squares[rows])


def train(
    texts: pa.Array, labels: list[str], epochs: int = 3, seed: int = 0
) -> LanguageTagger:
    """Train a CRF on texts that each have a single language label.

    These texts contain no language switches, so each training chain concatenates two random spans
    of words.
    """
    languages = tuple(sorted(set(labels))) or (UNDETERMINED,)
    label_ids = np.array([languages.index(label) for label in labels], np.int64)
    words, codes = _words_with_letters(texts)
    weights = np.zeros((2**_FEATURE_BITS, len(languages)), np.float32)
    transitions = 2 * np.eye(len(languages))
    tagger = LanguageTagger(
        languages, *_build_lexicons(words, codes, label_ids), weights, transitions
    )

    trainer = _Trainer(tagger)
    rng = np.random.default_rng(seed)
    text_ids = codes.owners
    for _ in range(epochs):
        span_ids = np.cumsum(rng.random(len(text_ids)) < 2 / _MAX_RUN_WORDS)
        spans = Ragged(
            np.arange(len(text_ids)),
            _cut(run_offsets(text_ids, span_ids), _MAX_RUN_WORDS),
        )
        shuffled = rng.permutation(len(spans.lengths))
        for start in range(0, len(shuffled), 2 * _CHAINS_PER_STEP):
            word_idx, offsets = spans.take(
                shuffled[start : start + 2 * _CHAINS_PER_STEP]
            )
            chains = Ragged(
                label_ids[text_ids[word_idx]], np.append(offsets[:-1:2], offsets[-1])
            )
            trainer.step(words.take(codes.values[word_idx]), chains)
    return tagger


def fit_tagger(
    labelled_df: DataFrame,
    max_rows: int = 3000,
    excerpt_chars: int = 1000,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on a bounded sample, using only the `text` and `lang` columns.

    Samples at most `max_rows` distinct texts, stratified evenly by language, and takes an excerpt
    of at most `excerpt_chars` from each at a random offset. Both choices use a hash of the text, so
    they do not depend on partitioning. Rows with no label or no letters are skipped. If no rows
    remain, the tagger labels every text as undetermined.
    """
    valid_df = labelled_df.select("lang", "text").where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    counts_df = checkpoint_dataframe(valid_df.groupBy("lang").count())
    rows_per_language = max_rows / max(counts_df.count(), 1)
    hashed_df = derive(
        valid_df.join(broadcast_if_small(counts_df), "lang"),
        lot=f"xxhash64(text, {int(seed)})",
    )
    start_expr = (
        f"1 + int(pmod(lot, greatest(length(text) - {int(excerpt_chars)} + 1, 1)))"
    )
    excerpts_df = hashed_df.selectExpr(
        "(lot / pow(2, 64) + 0.5) * count AS turn",
        "lang",
        f"make_valid_utf8(substring(text, {start_expr}, {int(excerpt_chars)})) AS text",
    )
    sample_df = excerpts_df.where(F.col("turn") <= rows_per_language).distinct()
    table = sample_df.orderBy("turn", "lang", "text").limit(max_rows).toArrow()
    return train(table["text"].combine_chunks(), table["lang"].to_pylist(), seed=seed)


def identify_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `n_words` and `n_switches` for every row.

    `score` is the expected share of the text's words that are in the predicted language; ties are
    broken by language name. `n_switches` counts language changes between adjacent words. A text
    that is null or has no letters gets `und` with score 0. Each row is scored independently from
    `text` alone, regardless of its id. Other columns are ignored.
    """
    texts_df = prepare_for_udf(documents.select("doc_id", "text"))
    prediction = tagger.prediction(documents.sparkSession, "text").alias("found")
    return texts_df.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, where one known language covers at least `min_score` of the words."""
    score = tagger.prediction(documents.sparkSession, "text")["score"]
    return documents.where(score >= min_score if min_score > 0 else score > 0)
