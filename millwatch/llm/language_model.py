"""Score texts with a hierarchical Pitman-Yor bigram model. See `pitman_yor` for training.

A text is tokenized into ASCII-lowercased words followed by one end token, which also serves as the
context of the first word. The model contains every word and word pair in the training data, so it
is kept as a distributed table. Each block of texts looks up each distinct word and pair only once,
so frequent words do not become hot keys.

Words are identified by 64-bit hashes, and pairs by their bucket plus 40 more bits. As a result,
about one in a million unseen pairs collides with a seen pair.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from millwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
)
from millwatch.llm.corpus import (
    deduplicate_by_id,
    compute_num_partitions,
    count_text_bytes,
)
from millwatch.llm.exchange import (
    PACK_SCHEMA,
    assign_buckets,
    bucket_order,
    partition_into_packs,
    pack_lists,
    per_group,
    unpack,
)
from millwatch.llm.words import word_hashes
from millwatch.operators.frames import derive
from millwatch.storage.filesystem import read_text, write_text

WORDS, PAIRS = range(2)
BLOCK_BYTES = 6 << 20

# A pair's table count is summed over all Gibbs samples.
PAIR_STATS_DTYPE = np.dtype([("count", "i8"), ("tables", "i8")])

_END_TOKEN = np.uint64(0)
_PAIR_BITS = 40
_TOTALS_FILE = "_totals.json"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def make_word_stats_dtype(num_samples: int) -> np.dtype:
    """Build the dtype for a word's count and its per-sample context and parent seating counts."""
    seating_fields = [
        (name, "i8", (num_samples,)) for name in ("own_tables", "customers", "tables")
    ]
    return np.dtype([("count", "i8"), *seating_fields])


def tokenize(texts: pa.Array) -> Ragged:
    words = word_hashes(pc.ascii_lower(texts))
    return Ragged(
        np.insert(words.values, words.offsets[1:], _END_TOKEN),
        lengths_to_offsets(words.lengths + 1),
    )


def pair_keys(contexts: np.ndarray, words: np.ndarray, num_buckets: int) -> np.ndarray:
    return mix64(contexts * GOLDEN_RATIO_64 + words) % np.uint64(
        min(num_buckets << _PAIR_BITS, 2**64 - 1)
    )


@dataclass(frozen=True)
class Prior:
    """Discount and strength hyperparameters for the context restaurants and their shared parent."""

    discount: float = 0.9
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength) <= 0:
            raise ValueError("Strengths must be positive")


@dataclass(frozen=True)
class Totals:
    """Model metadata stored outside the model table. Parent counts have one entry per sample."""

    prior: Prior
    buckets: int
    tokens: int
    distinct_tokens: int
    parent_customers: tuple[int, ...]
    parent_tables: tuple[int, ...]

    def facts(self, kind: int) -> np.dtype:
        return (
            make_word_stats_dtype(len(self.parent_tables))
            if kind == WORDS
            else PAIR_STATS_DTYPE
        )

    def probabilities(
        self, word_stats: np.ndarray, word_idx: np.ndarray, pair_stats: np.ndarray
    ) -> np.ndarray:
        """Return the predictive probability of each token, averaged over the samples.

        `word_idx` maps each token to its row in `word_stats`; `pair_stats` has one row per token.
        """
        prior = self.prior
        num_samples = len(self.parent_tables)
        context_idx = np.roll(word_idx, 1)
        base_weight = prior.parent_strength + prior.parent_discount * np.array(
            self.parent_tables
        )
        parent_probs = (
            word_stats["customers"] - prior.parent_discount * word_stats["tables"]
        )
        parent_probs += base_weight / (self.distinct_tokens + 1)
        parent_probs /= prior.parent_strength + np.array(self.parent_customers)
        backoff_weight = prior.strength + prior.discount * word_stats["own_tables"]

        numerator = (
            num_samples * pair_stats["count"] - prior.discount * pair_stats["tables"]
        )
        for sample in range(num_samples):
            numerator += backoff_weight[:, sample].take(context_idx) * parent_probs[
                :, sample
            ].take(word_idx)
        return numerator / (num_samples * (prior.strength + word_stats["count"])).take(
            context_idx
        )


def _keys(
    block: pa.Table, num_buckets: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    tokens, offsets = tokenize(block["text"].combine_chunks())
    return offsets, {
        WORDS: tokens,
        PAIRS: pair_keys(np.roll(tokens, 1), tokens, num_buckets),
    }


def _build_lookup_requests(totals: Totals, block: pa.Table) -> pa.Table:
    requests = []
    for kind, keys in _keys(block, totals.buckets)[1].items():
        unique_keys, _ = np.unique(keys, return_counts=True)
        bucket_ids = assign_buckets(unique_keys, totals.buckets)
        requests.append(
            partition_into_packs(
                unique_keys, bucket_ids, block=block["block"][0].as_py(), kind=kind
            )
        )
    return pa.concat_tables(requests)


def _resolve_lookup_requests(
    totals: Totals, questions: pa.Table, stored: pa.Table
) -> pa.Table:
    if not len(questions):
        return questions
    keys = unpack(stored["keys"], np.uint64).values
    stats = unpack(stored["facts"], totals.facts(questions["kind"][0].as_py())).values
    requested_keys = unpack(questions["pack"], np.uint64)
    results = Ragged(
        lookup_sorted(keys, stats, requested_keys.values), requested_keys.offsets
    )
    packs = pa.array(pack_lists(results), pa.binary())
    return questions.drop_columns("pack").append_column("pack", packs)


def _score_block(totals: Totals, block: pa.Table, answers: pa.Table) -> pa.Table:
    """Score a block of texts. Responses are in request order, which is recomputed from the texts."""
    offsets, keys = _keys(block, totals.buckets)

    def unpack_responses(kind: int) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, inverse = np.unique(keys.pop(kind), return_inverse=True)
        positions = np.empty(len(unique_keys), np.int64)
        positions[bucket_order(assign_buckets(unique_keys, totals.buckets))] = (
            np.arange(len(unique_keys))
        )
        packs = answers.filter(pc.equal(answers["kind"], kind)).sort_by("bucket")[
            "pack"
        ]
        return unpack(packs, totals.facts(kind)).values, positions[inverse]

    word_stats, word_idx = unpack_responses(WORDS)
    pair_stats = np.take(*unpack_responses(PAIRS))
    unigram_log_probs = np.log10(
        (word_stats["count"] + 1) / (totals.tokens + totals.distinct_tokens + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": Ragged((word_stats["count"] > 0)[word_idx], offsets).sums(),
            "base_score": Ragged(unigram_log_probs[word_idx], offsets).sums(),
            "score": Ragged(
                np.log10(totals.probabilities(word_stats, word_idx, pair_stats)),
                offsets,
            ).sums(),
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model.

    `table` stores packed sorted `keys` and their statistics (`facts`) per `bucket` and `kind`.
    """

    table: DataFrame
    totals: Totals

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.table.write.parquet(path, compression="none")
        write_text(
            self.table.sparkSession,
            f"{path}/{_TOTALS_FILE}",
            json.dumps(asdict(self.totals)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        if (totals_json := read_text(spark, f"{path}/{_TOTALS_FILE}")) is None:
            raise FileNotFoundError(f"{path} holds no complete language model")
        fields = json.loads(totals_json)
        return cls(
            spark.read.parquet(path), Totals(Prior(**fields.pop("prior")), **fields)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per document.

        `score` is the log10 probability of the whole text. `base_score` is the same measure under a
        baseline unigram model with add-one smoothing. All out-of-vocabulary words share one
        vocabulary entry. A null or empty text consists of the end token only. Documents are
        deduplicated with `deduplicate_by_id`. Other columns are ignored.
        """
        texts = deduplicate_by_id(
            documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        )
        num_blocks = compute_num_partitions(
            texts.sparkSession, count_text_bytes(texts), BLOCK_BYTES
        )
        request_fn, resolve_fn, score_fn = (
            partial(step, self.totals)
            for step in (_build_lookup_requests, _resolve_lookup_requests, _score_block)
        )

        def assign_blocks():
            return derive(texts, block=f"pmod(xxhash64(doc_id), {num_blocks})")

        message_schema = f"{PACK_SCHEMA}, block bigint, kind bigint"
        requests = per_group(["block"], request_fn, message_schema, assign_blocks())
        responses = per_group(
            ["bucket", "kind"], resolve_fn, message_schema, requests, self.table
        )
        scores = per_group(
            ["block"], score_fn, _SCORE_SCHEMA, assign_blocks(), responses
        )
        return derive(scores, perplexity="pow(10, -score / n_tokens)")
