"""Fit a hierarchical Pitman-Yor language model with Gibbs sampling.

The model follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes"
(2006). In Chinese restaurant process terms, each context word has a restaurant whose customers are
the tokens that follow it. Each of its tables sends a customer to a shared parent restaurant, whose
own tables draw from a uniform distribution over the vocabulary.

Two auxiliary variables per word make the dishes (predicted words) conditionally independent: the
word's probability in the parent, and a gamma variable (`readiness`) that scales its restaurant's
new-table rate. A sweep can therefore resample all word pairs in parallel, in whichever bucket they
are stored, and then resample these variables and the parent's seating from per-word aggregates. No
restaurant is ever collected into a single task. A pair that occurs once always has exactly one
table, so only repeated pairs are resampled.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lookup_sorted,
    lengths_to_offsets,
    run_offsets,
)
from millwatch.llm.corpus import (
    prepare_for_udf,
    compute_num_partitions,
    count_text_bytes,
)
from millwatch.llm.exchange import (
    PACK_SCHEMA,
    assign_buckets,
    partition_into_packs,
    pack,
    pack_lists,
    per_group,
    records,
    unpack,
)
from millwatch.llm.language_model import (
    BLOCK_BYTES,
    PAIR_STATS_DTYPE,
    PAIRS,
    WORDS,
    LanguageModel,
    Prior,
    Totals,
    pair_keys,
    tokenize,
    make_word_stats_dtype,
)
from millwatch.llm.seating import sample_table_counts
from millwatch.llm.words import rechunk_batches
from millwatch.storage.scratch import materialize, staging_area

_WORD_DTYPE = np.dtype([("word", "u8"), ("count", "i8")])
_PAIR_DTYPE = np.dtype([("context", "u8"), ("word", "u8"), ("count", "i8")])

# Per-word counts of customers that joined an existing table, with the word as context and as dish.
_JOINED_DTYPE = np.dtype([("word", "u8"), ("as_context", "i8"), ("as_dish", "i8")])
_AUXILIARY_DTYPE = np.dtype([("word", "u8"), ("readiness", "f4"), ("mass", "f4")])

# Each sweep is an all-to-all exchange between buckets. Regardless of the partition count, a small
# corpus therefore gets more than a few buckets only if each holds at least this much text.
_MIN_BUCKET_BYTES = 1 << 20
_FEW_BUCKETS = 8

_REPLY, _SEATING = range(2)
_COUNT_SCHEMA = (
    "bucket bigint, words binary, used binary, pairs binary, once binary, n_tokens bigint, "
    "n_words bigint"
)
_SWEEP_SCHEMA = f"{PACK_SCHEMA}, kind bigint, sweep bigint, customers bigint, tables bigint, mass double"
_MODEL_SCHEMA = "bucket bigint, kind bigint, keys binary, facts binary"


class _ParentRestaurant(NamedTuple):
    """Parent restaurant totals after a sweep. `mass` normalises word masses to probabilities."""

    customers: int
    tables: int
    mass: float


class _Pairs(NamedTuple):
    """The repeated pairs in a bucket. `contexts` and `dishes` index into the sorted `words`."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, bucket_data: pa.Table) -> "_Pairs":
        words = unpack(bucket_data["used"], np.uint64)
        pair_data = unpack(bucket_data["pairs"], np.int64)
        return cls(words.values, *pair_data.values.reshape(3, -1))


def _sum_counts(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort rows by `keys` and sum the counts of adjacent rows that match on all other fields.

    Merging on the key alone could combine colliding pairs, giving a word more customers than
    occurrences.
    """
    rows = rows.take(np.argsort(keys))
    offsets = run_offsets(*(rows[name] for name in rows.dtype.names if name != "count"))
    aggregated = rows.take(offsets[:-1])
    aggregated["count"] = np.diff(lengths_to_offsets(rows["count"])[offsets])
    return aggregated


def _single_row_table(**columns) -> pa.Table:
    return pa.Table.from_pylist([columns])


def _get_bucket(rows: pa.Table) -> int:
    return rows["bucket"][0].as_py()


@dataclass(frozen=True)
class _Sampler:
    """Executor-side sampling steps. Draws are seeded by sweep and bucket for reproducibility."""

    prior: Prior
    buckets: int
    seed: int

    def random(self, sweep: int, bucket: int, kind: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, bucket, kind])

    def keys(self, pairs: np.ndarray) -> np.ndarray:
        return pair_keys(pairs["context"], pairs["word"], self.buckets)

    def send_counts(self, batches):
        """Emit partial word and pair counts by bucket. Sorting pairs by context reduces pack size."""
        for chunk in rechunk_batches(batches, BLOCK_BYTES):
            tokens = tokenize(chunk["text"]).values
            words, counts = np.unique(tokens, return_counts=True)
            rows = records(_WORD_DTYPE, len(words), word=words, count=counts)
            yield from partition_into_packs(
                rows, assign_buckets(words, self.buckets), kind=WORDS
            ).to_batches()
            rows = records(
                _PAIR_DTYPE,
                len(tokens),
                context=np.roll(tokens, 1),
                word=tokens,
                count=1,
            )
            rows = _sum_counts(rows, rows["context"] ^ tokens >> np.uint64(16))
            yield from partition_into_packs(
                rows, assign_buckets(self.keys(rows), self.buckets), kind=PAIRS
            ).to_batches()

    def sum_counts(self, messages: pa.Table) -> pa.Table:
        """Aggregate a bucket's word counts, repeated pairs and singleton pair keys (`once`)."""
        is_word = pc.equal(messages["kind"], WORDS)
        rows = unpack(messages["pack"].filter(is_word), _WORD_DTYPE).values
        words = _sum_counts(rows, rows["word"])
        rows = unpack(messages["pack"].filter(pc.invert(is_word)), _PAIR_DTYPE).values
        pairs = _sum_counts(rows, rows["context"] * GOLDEN_RATIO_64 + rows["word"])
        is_singleton = pairs["count"] == 1
        repeated = pairs.compress(~is_singleton)
        pair_words, word_idx = np.unique(
            np.append(repeated["context"], repeated["word"]), return_inverse=True
        )
        return _single_row_table(
            bucket=_get_bucket(messages),
            words=pack(words),
            used=pack(pair_words),
            pairs=pack(np.append(word_idx, repeated["count"])),
            once=pack(np.sort(self.keys(pairs)[is_singleton])),
            n_tokens=int(words["count"].sum()),
            n_words=len(words),
        )

    def seat(
        self,
        sweep: int,
        total_mass: float,
        bucket: int,
        pairs: _Pairs,
        replies: pa.Table,
    ) -> np.ndarray:
        """Sample table counts for repeated pairs. Sweep 0 initialises each pair with one table.

        A sweep's replies contain each of the bucket's words exactly once.
        """
        if sweep == 0:
            return np.ones(len(pairs.counts), np.int64)
        previous_replies = replies["pack"].filter(pc.equal(replies["sweep"], sweep - 1))
        aux_vars = unpack(previous_replies, _AUXILIARY_DTYPE).values
        aux_vars = aux_vars.take(np.argsort(aux_vars["word"]))
        context_rates = aux_vars["readiness"][pairs.contexts].astype(np.float64)
        parent_probs = aux_vars["mass"][pairs.dishes] / total_mass
        rates = self.prior.discount * context_rates * parent_probs
        rng = self.random(sweep, bucket, PAIRS)
        return sample_table_counts(pairs.counts, rates, self.prior.discount, rng)

    def reseat_pairs(
        self, sweep: int, total_mass: float, bucket_data: pa.Table, replies: pa.Table
    ) -> pa.Table:
        words, *role_indices, counts = pairs = _Pairs.read(bucket_data)
        joined_counts = counts - self.seat(
            sweep, total_mass, _get_bucket(bucket_data), pairs, replies
        )
        as_context, as_dish = (
            np.bincount(indices, joined_counts, len(words)) for indices in role_indices
        )
        sums = records(
            _JOINED_DTYPE,
            len(words),
            word=words,
            as_context=as_context,
            as_dish=as_dish,
        )
        return partition_into_packs(
            sums, assign_buckets(words, self.buckets), sender=_get_bucket(bucket_data)
        )

    def reseat_words(
        self,
        sweep: int,
        previous_tables: int,
        vocab_size: int,
        bucket_data: pa.Table,
        messages: pa.Table,
    ) -> pa.Table:
        """Resample the parent seating and reply to each sender with its words' new auxiliary variables."""
        prior = self.prior
        rng = self.random(sweep, _get_bucket(bucket_data), WORDS)
        words = unpack(bucket_data["pack"], _WORD_DTYPE).values
        sums = unpack(messages["pack"], _JOINED_DTYPE)
        word_idx = np.searchsorted(
            np.ascontiguousarray(words["word"]), sums.values["word"]
        )
        own_tables, customers = (
            words["count"]
            - np.bincount(word_idx, sums.values[role], len(words)).astype(np.int64)
            for role in ("as_context", "as_dish")
        )
        new_table_rate = (
            prior.parent_strength + prior.parent_discount * previous_tables
        ) / vocab_size
        tables = sample_table_counts(
            customers, np.full(len(words), new_table_rate), prior.parent_discount, rng
        )
        aux_vars = records(
            _AUXILIARY_DTYPE,
            len(words),
            word=words["word"],
            readiness=rng.gamma(prior.strength / prior.discount + own_tables),
            mass=rng.gamma(customers - prior.parent_discount * tables) + new_table_rate,
        )
        replies = pack_lists(Ragged(aux_vars.take(word_idx), sums.offsets))
        seating_row = {
            "bucket": _get_bucket(bucket_data),
            "pack": pack(np.concatenate([own_tables, customers, tables])),
            "kind": _SEATING,
            "sweep": sweep,
            "customers": int(customers.sum()),
            "tables": int(tables.sum()),
            "mass": float(aux_vars["mass"].sum(dtype=np.float64)),
        }
        reply_rows = (
            {"bucket": sender, "pack": reply, "kind": _REPLY, "sweep": sweep}
            for sender, reply in zip(
                messages["sender"].to_pylist(), replies, strict=True
            )
        )
        return pa.Table.from_pylist([seating_row, *reply_rows])

    def store_pairs(
        self, mass_by_sweep: dict[int, float], bucket_data: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Build a bucket's pair statistics. Recomputing the retained draws is cheaper than storing them."""
        words, contexts, dishes, counts = pairs = _Pairs.read(bucket_data)
        singleton_keys = unpack(bucket_data["once"], np.uint64).values
        draws = (
            self.seat(*sample, _get_bucket(bucket_data), pairs, replies)
            for sample in mass_by_sweep.items()
        )
        repeated_stats = records(
            PAIR_STATS_DTYPE, len(counts), count=counts, tables=sum(draws)
        )
        singleton_stats = records(
            PAIR_STATS_DTYPE, len(singleton_keys), count=1, tables=len(mass_by_sweep)
        )
        keys = np.concatenate(
            [pair_keys(words[contexts], words[dishes], self.buckets), singleton_keys]
        )
        order = np.argsort(keys, kind="stable")
        stats = np.concatenate([repeated_stats, singleton_stats]).take(order)
        return _single_row_table(
            bucket=_get_bucket(bucket_data),
            kind=PAIRS,
            keys=pack(keys[order]),
            facts=pack(stats),
        )

    @staticmethod
    def store_words(bucket_data: pa.Table, seatings: pa.Table) -> pa.Table:
        words = unpack(bucket_data["pack"], _WORD_DTYPE).values
        draws = unpack(seatings.sort_by("sweep")["pack"], np.int64).values
        own_tables, customers, tables = draws.reshape(len(seatings), 3, -1).transpose(
            1, 2, 0
        )
        seating_fields = {
            "own_tables": own_tables,
            "customers": customers,
            "tables": tables,
        }
        stats = records(
            make_word_stats_dtype(len(seatings)),
            len(words),
            count=words["count"],
            **seating_fields,
        )
        return _single_row_table(
            bucket=_get_bucket(bucket_data),
            kind=WORDS,
            keys=pack(words["word"]),
            facts=pack(stats),
        )


def fit_language_model(
    documents: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on each row's full `text`, retaining `samples` sweeps after `burn_in` sweeps.

    Rows are not deduplicated. A null or empty text consists of the end token only. A model fitted
    on an empty table has an empty vocabulary and assigns probability 1 to every token. Other
    columns are ignored.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "At least one sample is needed, and the burn-in cannot be negative"
        )
    spark = documents.sparkSession
    texts = prepare_for_udf(documents.select("text"))
    text_bytes = count_text_bytes(documents)
    max_buckets = max(text_bytes // _MIN_BUCKET_BYTES, _FEW_BUCKETS)
    sampler = _Sampler(
        prior,
        min(compute_num_partitions(spark, text_bytes, BLOCK_BYTES), max_buckets),
        seed,
    )
    apply_per_bucket = partial(per_group, ["bucket"])
    with staging_area(spark) as stage:
        messages = texts.mapInArrow(sampler.send_counts, f"{PACK_SCHEMA}, kind bigint")
        counts_df = stage(apply_per_bucket(sampler.sum_counts, _COUNT_SCHEMA, messages))
        pairs = counts_df.select("bucket", "used", "pairs", "once")
        words = counts_df.where("n_words > 0").selectExpr("bucket", "words AS pack")
        sums = counts_df.selectExpr("sum(n_tokens)", "sum(n_words)")
        num_tokens, num_distinct = (value or 0 for value in sums.first())

        sweeps = [spark.createDataFrame([], _SWEEP_SCHEMA).limit(0)]
        parents = [_ParentRestaurant(0, num_distinct, 1.0)]
        for sweep in range(1 + burn_in + samples):
            resample_pairs = partial(sampler.reseat_pairs, sweep, parents[-1].mass)
            replies = sweeps[-1].where(f"kind = {_REPLY}")
            messages = apply_per_bucket(
                resample_pairs,
                f"{PACK_SCHEMA}, sender bigint",
                pairs.drop("once"),
                replies,
            )
            resample_words = partial(
                sampler.reseat_words, sweep, parents[-1].tables, num_distinct + 1
            )
            sweeps.append(
                stage(apply_per_bucket(resample_words, _SWEEP_SCHEMA, words, messages))
            )
            sums = sweeps[-1].selectExpr(
                "sum(customers)", "sum(tables)", "float(sum(mass))"
            )
            parents.append(_ParentRestaurant(*(value or 0 for value in sums.first())))

        # In both `sweeps` and `parents`, entry i is the input of sweep i and entry i + 1 its output.
        mass_by_sweep = {
            sweep: parents[sweep].mass for sweep in range(1 + burn_in, len(parents) - 1)
        }
        replies = reduce(DataFrame.union, sweeps[-samples - 1 : -1]).where(
            f"kind = {_REPLY}"
        )
        seatings = reduce(DataFrame.union, sweeps[-samples:]).where(
            f"kind = {_SEATING}"
        )
        pair_stats = apply_per_bucket(
            partial(sampler.store_pairs, mass_by_sweep), _MODEL_SCHEMA, pairs, replies
        )
        model_df = materialize(
            pair_stats.union(
                apply_per_bucket(sampler.store_words, _MODEL_SCHEMA, words, seatings)
            )
        )
    customers, tables, _ = zip(*parents[-samples:], strict=True)
    return LanguageModel(
        model_df,
        Totals(prior, sampler.buckets, num_tokens, num_distinct, customers, tables),
    )
