"""Shuffle small records as compressed binary packs.

Several operators shuffle about one record for every word of the corpus. As Spark rows, these would
be several times larger than the text. Each task therefore partitions its records into buckets and
emits one compressed row (a pack) per bucket. The number of buckets scales with the data, so a
bucket always fits in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from millwatch.llm.arrays import Ragged, find, run_offsets
from millwatch.llm.corpus import compute_num_partitions

PACK_SCHEMA = "bucket bigint, pack binary"
RECORDS_PER_BUCKET = 500_000

# Keys that occur at least this often in a chunk are pre-aggregated and salted to avoid bucket skew.
_HOT_KEY_THRESHOLD = 8
_ORDINARY, _SETTLED, _WITNESS = range(3)


def records(dtype: np.dtype, size: int, **fields) -> np.ndarray:
    """Build a structured array from the given fields, filling all other fields with zeros."""
    result = np.zeros(size, dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def pack(rows: np.ndarray) -> bytes:
    """Compress records, transposing them into byte planes so that unused bytes compress away."""
    return pack_lists(Ragged(rows, np.array([0, len(rows)])))[0]


def pack_lists(lists: Ragged) -> list[bytes]:
    """Compress each list into its own pack, reusing a single compressor."""
    rows = np.ascontiguousarray(lists.values)
    compress = zstandard.ZstdCompressor(level=1).compress
    row_bytes = rows.view(np.uint8).reshape(len(rows), rows.itemsize)
    bounds = pairwise(lists.offsets.tolist())
    return [
        compress(row_bytes[start:stop].T.copy().reshape(-1)) for start, stop in bounds
    ]


def unpack(packs: Iterable[bytes | pa.Scalar], dtype: np.dtype) -> Ragged:
    """Decompress packs into a ragged array with one list of records per pack."""
    width = np.dtype(dtype).itemsize
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(width, -1) for blob in packs
    ]
    offsets = np.cumsum([0, *(part.shape[1] for part in planes)])
    rows = np.empty((offsets[-1], width), np.uint8)
    for (start, stop), part in zip(pairwise(offsets), planes, strict=True):
        rows[start:stop] = part.T
    return Ragged(rows.reshape(-1).view(dtype), offsets)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its upper 32 bits."""
    return (keys.view(np.uint64) >> np.uint64(32)).view(np.int64) % num_buckets


def bucket_order(bucket_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by bucket, as in `partition_into_packs`."""
    return np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )


def partition_into_packs(
    rows: np.ndarray, bucket_ids: np.ndarray, **labels: int
) -> pa.Table:
    """Return one pack per non-empty bucket, with a constant column for each label."""
    order = bucket_order(bucket_ids)
    offsets = run_offsets(bucket_ids[order])
    packs = pack_lists(Ragged(rows.take(order), offsets))
    return pa.table(
        {
            "bucket": pa.array(bucket_ids[order[offsets[:-1]]], pa.int64()),
            "pack": pa.array(packs, pa.binary()),
            **{
                name: np.full(len(packs), value, np.int64)
                for name, value in labels.items()
            },
        }
    )


def per_group(
    keys: list[str], step: Callable[..., pa.Table], schema: str, *tables: DataFrame
) -> DataFrame:
    """Apply `step` to each bounded-size group of one DataFrame, or each cogroup of two."""
    first, *rest = (df.groupBy(*keys) for df in tables)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: step(left, right), schema
        )

    def apply_to_group(rows: pa.Table) -> pa.Table:
        return step(rows)

    return first.applyInArrow(apply_to_group, schema)


def make_entry_dtype(**payload: str) -> np.dtype:
    """Build the entry dtype for `Repeats`: a `key`, its occurrence `count` and payload fields.

    Two optional payload fields are special. `check` extends the key to 128 bits. With `probes`,
    a key qualifies only if at least one of its entries has that flag set.
    """
    return np.dtype([("key", "i8"), ("count", "i8"), ("role", "i1"), *payload.items()])


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort entries by key, and the group offsets in that order."""
    if "check" in entries.dtype.names:
        order = np.lexsort((entries["check"], entries["key"]))
        return order, run_offsets(entries["key"][order], entries["check"][order])
    order = np.argsort(entries["key"])
    return order, run_offsets(entries["key"][order])


@dataclass(frozen=True)
class Repeats:
    """Finds entries with duplicate keys among those generated from an entire table."""

    buckets: int

    @classmethod
    def sized_for(cls, spark: SparkSession, num_entries: int) -> "Repeats":
        return cls(compute_num_partitions(spark, num_entries, RECORDS_PER_BUCKET))

    def short_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Shorten hashes to a bucket id plus 32 bits, for use where collisions only cost time."""
        return (hashes % np.uint64(self.buckets << 32)).view(np.int64)

    def find(
        self,
        source_df: DataFrame,
        emit_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        dtype: np.dtype,
        least: int = 2,
    ) -> DataFrame:
        """Return the entries whose key's total count is `least` or more, with the total in `count`.

        A hot key sends one pre-aggregated entry per chunk to its bucket. Its entries in that chunk
        are always returned, with the chunk-level `count`. Routing depends on chunk boundaries, so
        rows are sorted by `doc_id` to keep task retries deterministic.
        """
        names = [name for name in dtype.names if name != "role"]
        schema = pa.schema([(name, pa.from_numpy_dtype(dtype[name])) for name in names])

        def map_partition(batches):
            for entries in emit_entries(batches):
                yield from self._route(
                    entries, max(least, _HOT_KEY_THRESHOLD)
                ).to_batches()

        def reduce_bucket(bucket):
            matches = self._select(unpack(bucket["pack"], dtype).values, least)
            return pa.table(
                [np.ascontiguousarray(matches[name]) for name in names], schema=schema
            )

        packs_df = source_df.sortWithinPartitions("doc_id").mapInArrow(
            map_partition, PACK_SCHEMA
        )
        return per_group(["bucket"], reduce_bucket, from_arrow_schema(schema), packs_df)

    def _route(self, entries: np.ndarray, hot_from: int) -> pa.Table:
        keys = np.sort(entries["key"])
        shifted_keys = keys[hot_from - 1 :]
        hot_keys = np.unique(shifted_keys[shifted_keys == keys[: len(shifted_keys)]])
        hot_indices = np.flatnonzero(find(hot_keys, entries["key"]) >= 0)
        order, offsets = _group_by_key(entries[hot_indices])
        groups = Ragged(hot_indices[order], offsets)
        groups = groups.take(np.flatnonzero(groups.lengths >= hot_from))

        aggregates = entries[groups.values[groups.offsets[:-1]]]
        aggregates["role"] = _WITNESS
        for name in {"count", "probes"} & set(entries.dtype.names):
            aggregates[name] = Ragged(
                entries[name][groups.values], groups.offsets
            ).sums()
        entries = np.concatenate([entries, aggregates])
        entries["role"][groups.values] = _SETTLED
        entries["count"][groups.values] = np.repeat(aggregates["count"], groups.lengths)

        bucket_ids = assign_buckets(entries["key"], self.buckets)
        bucket_ids[groups.values] = (
            bucket_ids[groups.values] + groups.places
        ) % self.buckets
        return partition_into_packs(entries, bucket_ids)

    @staticmethod
    def _select(entries: np.ndarray, least: int) -> np.ndarray:
        order, offsets = _group_by_key(entries)
        is_preaggregated = entries["role"] == _SETTLED

        def sum_over_key(values):
            sums = np.empty(len(entries), np.int64)
            sums[order] = np.repeat(
                Ragged(values[order], offsets).sums(), np.diff(offsets)
            )
            return sums

        counts = sum_over_key(np.where(is_preaggregated, 0, entries["count"]))
        is_match = (counts >= least) & (entries["role"] == _ORDINARY)
        if "probes" in entries.dtype.names:
            is_match &= sum_over_key(entries["probes"]) > 0
        entries["count"][is_match] = counts[is_match]
        return entries[is_match | is_preaggregated]
