"""Locality-sensitive document fingerprints: similar texts get similar digests.

Based on Oliver et al., "TLSH - A Locality Sensitive Hash" (2013). Byte triplets from a five-byte
sliding window are hashed into buckets, and the digest stores the quartile of each bucket's count.
The hash function and layout are custom, so digests are not compatible with those of other tools.
A digest is 134 hexadecimal digits: two checksum bytes, one byte for the log-scaled length, and
two bits for each of 256 buckets.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.llm.arrays import mix64
from millwatch.llm.corpus import prepare_for_udf, use_small_batches
from millwatch.llm.words import sliding_uint64_view, map_chunks, utf8_bytes

BUCKETS = 256

# Byte offsets of the six triplets that include the window's first byte.
TRIPLETS = [(0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4)]
MULTIPLIERS = mix64(np.arange(len(TRIPLETS)))[:, None] | np.uint64(1)

# Logarithm base used to encode the length byte.
LENGTH_STEP = 1.1

# The cost is the distance between two quartiles, doubled for the lowest versus the highest.
_QUARTILE_COSTS = np.array([0, 1, 2, 6])
_LENGTH_COST_LIMIT = 48

# Distances are capped at this value. Unrelated texts score about 400.
MAX_DIFFERENCE = 512

_DIGEST = np.dtype(
    [("checksum", ">u2"), ("length", "u1"), ("quartiles", "u1", BUCKETS // 4)]
)
_MASKS = np.array(
    [[sum(0xFF << 8 * pos for pos in triplet)] for triplet in TRIPLETS], np.uint64
)
_SHIFTS = np.arange(0, 8, 2)
_FIELDS = np.arange(256)[:, None] >> _SHIFTS & 3
_BYTE_COSTS = (
    _QUARTILE_COSTS[abs(_FIELDS[:, None] - _FIELDS)].sum(axis=2).astype(np.uint8)
)
_WINDOWS_PER_BATCH = 2048


def bucket_counts(text_bytes: np.ndarray) -> np.ndarray:
    """Count triplet hashes per bucket, with a window starting at every byte.

    The text is zero-padded, so even a single byte has a digest.
    """
    counts = np.zeros(BUCKETS, np.int64)
    windows = sliding_uint64_view(text_bytes)[:-1]
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        hashes = windows[start : start + _WINDOWS_PER_BATCH].copy() & _MASKS
        hashes *= MULTIPLIERS
        hashes >>= np.uint64(56)
        counts += np.bincount(hashes.view(np.int64).reshape(-1), minlength=BUCKETS)
    return counts


def digests(texts: pa.Array) -> pa.Array:
    """Compute the hexadecimal digest of each text."""
    data = utf8_bytes(texts)
    rows = [data.row(index) for index in range(len(texts))]
    counts = np.array([bucket_counts(row) for row in rows]).reshape(len(rows), BUCKETS)
    thresholds = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartiles = sum(counts > threshold[:, None] for threshold in thresholds.T)

    result = np.zeros(len(rows), _DIGEST)
    result["checksum"] = [zlib.crc32(row) & 0xFFFF for row in rows]
    result["length"] = np.log1p(data.lengths) / np.log(LENGTH_STEP)
    result["quartiles"] = (
        quartiles.reshape(len(rows), BUCKETS // 4, 4) << _SHIFTS
    ).sum(axis=2)
    return pa.array([digest.tobytes().hex() for digest in result], pa.string())


def _parse(hex_digests: pa.Array) -> np.ndarray:
    strings = hex_digests.fill_null("00" * _DIGEST.itemsize).to_pylist()
    if any(len(string) != 2 * _DIGEST.itemsize for string in strings):
        raise ValueError(f"A fingerprint has {2 * _DIGEST.itemsize} hexadecimal digits")
    return np.frombuffer(bytes.fromhex("".join(strings)), _DIGEST)


def differences(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return digest distances from 0 (equal) to `MAX_DIFFERENCE`, or null if either is null."""
    lhs, rhs = _parse(left), _parse(right)
    distance = _BYTE_COSTS[lhs["quartiles"], rhs["quartiles"]].sum(
        axis=1, dtype=np.int64
    )
    distance += np.minimum(
        abs(lhs["length"].astype(np.int64) - rhs["length"]), _LENGTH_COST_LIMIT
    )
    distance += lhs["checksum"] != rhs["checksum"]
    null_mask = np.asarray(left.is_null()) | np.asarray(right.is_null())
    return pa.array(np.minimum(distance, MAX_DIFFERENCE), mask=null_mask)


def fingerprint(text: Column | str) -> Column:
    """Return a column with the digest of each full text, treating null as an empty string."""

    @F.arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        return map_chunks(digests, texts)

    return quartile_digest(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity score from 0 (maximum distance) to 1 (equal fingerprints)."""
    return 1 - F.arrow_udf(differences, "bigint")(left, right) / MAX_DIFFERENCE


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` per row, regardless of id. Other columns are ignored."""
    texts_df = prepare_for_udf(documents.select("doc_id", "text"))
    return texts_df.select("doc_id", fingerprint("text").alias("fingerprint"))


def compare_versions(documents: DataFrame, *versions: str) -> DataFrame:
    """Score the similarity of `text` to other text columns, such as one from an earlier crawl.

    Adds `fingerprint`, plus `<version>_fingerprint` and `near_<version>` for each named column,
    overwriting existing columns with those names. Null texts are treated as empty. Each row is
    processed independently.
    """
    use_small_batches(documents.sparkSession)
    fingerprint_cols = {
        f"{version}_fingerprint": fingerprint(version) for version in versions
    }
    fingerprints_df = documents.withColumns(
        {"fingerprint": fingerprint("text")} | fingerprint_cols
    )
    return fingerprints_df.withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )
