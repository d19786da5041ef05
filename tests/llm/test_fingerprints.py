import math
import zlib

import pyarrow as pa
import pytest

from millwatch.llm import fingerprints
from millwatch.llm.corpus import read_documents
from millwatch.operators.frames import derive
from tests.llm.corpora import EDGE_CASE_TEXTS, frame


def reference_digest(text):
    data, counts = (text or "").encode(), [0] * 256
    for start in range(len(data)):
        window = data[start : start + 5].ljust(5, b"\0")
        for triplet, [multiplier] in zip(
            fingerprints.TRIPLETS, fingerprints.MULTIPLIERS.tolist()
        ):
            counts[
                sum(window[offset] << 8 * offset for offset in triplet)
                * multiplier
                % 2**64
                >> 56
            ] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    body = sum(
        sum(n > quartile for quartile in quartiles) << 2 * bucket
        for bucket, n in enumerate(counts)
    )
    header = f"{zlib.crc32(data) % 2**16:04x}{int(math.log(len(data) + 1, 1.1)):02x}"
    return header + body.to_bytes(64, "little").hex()


def test_fingerprint_matches_reference_digest_for_every_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "a rival"), (None, "no id")]
    actual = fingerprints.fingerprint_documents(frame(spark, rows)).collect()
    expected = [(doc_id, reference_digest(text)) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert fingerprints.fingerprint_documents(frame(spark, [])).collect() == []


def test_distance_sums_components_and_is_bounded():
    zeros = "00" * 67
    digests = [
        zeros,
        "0001" + zeros[4:],
        "000005" + zeros[6:],
        zeros[2:] + "1b",
        "ff" * 67,
        None,
    ]
    left = pa.array([zeros] * len(digests))
    right = pa.array(digests)
    expected = [0, 1, 5, 1 + 2 + 6, fingerprints.MAX_DIFFERENCE, None]
    assert fingerprints.differences(left, right).to_pylist() == expected
    assert fingerprints.differences(right, left).to_pylist() == expected
    with pytest.raises(ValueError, match="134"):
        fingerprints.differences(pa.array(["00"]), pa.array([zeros]))


def test_similarity_decreases_with_edit_size(spark, capture):
    versions = derive(
        read_documents(spark, capture).where("n_chars > 500"),
        same="text",
        touched="concat('A new first line. ', text)",
        halved="concat(left(text, n_chars div 2), reverse(right(text, n_chars div 2)))",
        mirrored="reverse(text)",
        fingerprint="0",
    )
    version_columns = "same", "touched", "halved", "mirrored"
    rows = fingerprints.compare_versions(versions, *version_columns).collect()
    assert all(
        row.near_same == 1 > row.near_touched and row.near_mirrored >= 0 for row in rows
    )
    monotonic_count = sum(
        row.near_touched > row.near_halved > row.near_mirrored for row in rows
    )
    assert monotonic_count > 0.98 * len(rows)
