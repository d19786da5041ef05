"""Store a tokenized corpus as binary shards for model training.

Token ids are remapped to their corpus frequency rank, so the most frequent take one byte, and
the ranks are stored with the `stream_vbyte` variable-length encoding. Directory layout:

    ranks.u32      the token id of each rank, as little-endian 32-bit integers
    shards/*.svb   concatenated frames of documents
    index/         a Parquet table of the frames: `file`, `offset`, `length` in bytes, `n_tokens`,
                   and `start`, the number of tokens in all preceding frames

A frame consists of a header (magic bytes and document count), one entry per document (id, id
validity flag and token count), all control bytes, and finally all data bytes.

Each task attempt writes uniquely named shards. The index is written last and references only
shards from successful attempts, so a lost executor leaves at most orphan files that are never read.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm.arrays import Ragged, lengths_to_offsets
from millwatch.llm.corpus import (
    compute_num_partitions,
    cache_per_worker,
    count_text_bytes,
    use_small_batches,
)
from millwatch.llm.exchange import pack, records, unpack
from millwatch.llm.stream_vbyte import control_size, decode, encode
from millwatch.llm.text_encoder import TextEncoder
from millwatch.llm.words import rechunk_batches
from millwatch.operators.frames import aggregate, derive
from millwatch.storage.filesystem import list_names, get_fs_and_path, make_folder
from millwatch.storage.scratch import staging_area

SHARD_BYTES = 32 << 20
_FRAME_BYTES = 4 << 20

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sI"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_ENCODED_FRAME_SCHEMA = "slice int, frame int, entries binary, ids binary, seen array<bigint>, n array<bigint>"
_WRITTEN_FRAME_SCHEMA = "slice bigint, frame bigint, file string, offset bigint, length bigint, n_tokens bigint"
_INDEX_SCHEMA = (
    "file string, offset bigint, length bigint, n_tokens bigint, start bigint"
)


def encode_frame(entries: np.ndarray, ranks: np.ndarray) -> bytes:
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(entries))
    return b"".join([header, entries.tobytes(), *encode(ranks)])


def decode_frame(frame: bytes, id_of_rank: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Decode a frame into its document ids and each document's token ids."""
    magic, num_documents = struct.unpack_from(_HEADER_FORMAT, frame)
    if magic != _MAGIC:
        raise ValueError("Not a frame of token ids")
    entries = np.frombuffer(
        frame, _ENTRY_DTYPE, num_documents, struct.calcsize(_HEADER_FORMAT)
    )
    offsets = lengths_to_offsets(entries["n_tokens"])
    body = np.frombuffer(
        frame, np.uint8, offset=struct.calcsize(_HEADER_FORMAT) + entries.nbytes
    )
    control, data = np.split(body, [control_size(offsets[-1])])
    doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
    return doc_ids, Ragged(id_of_rank.take(decode(control, data, offsets[-1])), offsets)


def _resolve_file_system(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to the equivalent Arrow file system and path."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, folder)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return fs.LocalFileSystem(), uri.getPath()
    return fs.FileSystem.from_uri(uri.toString().replace("s3a://", "s3://", 1))


def _encode_slice(encoder: Callable[[], TextEncoder], end_id: int, batches):
    for frame_index, chunk in enumerate(rechunk_batches(batches, _FRAME_BYTES)):
        tokenized = encoder().encode(chunk["text"])
        ids = np.insert(tokenized.values, tokenized.offsets[1:], end_id)
        entries = records(
            _ENTRY_DTYPE,
            len(chunk),
            doc_id=chunk["doc_id"].fill_null(0),
            has_id=chunk["doc_id"].is_valid(),
            n_tokens=tokenized.lengths + 1,
        )
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "slice": chunk["slice"][:1],
                "frame": pa.array([frame_index], pa.int32()),
                "entries": [entries.tobytes()],
                "ids": [pack(ids)],
                "seen": [distinct_ids],
                "n": [counts[distinct_ids]],
            }
        )


def _ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Collect distinct token ids by descending frequency. Vocabulary size bounds the result."""
    counts = aggregate(
        encoded.selectExpr("inline(arrays_zip(seen, n))"), ["seen"], n="sum(n)"
    )
    ids, totals = (column.to_numpy() for column in counts.toArrow().columns)
    return ids[np.lexsort((ids, -totals))].astype("<u4")


def _write_shards(files: fs.FileSystem, root: str, id_of_rank: np.ndarray, batches):
    """Write one shard per run of consecutive frames in a slice, and yield the frame metadata."""
    rank_of_id = np.zeros(int(id_of_rank.max(initial=0)) + 1, np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (slice_id, _), run in groupby(
        enumerate(rows), lambda x: (x[1]["slice"], x[1]["frame"] - x[0])
    ):
        filename = f"{slice_id:06d}-{uuid.uuid4().hex}.svb"
        index_rows = []
        with files.open_output_stream(f"{root}/shards/{filename}") as shard:
            for _, row in run:
                ranks = rank_of_id.take(unpack([row["ids"]], np.uint32).values)
                frame = encode_frame(np.frombuffer(row["entries"], _ENTRY_DTYPE), ranks)
                location = {
                    "slice": slice_id,
                    "frame": row["frame"],
                    "file": filename,
                    "offset": shard.tell(),
                }
                index_rows.append(
                    location | {"length": shard.write(frame), "n_tokens": len(ranks)}
                )
        yield pa.RecordBatch.from_pylist(index_rows)


def _with_start_offsets(frames: DataFrame) -> DataFrame:
    """Add each frame's global token offset. The unpartitioned window sees only per-slice totals."""
    prefix_sum_sql = (
        "sum(n_tokens) OVER ({} ROWS UNBOUNDED PRECEDING) - n_tokens".format
    )
    slice_totals = aggregate(frames, ["slice"], n_tokens="sum(n_tokens)")
    slice_offsets = slice_totals.selectExpr(
        "slice", f"{prefix_sum_sql('ORDER BY slice')} AS base"
    )
    start_sql = f"base + {prefix_sum_sql('PARTITION BY slice ORDER BY frame')}"
    return derive(frames.join(slice_offsets, "slice"), start=start_sql).drop(
        "slice", "frame", "base"
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer_path` points to a definition for the `tokenizers` library. `folder` must be new or
    empty, and on a file system that both Spark and Arrow can access from every executor. Each
    shard covers about `shard_bytes` of input text.

    All rows are written, including duplicates. A null or empty text produces only `end_id`. Rows
    with the same `doc_id` are ordered by text hash, and null ids sort last.
    Empty input produces a folder with no shards. Other columns are ignored.
    """
    spark = use_small_batches(documents.sparkSession)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "spark_partition_id() AS read_by"
    )
    # Break ties by input partition id, so heavily duplicated rows spread across slices.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "read_by"]
    partitioned = texts.repartitionByRange(
        compute_num_partitions(spark, count_text_bytes(texts), shard_bytes), *sort_keys
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", "spark_partition_id() AS slice"
    )
    with staging_area(spark) as stage:
        encoded = stage(
            ordered.mapInArrow(
                partial(_encode_slice, encoder, end_id), _ENCODED_FRAME_SCHEMA
            )
        )
        id_of_rank = _ids_by_frequency(encoded)
        make_folder(spark, f"{folder}/shards")
        filesystem, root = _resolve_file_system(spark, folder)
        with filesystem.open_output_stream(f"{root}/ranks.u32") as ranks_file:
            ranks_file.write(id_of_rank.tobytes())
        write_partition = partial(_write_shards, filesystem, root, id_of_rank)
        frames = stage(
            encoded.drop("seen", "n").mapInArrow(write_partition, _WRITTEN_FRAME_SCHEMA)
        )
        _with_start_offsets(frames).write.parquet(f"{folder}/index")


def _to_token_id_column(ids: Ragged) -> dict[str, pa.Array]:
    return {"token_ids": Ragged(ids.values.astype(np.int64), ids.offsets).to_arrow()}


def read_token_files(
    spark: SparkSession,
    folder: str,
    convert: Callable[[Ragged], dict[str, pa.Array]] = _to_token_id_column,
    columns: str = "token_ids array<bigint>",
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `token_ids`.

    To replace `token_ids` with other `columns`, pass a `convert` function that computes them from
    the token ids of a frame's documents. The ids then never leave the task that decodes them.
    """
    filesystem, root = _resolve_file_system(spark, folder)

    def read_partition(batches) -> Iterator[pa.RecordBatch]:
        with filesystem.open_input_file(f"{root}/ranks.u32") as ranks_file:
            id_of_rank = np.frombuffer(ranks_file.read(), "<u4")
        for frame in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/shards/{frame['file']}") as shard:
                frame_bytes = shard.read_at(frame["length"], frame["offset"])
            doc_ids, ids = decode_frame(frame_bytes, id_of_rank)
            token_spans = {
                "start": frame["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
            }
            yield pa.record_batch({"doc_id": doc_ids} | token_spans | convert(ids))

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    partitioned = index.repartition(
        compute_num_partitions(spark, index.count(), per_part=16), "start"
    )
    return partitioned.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, {columns}"
    )
