"""Readers for document tables and helpers shared by the corpus operators."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm.words import CHUNK_BYTES
from millwatch.operators.frames import ensure_parallelism

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM_SCHEMA = "item_id bigint, text string"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{directory}/documents.parquet")


def read_benchmark(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_ITEM_SCHEMA).parquet(
        f"{directory}/benchmark.parquet"
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, for operators that use it as a unique key.

    Rows with a null id are dropped. For each id, the row with the lexicographically greatest text
    is kept; the other columns break ties. Text is shuffled only if an id-only check finds duplicates.
    """
    with_id = documents.where("doc_id IS NOT NULL")
    if with_id.groupBy("doc_id").count().where("count > 1").count() == 0:
        return with_id
    max_row = F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
    candidates = with_id.selectExpr("doc_id", "struct(*) AS row")
    return candidates.groupBy("doc_id").agg(max_row).select("row.*")


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Limit the session's Arrow batches to `CHUNK_BYTES`, unless a limit is already configured.

    The default allows batches of up to 64 MB, and an executor holds several copies off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)
    return spark


def prepare_for_udf(texts: DataFrame) -> DataFrame:
    """Prepare texts for a Python UDF: use small Arrow batches and partition across all cores."""
    use_small_batches(texts.sparkSession)
    return ensure_parallelism(texts)


def total(df: DataFrame, expression: str) -> int:
    return df.selectExpr(f"sum({expression})").first()[0] or 0


def count_text_bytes(documents: DataFrame) -> int:
    return total(documents, "octet_length(text)")


def compute_num_partitions(spark: SparkSession, total_size: int, per_part: int) -> int:
    """Return `ceil(total_size / per_part)`, but no fewer than `spark.sql.shuffle.partitions`."""
    return max(
        -(-total_size // per_part), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that caches `factory(*args)` in each Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
