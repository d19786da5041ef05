"""Ready-made queries over a folder that holds `documents.parquet` and `benchmark.parquet`."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm.arrays import Ragged
from millwatch.llm.corpus import read_benchmark, read_documents, get_tokenizer_path
from millwatch.llm.decontamination import Decontamination
from millwatch.llm.jaccard_join import JaccardJoin
from millwatch.llm.language_id import fit_tagger, identify_languages
from millwatch.llm.licenses import scan_licenses
from millwatch.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from millwatch.llm.pitman_yor import fit_language_model
from millwatch.llm.substring_dedup import SubstringDedup
from millwatch.llm.token_counts import count_tokens
from millwatch.llm.token_files import read_token_files, write_token_files
from millwatch.operators.frames import derive
from millwatch.storage.scratch import new_scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def _holdout_predicate(folds: int) -> str:
    return f"crc32(string(doc_id)) % {folds} = 2"


def _compute_checksums(ids: Ragged) -> dict[str, pa.Array]:
    rows = range(len(ids.lengths))
    return {
        "ids_crc32": pa.array([zlib.crc32(ids.row(row)) for row in rows], pa.int64())
    }


def export_tokens(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write token files and read back each document's location, checksum and `folder`."""
    write_token_files(
        documents, output_dir, get_tokenizer_path(TRAINING_TOKENIZER), END_ID
    )
    checksums = read_token_files(
        documents.sparkSession, output_dir, _compute_checksums, "ids_crc32 bigint"
    )
    return checksums.withColumn("folder", F.lit(output_dir))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    sizes = compute_document_sizes(documents)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the token files and a checksum of its token IDs."""
    return export_tokens(read_documents(spark, data_dir), new_scratch_path(spark)).drop(
        "folder"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels from training."""
    documents = read_documents(spark, data_dir)
    holdout_predicate = _holdout_predicate(folds=4)
    predictions = identify_languages(
        documents, fit_tagger(documents.where(f"NOT ({holdout_predicate})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{holdout_predicate} AS held_out", *predictions.columns[1:]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document quotes a benchmark item, and identify the item."""
    return Decontamination().flag(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_standard_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return derive(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model, holding out a seventh of them from training."""
    documents = read_documents(spark, data_dir)
    holdout_predicate = _holdout_predicate(folds=7)
    model = fit_language_model(documents.where(f"NOT ({holdout_predicate})"))
    return model.score(documents).selectExpr(
        "doc_id",
        f"{holdout_predicate} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.totals.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a hash of each remaining text."""
    deduplicated = SubstringDedup().remove(read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with their positions."""
    return scan_licenses(read_documents(spark, data_dir))
