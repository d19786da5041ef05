"""Corpus pipeline: language identification, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, including extra columns, and return an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from millwatch.llm.corpus import read_benchmark, read_documents
from millwatch.llm.decontamination import Decontamination
from millwatch.llm.jaccard_join import JaccardJoin
from millwatch.llm.language_id import fit_tagger, filter_by_language_score
from millwatch.llm.mixing import replicate_documents
from millwatch.llm.queries import export_tokens, plan_standard_mix
from millwatch.session import build_session
from millwatch.storage.scratch import materialize, staging_area, new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the `lang` labels.

    Documents whose text is null or has no letters are dropped. Unlabelled documents can still be
    kept, but at least some labels are needed to train the tagger.
    """
    return filter_by_language_score(docs, fit_tagger(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Rows with a null id are dropped, and rows that share an id are deduplicated.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that overlap with the benchmark. Null text never matches."""
    return Decontamination().drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id.

    Null is treated as a separate source. Rows with a null id are dropped, and duplicate ids are
    counted once.
    """
    return replicate_documents(docs, plan_standard_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, into new token files and return each row's location.

    Null text is encoded as just the end token id. Files are written to a new `folder` under
    `spark.checkpoint.dir`.
    """
    return export_tokens(docs, new_scratch_path(spark))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet`, storing each one's result before the next starts."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with staging_area(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    input_dir = parser.parse_args().tables
    token_index_df = run(build_session("corpus pipeline"), input_dir)
    token_index_df.groupBy("folder").agg({"*": "count", "n_tokens": "sum"}).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
