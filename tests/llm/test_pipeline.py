from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millwatch.llm.token_files import read_token_files
from millwatch.storage.scratch import materialize
from tests.llm.corpora import frame, random_words, table

LEAKED_TEXT = " ".join(random_words("benchmark", 30))
CLEAN_DOCS = [
    (i, " ".join(random_words(i, 80)), "en", [None, "a", "b"][i % 3]) for i in range(30)
]
REJECTED_DOCS = [
    (100, None),
    (101, "123 456"),
    (102, CLEAN_DOCS[0][1]),
    (103, f"{CLEAN_DOCS[1][1]} again"),
    (None, "without an id"),
    (104, f"{' '.join(random_words(104, 20_000))} {LEAKED_TEXT}"),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(table(CLEAN_DOCS + REJECTED_DOCS), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAKED_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs_df := materialize(stage(spark, docs_df, data_dir)))


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = frame(spark, [*CLEAN_DOCS, CLEAN_DOCS[2], *REJECTED_DOCS])
    *stage_dfs, tokens_df = iter_stage_outputs(spark, docs_df, folder)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert language_filtered == Counter([*range(30), 2, 102, 103, None, 104])
    assert deduplicated == Counter([*range(30), 104])
    assert decontaminated == Counter(range(30))
    assert abs(mixed.total() - 45) <= 1 and max(mixed.values()) == 2

    stored_rows = (
        read_token_files(spark, tokens_df.first().folder).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored_rows] == sorted(mixed.elements())
    end_to_end_df = corpus_pipeline.run(spark, folder).drop("folder")
    assert sorted(end_to_end_df.collect()) == sorted(tokens_df.drop("folder").collect())


def test_every_stage_handles_empty_input(spark, folder):
    assert all(
        df.isEmpty() for df in iter_stage_outputs(spark, frame(spark, []), folder)
    )
