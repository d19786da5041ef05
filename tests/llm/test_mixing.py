import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from millwatch.llm import queries
from millwatch.llm.mixing import compute_document_sizes, plan_mix, replicate_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, read_rows, split_words


def expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(weights.pop(source) * scale, 2 * sizes[source])
    return targets


def assert_standard_mix(plan, documents):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in documents:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _, _ in documents
    )
    for source, target in expected_targets(sizes).items():
        rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(math.floor(rate) <= row.copies <= math.ceil(rate) for row in rows)
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_query_meets_targets_and_is_deterministic(spark, capture):
    plan_df = queries.source_mix(spark, capture)
    assert_standard_mix(
        plan_df.collect(), [tuple(row.values())[:4] for row in read_rows(capture)]
    )
    assert sorted(queries.source_mix(spark, capture).collect()) == sorted(
        plan_df.collect()
    )


def test_handles_skewed_null_and_zero_size_sources(spark, many_tasks):
    sources = ["hot"] * 5 + ["Z", "a", "", None, "￿", "🙂"]
    rows = [(i, "w " * (i % 7), None, sources[i % 11]) for i in range(900)]
    rows += [(i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    rows.append((-1, None, None, "wordless"))
    plan_df = queries.plan_standard_mix(
        frame(spark, [*rows, rows[5], (None, "no id", "en", "a")])
    )
    assert_standard_mix(plan_df.collect(), rows)


def test_replication_preserves_schema_and_excludes_unweighted_sources(spark):
    docs_df = frame(spark, [(i, "two words", "en", "abc"[i % 3]) for i in range(60)])
    weights_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1)], "source string, weight int"
    )
    mixed_df = replicate_documents(
        docs_df,
        plan_mix(compute_document_sizes(docs_df), weights_df, max_epochs=3, seed=5),
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 45, "b": 15}


def test_different_seeds_sample_different_documents(spark):
    sizes_df = compute_document_sizes(frame(spark, [(i, "word") for i in range(200)]))
    weights_df = spark.createDataFrame([("web", 1)], "source string, weight int")
    plans = (plan_mix(sizes_df, weights_df, share=0.02, seed=seed) for seed in (1, 2))
    first_ids, second_ids = (
        {row.doc_id for row in df.where("copies > 0").collect()} for df in plans
    )
    assert len(first_ids) == len(second_ids) == 4 and first_ids != second_ids


def test_empty_input_returns_empty_mix(spark):
    assert (
        replicate_documents(
            frame(spark, []), queries.plan_standard_mix(frame(spark, []))
        ).collect()
        == []
    )
