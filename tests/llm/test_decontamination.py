import pytest

from millwatch.llm import queries
from millwatch.llm.corpus import BENCHMARK_ITEM_SCHEMA
from millwatch.llm.decontamination import Decontamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    random_words,
    read_rows,
    read_texts,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{} buys {} {} of flour and gives {} of them to {}, who bakes bread with it. "
    "How much flour does {} have left after {} has taken that share?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12", "kg", "5", "Anna", "Tom", "Anna"
)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (2, BENCHMARK_QUESTION),
    (3, "which river flows through the valley?"),
    (4, "what is it"),
    (5, None),
    (6, "continue 1 1 2 3 5 8 13 21 34 55 89 144 233"),
]


def quoted(passage):
    return " ".join([*random_words(passage, 300), passage, *random_words(0, 20)])


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA)


CASES = {
    "verbatim": (BENCHMARK_QUESTION, 1, 0),
    "upper case and other punctuation": (
        BENCHMARK_QUESTION.upper().replace(" ", "!! \n"),
        1,
        0,
    ),
    "new parameters": (
        QUESTION_TEMPLATE.format("Li", "7.5", "pounds", "two", "Bo", "Li", "Bo"),
        1,
        5,
    ),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Li", "7", "tons", "2", "Bo", "Eve", "Max"),
        None,
        0,
    ),
    "two names merged": (
        QUESTION_TEMPLATE.format("Li", "7", "tons", "2", "Li", "Li", "Li"),
        None,
        0,
    ),
    "thirteen words": (" ".join(BENCHMARK_QUESTION.split()[4:17]), 1, 0),
    "twelve words": (" ".join(BENCHMARK_QUESTION.split()[4:16]), None, 0),
    "a short item": ("Which river flows through the valley", 3, 0),
    "an item too short to tell": ("what is it", None, 0),
    "numbers word for word": (BENCHMARK_ITEMS[5][1], 6, 0),
    "any other numbers": ("continue 9 8 7 6 5 4 3 2 1 0 11 12 13", None, 0),
}


@pytest.fixture(scope="module")
def flagged(spark):
    texts = [*(quoted(passage) for passage, _, _ in CASES.values()), *EDGE_CASE_TEXTS]
    return collect_by_id(
        Decontamination().flag(frame(spark, enumerate(texts)), benchmark(spark))
    )


@pytest.mark.parametrize(("doc_id", "case"), list(enumerate(CASES)))
def test_flags_only_passages_matching_a_benchmark_item(flagged, doc_id, case):
    _, item_id, changed_slots = CASES[case]
    row = flagged[doc_id]
    assert (row.contaminated, row.item_id) == (item_id is not None, item_id)
    assert row.changed_slots == changed_slots


def test_coverage_is_fraction_of_item_and_edge_cases_are_not_flagged(flagged):
    assert [flagged[doc_id].coverage for doc_id in (0, 2, 5)] == [
        1,
        1,
        13 / len(BENCHMARK_QUESTION.split()),
    ]
    assert not any(
        row.contaminated for row in flagged.values() if row.doc_id >= len(CASES)
    )


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    # These questions are synthetic test data.
    trip_template = "{} drives {} hours at {} mph and {} hours at {} mph. How many miles does {} drive?"
    mean_template = "What is the mean of" + " {}" * 20
    multi_leg_trip = "he goes " + " and ".join(
        f"{n} hours at {10 * n} mph" for n in range(2, 7)
    )
    items = [
        trip_template.format("John", 3, 60, 2, 45, "John"),
        mean_template.format(*range(20)),
        multi_leg_trip,
    ]
    no_match = (None, 0, 0)
    expected = {
        trip_template.format("Omar", 4, 50, 5, 35, "Omar"): (0, 19, 5),
        trip_template.format("Omar", 4, 50, 5, 35, "Lena").replace(
            "hours", "days", 1
        ): no_match,
        mean_template.format(*range(100, 120)): (1, 25, 20),
        " ".join(map(str, range(100, 400))): no_match,
        multi_leg_trip: (2, 31, 0),
    }
    documents = frame(spark, enumerate(map(quoted, expected)))
    flagged = Decontamination().flag(
        documents, benchmark(spark, list(enumerate(items)))
    )
    actual = collect_by_id(flagged, "item_id", "matched_words", "changed_slots")
    assert actual == dict(enumerate(expected.values()))


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    contaminated = [
        (doc_id, f"{doc_id} said: {BENCHMARK_QUESTION}")
        for doc_id in [None, *range(10, 200)]
    ]
    documents = frame(
        spark, [(1, "clean"), (1, "clean"), (2, None), (10, "a rival"), *contaminated]
    )
    clean_df = Decontamination().drop_contaminated(
        documents, benchmark(spark, [(None, BENCHMARK_QUESTION)])
    )
    assert clean_df.dtypes == documents.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 1, 2]


def test_handles_empty_documents_or_benchmark(spark):
    assert Decontamination().flag(frame(spark, []), benchmark(spark)).collect() == []
    flagged = Decontamination().flag(
        frame(spark, [(1, BENCHMARK_QUESTION)]), benchmark(spark, [])
    )
    assert flagged.collect() == [(1, False, None, 0, 0.0, 0)]


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, capture):
    items = [row["text"].casefold() for row in read_rows(capture, "benchmark")]
    expected = {
        doc_id: (any(item in text.casefold() for item in items),)
        for doc_id, text in read_texts(capture).items()
    }
    assert (
        collect_by_id(queries.benchmark_contamination(spark, capture), "contaminated")
        == expected
    )
    assert (True,) in expected.values()
