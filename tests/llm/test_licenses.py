import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwatch.llm import queries
from millwatch.llm.alignment import GAP, MATCH, MISMATCH, align
from millwatch.llm.license_texts import ALL_RIGHTS_RESERVED, STANDARD_TEMPLATES
from millwatch.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    random_words,
    read_texts,
)

INDEX = LicenseIndex(STANDARD_TEMPLATES, min_coverage=0.6)
MIT = STANDARD_TEMPLATES[0][1].split()
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def scan(text):
    return INDEX.scan(pa.array([text]))[0].as_py()


@given(SEQUENCES, SEQUENCES, st.integers(-5, 9), st.integers(0, 6))
def test_alignment_is_optimal_within_band(pattern, text, diagonal, band_radius):
    scores = {}
    for i, token in enumerate(pattern):
        for j in range(
            max(i + diagonal - band_radius, 0),
            min(i + diagonal + band_radius + 1, len(text)),
        ):
            pair_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if token == text[j] else MISMATCH
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
            scores[i, j] = max(0, pair_score, gap_score)
    alignment = align(np.array(pattern), np.array(text), diagonal, band_radius)
    assert alignment.score == max(scores.values(), default=0)
    assert (
        alignment.score
        <= MATCH * alignment.matched
        <= MATCH * (alignment.stop - alignment.start)
    )


@pytest.mark.parametrize(("before", "after"), [("", ""), ("🙂 é " * 500, "\nThe end.")])
def test_each_template_matches_itself_with_correct_span(before, after):
    for name, license_text in STANDARD_TEMPLATES:
        span = {"start": len(before), "stop": len(before) + len(license_text.strip())}
        assert scan(before + license_text.strip() + after) == [
            {"license": name, "coverage": 1} | span
        ]


def test_reworded_license_in_comment_matches_with_lower_coverage():
    words = [word if i % 10 else "other" for i, word in enumerate(MIT, 1)]
    words[40:46] = random_words(0, 14)
    [match] = scan("\n * ".join(words).lower())
    assert match["license"] == "MIT" and 0.8 < match["coverage"] < 0.9


def test_fragments_and_unknown_notices_do_not_match():
    for text in (
        " ".join(MIT[:50]),
        " ".join(sorted(MIT)),
        "Released under the XYZ License.",
    ):
        assert scan(text) == []


def test_reworded_notice_matches_by_name_and_version():
    cc_notice = (
        "Licensed under the Creative Commons Attribution {} International License"
    )
    expected = {
        "Licensed under the Apache License 2.0": [("Apache-2.0", 6 / 7)],
        cc_notice.format("4.0"): [("CC-BY-4.0", 6 / 7)],
        "Released under MIT license": [("MIT", 4 / 5)],
        cc_notice.format("3.0"): [],
        "Licensed under the Apache License, Version 1.1": [],
        "under the GNU Library General Public License, version 2": [],
        "Available at the MIT library": [],
    }
    for text, matches in expected.items():
        assert [
            (match["license"], match["coverage"]) for match in scan(text)
        ] == matches


@pytest.mark.parametrize(
    ("cuts", "added"), [([86], 40), ([86], 900), (range(18, 162, 18), 40)]
)
def test_merges_license_segments_split_by_insertions(cuts, added):
    words = list(MIT)
    for position in reversed(cuts):
        # The inserted clauses are synthetic test data.
        words[position:position] = ["clause"] * added
    text = " ".join(words)
    assert scan(text) == [
        {"license": "MIT", "coverage": 1, "start": 0, "stop": len(text)}
    ]
    assert [match["coverage"] for match in scan(f"{text} {text}")] == [1, 1]


def test_segments_merge_only_in_order_and_preserve_matches_in_gaps():
    gap_words = [*random_words(0, 30), "All rights reserved.", *random_words(1, 30)]
    for first, second, expected in (
        (MIT[:86], MIT[86:], ["MIT", ALL_RIGHTS_RESERVED]),
        (MIT[86:], MIT[:86], [ALL_RIGHTS_RESERVED]),
        (MIT[:86], MIT[:86], [ALL_RIGHTS_RESERVED]),
    ):
        assert [
            match["license"] for match in scan(" ".join(first + gap_words + second))
        ] == expected


@pytest.mark.parametrize(
    ("template", "cut", "added"), [(2, 70, 5), (9, 22, 20), (10, 10, 20)]
)
def test_license_with_insertion_is_not_misclassified_as_related_license(
    template, cut, added
):
    name, license_text = STANDARD_TEMPLATES[template]
    words = license_text.split()
    words[cut:cut] = random_words(cut, added)
    assert [match["license"] for match in scan(" ".join(words))] == [name]


def test_reports_every_occurrence():
    matches = scan("All rights reserved. " * 3 + "Licensed under CC BY 4.0")
    assert [(match["license"], match["start"]) for match in matches] == [
        (ALL_RIGHTS_RESERVED, 0),
        (ALL_RIGHTS_RESERVED, 21),
        (ALL_RIGHTS_RESERVED, 42),
        ("CC-BY-4.0", 63),
    ]


def test_scans_every_row_against_custom_templates(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "For our eyes only!")] * 2]
    actual = scan_licenses(frame(spark, rows), [("private", "our eyes only")]).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected_match = ("private", 1.0, [("private", 1.0, 4, 18)])
        assert row[1:] == (expected_match if row.doc_id is None else (None, 0.0, []))
    assert scan_licenses(frame(spark, [])).collect() == []


def test_query_detects_every_license_notice(spark, capture):
    findings = collect_by_id(queries.license_findings(spark, capture))
    for doc_id, text in read_texts(capture).items():
        notices = re.findall(
            "(?i)licensed under|released under|all rights reserved", text
        )
        assert len(findings[doc_id].matches) == len(notices)
    assert len({row.license for row in findings.values()}) > 3
