"""Tests for license rules and overlapping match resolution, using synthetic notices."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import license_scan
from reelmill.llm.license_rules import Rule, standard_rules
from reelmill.llm.license_scan import scan_licenses
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows_null_safe,
    prose,
    with_clashing_columns,
)

LICENSE_NOTICE_CASES = [
    ("Licensed under CC BY-NC 4.0.", "cc-by", "cc-by,cc-by-nc", ["cc-by-nc"], 0.85),
    ("GNU General\nPublic License, version 3", "gpl", "gpl,gpl-3.0", ["gpl-3.0"], 0.85),
    ("the GNU Lesser General Public License", "", "lgpl", ["lgpl"], 0.7),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "", "gpl-2.0", ["gpl-2.0"], 1.0),
    ("Creative Commons Attribution-NoDerivatives", "", "cc-by-nd", ["cc-by-nd"], 0.7),
    ("This is not licensed under the GPL v3.", "", "", [], 0.0),
    ("Not released under the MIT License", "mit", "mit", [], 0.0),
    (
        "MIT_LICENSE or Apache license",
        "apache,mit",
        "apache,mit",
        ["mit", "apache"],
        0.7,
    ),
    ("Tous droits RÉSERVÉS", "", "all-rights-reserved", ["all-rights-reserved"], 0.7),
    (
        "submit license, mit licenses, émit license, cc\u00a0by, MİT license",
        "",
        "",
        [],
        0.0,
    ),
]


def compute_reference_detections(text, rules):
    """Return the unsuppressed rule matches, using brute-force pairwise comparison."""
    padded_text, matches = f" {text} ", []
    for rule_index, rule in enumerate(rules):
        for regex_match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text):
            start, end = (
                padded_text[:offset].count(" ") for offset in regex_match.span()
            )
            matches.append((start, end, rule_index, rule))

    def suppresses(left, right):
        if left[3].priority != right[3].priority:
            return (
                left[3].priority > right[3].priority
                and left[0] < right[1]
                and right[0] < left[1]
            )
        if left[:2] == right[:2]:
            return left[2] < right[2]
        return left[0] <= right[0] and left[1] >= right[1]

    unsuppressed = [
        match
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    return sorted(
        (start, end, rule.label, rule.score) for start, end, _, rule in unsuppressed
    )


@settings(max_examples=1000)
@given(st.sampled_from(standard_rules()), st.data())
def test_every_pattern_match_contains_a_rule_keyword(rule, data):
    example = data.draw(
        st.from_regex(rule.pattern.replace(r"\S+", "x"), fullmatch=True)
    )
    assert set(rule.keywords) & set(example.split(" "))
    assert example == " ".join(example.lower().split())


def test_notices_produce_expected_labels_detections_and_scores(spark):
    result_df = scan_licenses(
        make_documents_df(spark, [notice[0] for notice in LICENSE_NOTICE_CASES])
    ).orderBy("doc_id")
    assert collect_rows(
        result_df, "base_labels", "labels", "detections.label", "score"
    ) == [notice[1:] for notice in LICENSE_NOTICE_CASES]


def test_suppression_matches_brute_force_reference(spark):
    rng = random.Random(1)
    patterns = [prose(seed, rng.randint(1, 4), vocabulary=3) for seed in range(14)]
    rules = [
        Rule(f"rule{rule_index}", (pattern[:2],), pattern, rng.randrange(3), 0.5)
        for rule_index, pattern in enumerate(patterns + patterns[:4])
    ]
    texts = [prose(100 + seed, seed, vocabulary=4) for seed in range(80)]
    actual = collect_rows(
        scan_licenses(make_documents_df(spark, texts), rules), "doc_id", "detections"
    )
    assert sorted(actual) == [
        (n, compute_reference_detections(text, rules)) for n, text in enumerate(texts)
    ]


def test_word_offsets_with_edge_case_texts_null_ids_duplicates_and_extra_columns(spark):
    long_text = "word " * 100_000 + "cc by " * 20_000
    texts = [
        None,
        "",
        "-- é, cc cc-by; MIT license",
        "-- é, cc cc-by; MIT license",
        long_text,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1, None, None, 2])
    )
    actual = collect_rows(
        scan_licenses(docs_df), "doc_id", "n_words", "n_base", "first_word", "last_word"
    )
    expected = [
        (None, 0, 0, None, None),
        (1, 0, 0, None, None),
        *[(None, 6, 2, 2, 4)] * 2,
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        [*expected, (2, 140_000, 20_000, 100_000, 139_998)]
    )


def test_query_plans_contain_no_python_udfs(spark, capsys):
    docs_df = make_documents_df(spark, ["MIT License"]).repartition(2)
    license_scan._scan_rule_matches(docs_df, standard_rules()).explain()
    scan_licenses(docs_df).explain()
    assert not re.search("EvalPython|InArrow|InPandas", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []
